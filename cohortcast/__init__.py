"""Subscriber cohort activation features, models and counterfactual baselines on Spark.

The package turns four raw inputs (subscriptions, plans, page views and daily
behaviour snapshots) into one row of activation features per local start date,
tunes a random forest, a lasso and a ridge regression on those rows, compares
them on a hold-out period and publishes forest predictions for later cohorts as
a counterfactual baseline.

Layout:

* ``sources``    declared input schemas, validated reads, published-table sinks
* ``functions``  column expressions (local dates, Sunday weeks, tenure weeks)
* ``operators``  DataFrame-to-DataFrame building blocks (cohort, features,
                 encoding, folds, linear models, forest, metrics)
* ``plans``      end-to-end jobs taking ``(spark, data_dir)``
* ``streaming``  Structured Streaming versions of the activation jobs
"""

from cohortcast.spec import CohortSpec, DEFAULT_SPEC

__all__ = ["CohortSpec", "DEFAULT_SPEC"]
