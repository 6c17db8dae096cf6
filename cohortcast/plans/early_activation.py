"""Predict from a new member's first week whether they will be active in all four.

A logistic regression over members, fitted on those of the training period and
kept under a fingerprint of what it learned from: later runs score with the
kept model, and it is fitted anew only if training members themselves change.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions import dates
from cohortcast.operators import cohort as C
from cohortcast.operators.features import all_start_dates
from cohortcast.operators.util import with_scalars
from cohortcast.session import table_root
from cohortcast.sources.sinks import publish, read_published
from cohortcast.sources.tables import read_inputs
from cohortcast.spec import DEFAULT_SPEC, CohortSpec

#: Last day of the first week, counted from the start date.
FIRST_WEEK = 6
INPUTS = ("views", "days", "last_day", "late_days", "returned", "is_ck", "is_monthly", "weekend_start")


def members_with_first_week(spark: SparkSession, data_dir: str, spec: CohortSpec) -> DataFrame:
    """Every member, visited or not, with first-week inputs and, once their window is complete, the label.

    Only members whose first week is complete are there. Inputs use views that
    arrived within that week.
    """
    pipeline = all_start_dates(read_inputs(spark, data_dir), spec)
    members = pipeline.cohort.where("user_id is not null").select(*C.MEMBER_KEYS).distinct()
    views = pipeline.window_views.select(*C.MEMBER_KEYS, F.datediff("partition_dt", "start_dt").alias("day"), "n_views", "week")
    rows = views.unionByName(members, allowMissingColumns=True)  # a row without a view keeps members who never came
    early = F.when(F.col("day") <= FIRST_WEEK, F.col("day"))
    own = rows.groupBy(*C.MEMBER_KEYS).agg(
        F.size(F.collect_set("week")).alias("active_weeks"),
        F.coalesce(F.sum(F.when(early.isNotNull(), F.col("n_views"))), F.lit(0)).cast("long").alias("first_week_views"),
        F.size(F.collect_set(early)).alias("days"), F.coalesce(F.max(early), F.lit(-1)).alias("last_day"),
        F.size(F.collect_set(F.when(early > FIRST_WEEK // 2, early))).alias("late_days"))
    last = pipeline.inputs.page_views.agg(F.max("partition_dt").alias("last"))
    own = with_scalars(own, last).where(F.date_add("start_dt", FIRST_WEEK) <= F.col("last"))
    flag = lambda cond: F.when(cond, 1.0).otherwise(0.0)
    return own.select(
        *C.MEMBER_KEYS, "first_week_views", F.log1p("first_week_views").alias("views"), "days", "last_day", "late_days",
        flag(F.col("days") > 1).alias("returned"), flag(F.col("entitlement") == spec.ck_entitlement).alias("is_ck"),
        flag(F.col("billing_frequency") == spec.monthly_billing).alias("is_monthly"),
        flag(dates.day_of_week(F.col("start_dt")).isin(1, 7)).alias("weekend_start"),
        F.when(F.date_add("start_dt", spec.window_last_day) <= F.col("last"), C.activation_flag(F.col("active_weeks"), spec)).alias("activated"))


def kept_model(training: DataFrame) -> PipelineModel | None:
    """The model fitted on ``training``, from the store if these rows were learned from before; None without rows."""
    spark = training.sparkSession
    learned = training.select("activated", *INPUTS)
    seen = learned.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*learned.columns).cast("decimal(38,0)")).alias("digest")).first()
    if not seen.n:
        return None
    record = f"{table_root(spark)}/early-activation/{seen.n}-{seen.digest}"
    if read_published(spark, record) is None:
        fitted = Pipeline(stages=[
            VectorAssembler(inputCols=list(INPUTS), outputCol="features"),
            LogisticRegression(labelCol="activated", regParam=0.001, maxIter=100),
        ]).fit(learned)
        # A fresh folder counts only once its record is published, so a stopped save is never read.
        path = f"{record}-{uuid.uuid4().hex}"
        fitted.write().save(path)
        publish(spark.createDataFrame([(path,)], "path string"), record)
    return PipelineModel.load(read_published(spark, record).first().path)


def early_activation_scores(spark: SparkSession, data_dir: str, spec: CohortSpec = DEFAULT_SPEC) -> DataFrame:
    """The chance of each member after the training period to be active in all four weeks, told after the first."""
    table_root(spark)  # makes sure the checkpoint folder is known
    members = members_with_first_week(spark, data_dir, spec).checkpoint()
    in_training = F.col("start_dt") <= F.lit(spec.train_end)
    model = kept_model(members.where(in_training & F.col("activated").isNotNull()))
    later = members.where(~in_training)
    chance = F.lit(None).cast("double")
    if model:
        later, chance = model.transform(later), vector_to_array("probability")[1]
    return later.select(
        "start_dt", "user_id", "entitlement", "platform", "billing_frequency", "first_week_views", chance.alias("probability"), "activated")
