import datetime as dt

from pyspark.sql import functions as F

from cohortcast.functions import dates


def test_calendar_fixture(spark):
    cases = {
        dt.date(2020, 3, 16): (11, 2, dt.date(2020, 3, 16)),
        dt.date(2022, 1, 1): (0, 7, dt.date(2021, 12, 27)),
        dt.date(2022, 1, 2): (1, 1, dt.date(2021, 12, 27)),
        dt.date(2023, 12, 31): (53, 1, dt.date(2023, 12, 25)),
    }
    df = spark.createDataFrame([(d,) for d in cases], "d date")
    d = F.col("d")
    got = {
        r["d"]: (r["w"], r["dow"], r["ws"])
        for r in df.select("d", dates.sunday_week(d).alias("w"), dates.day_of_week(d).alias("dow"),
                           dates.week_start(d).alias("ws")).collect()
    }
    assert got == cases


def test_tenure_week(spark):
    df = spark.createDataFrame([(x,) for x in (-8, -7, -1, 0, 1, 7, 8, 14, 15, 21, 22, 27, None)], "d int")
    got = [r[0] for r in df.select(dates.tenure_week(F.col("d"))).collect()]
    assert got == [-1, -1, 1, 1, 1, 1, 2, 2, 3, 3, 4, 4, None]
