import datetime as dt
import random

from cohortlab.functions import duration_seconds, image_path, parse_study_time, python_float_text, rounded_age


def test_study_time_examples(spark):
    rows = [
        (21800506, 213014.531),
        (21800506, 512.0),
        (21801231, 235959.5),
        (21801301, 0.0),
        (None, 10.0),
        (21800101, None),
        (21800101, -3.0),
        (21800101, float("nan")),
        (21800101, 125959.6),
        (21800101, 126000.0),
        (21800230, 0.0),
    ]
    df = spark.createDataFrame(rows, "d bigint, t double")
    got = [r.st for r in df.select(parse_study_time("d", "t").alias("st")).collect()]
    assert got == [
        dt.datetime(2180, 5, 6, 21, 30, 15),
        dt.datetime(2180, 5, 6, 0, 5, 12),
        dt.datetime(2181, 1, 1, 0, 0, 0),
        None,
        None,
        None,
        None,
        None,
        dt.datetime(2180, 1, 1, 13, 0, 0),
        None,
        None,
    ]


def test_float_text_matches_python_repr(spark):
    random.seed(3)
    vals = [0.0, -0.0, 83.0, 36.5, 0.1 + 0.2, 1e-4, 1.5e-4, 9.99e-4, 1e7, 12345678.9, 1e15, 123456789012345.0, -2.5e-4, 1e-5, 1e16, 2.5e20]
    vals += [random.uniform(-1, 1) * 10 ** random.randint(-4, 15) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    for r in df.select("x", python_float_text("x").alias("s")).collect():
        assert r.s == repr(r.x), r.x


def test_duration_truncates_each_time(spark):
    a = dt.datetime(2180, 1, 1, 0, 0, 0, 900000)
    b = dt.datetime(2180, 1, 1, 0, 0, 1, 100000)
    c = dt.datetime(2180, 1, 2, 12, 0, 0)
    df = spark.createDataFrame([(a, b), (a, c), (a, None)], "s timestamp_ntz, e timestamp_ntz")
    got = [r.d for r in df.select(duration_seconds("s", "e").alias("d")).collect()]
    assert got == [1, 129600, None]


def test_rounded_age_half_away_from_zero(spark):
    df = spark.createDataFrame([(14.9,), (15.0,), (64.5,), (17.49,)], "a double")
    assert [r.x for r in df.select(rounded_age("a").alias("x")).collect()] == [15.0, 15.0, 65.0, 17.0]


def test_image_path(spark):
    df = spark.createDataFrame([(10012345, 50000001, "ab-cd")], "s bigint, st bigint, d string")
    assert df.select(image_path("s", "st", "d").alias("p")).first().p == "files/p10/p10012345/s50000001/ab-cd.jpg"


def test_ntz_literal_is_exact(spark):
    from cohortlab.functions import ntz_literal

    value = dt.datetime(2180, 5, 6, 21, 30, 15, 123456)
    r = spark.range(1).select(ntz_literal(value).alias("t")).first()
    assert r.t == value
    assert dict(spark.range(1).select(ntz_literal(value).alias("t")).dtypes)["t"] == "timestamp_ntz"
