from cohortlab.operators.cleaning import (
    canonicalize_keys,
    coerce_timestamps,
    drop_columns,
    filter_numeric_events,
    lookup_codes,
    normalize_types,
    recode_labels,
)


def test_numeric_event_modes(spark):
    rows = [("36.5", 36.5), ("80", 80.0), ("80.0", 80.0), ("Normal", None), (" 83 ", 83.0), ("NaN", float("nan")), ("___", None), ("83.00", 83.0)]
    df = spark.createDataFrame(rows, "value string, valuenum double")
    text = sorted(r.valuenum for r in filter_numeric_events(df, mode="text").collect())
    numeric = sorted(r.valuenum for r in filter_numeric_events(df, mode="numeric").collect())
    assert text == [36.5, 80.0]
    assert numeric == [36.5, 80.0, 80.0, 83.0, 83.0]
    assert "value" not in filter_numeric_events(df).columns


def test_normalize_types_fills_integers_and_strings_only(spark):
    df = spark.createDataFrame([(None, None, None, None, "x")], "n bigint, s string, d double, b boolean, charttime string")
    r = normalize_types(df).first()
    assert r.n == 0 and r.s == "None" and r.d is None and r.b is None and r.charttime == "x"
    assert normalize_types(df, keep_nulls=["n"]).first().n is None


def test_coerce_timestamps_bad_values_become_null(spark):
    df = spark.createDataFrame([("x", 3), ("2180-01-01 00:00:00", 4)], "charttime string, validated_time bigint")
    out = coerce_timestamps(df)
    assert dict(out.dtypes)["charttime"] == "timestamp_ntz"
    assert dict(out.dtypes)["validated_time"] == "bigint"
    assert [r.charttime for r in out.collect()][0] is None


def test_drop_and_canonicalize(spark):
    df = spark.createDataFrame([(1, 2, 3.0)], "subject_id bigint, Study_ID bigint, Pneumonia double")
    assert drop_columns(df, ["nope", "Pneumonia", "Pneumonia"]).columns == ["subject_id", "Study_ID"]
    assert canonicalize_keys(df, "study_id").columns == ["subject_id", "Pneumonia", "study_id"]


def test_recode_labels(spark):
    df = spark.createDataFrame([(1.0,), (-1.0,), (0.0,), (None,), (float("nan"),), (2.0,)], "p double")
    assert [r.p for r in recode_labels(df, "p").collect()] == [1.0, 1.0, 0.0, 0.0, 0.0, 2.0]


def test_lookup_codes_exact_match(spark):
    # Made-up dictionary rows with near-miss labels.
    d = spark.createDataFrame(
        [(1, "Invasive Ventilation"), (2, "invasive ventilation"), (3, "Invasive Ventilation "), (4, "Non-invasive Ventilation"), (5, "Mechanical Ventilation"), (6, "Invasive Ventilation")],
        "itemid bigint, label string",
    )
    assert sorted(r.itemid for r in lookup_codes(d, ["Invasive Ventilation", "Mechanical Ventilation"]).collect()) == [1, 5, 6]
