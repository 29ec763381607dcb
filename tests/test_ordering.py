import datetime as dt
import random

import pytest
from cohortlab.operators.ordering import dense_index, order_statistics, prefix_sums
from cohortlab.plans.splits import cutoff_positions, split_counts_of, temporal_cutoffs

T = dt.datetime(2180, 1, 1)


def times_frame(spark, n, repeat=1):
    rows = [(T + dt.timedelta(hours=i),) for i in range(n) for _ in range(repeat)]
    return spark.createDataFrame(rows, "study_time timestamp_ntz")


def test_cutoff_positions():
    assert cutoff_positions(10) == [7, 8]
    assert cutoff_positions(90) == [62, 76]


def test_cutoffs_and_counts_for_ten_times(spark):
    df = times_frame(spark, 10)
    val, test = temporal_cutoffs(df)
    assert (val, test) == (T + dt.timedelta(hours=7), T + dt.timedelta(hours=8))
    counts = {r.split: r.n for r in split_counts_of(df, val, test).collect()}
    assert counts == {"train": 7, "validation": 1, "test": 2}


def test_cutoffs_with_repeats_and_nulls(spark):
    rows = [(T + dt.timedelta(hours=i % 7),) for i in range(45)] + [(None,)] * 5
    df = spark.createDataFrame(rows, "study_time timestamp_ntz")
    ordered = sorted(r[0] for r in rows if r[0] is not None)
    assert temporal_cutoffs(df) == (ordered[int(45 * 0.7)], ordered[int(45 * 0.85)])


def test_no_times_raises(spark):
    df = spark.createDataFrame([(None,)], "study_time timestamp_ntz")
    with pytest.raises(ValueError):
        temporal_cutoffs(df)


def test_prefix_sums_across_many_ranges(spark):
    random.seed(2)
    rows = [(k, g, random.randint(0, 5)) for g in ("a", "b") for k in random.sample(range(10_000), 700)]
    df = spark.createDataFrame(rows, "k bigint, g string, w bigint")
    out = prefix_sums(df, "k", ["w"], groups=["g"], rows_per_range=50).collect()
    for g in ("a", "b"):
        mine = sorted((r.k, r.cum_w) for r in out if r.g == g)
        running, want = 0, []
        for k, _, w in sorted(r for r in rows if r[1] == g):
            running += w
            want.append((k, running))
        assert mine == want
    desc = prefix_sums(df.filter("g = 'a'"), "k", ["w"], descending=True, rows_per_range=40).collect()
    top = max(desc, key=lambda r: r.k)
    assert top.cum_w == top.w


def test_dense_index(spark):
    d = spark.createDataFrame([(30,), (10,), (20,), (10,), (None,)], "itemid bigint")
    assert sorted((r.itemid, r.idx) for r in dense_index(d, "itemid").collect()) == [(10, 0), (20, 1), (30, 2)]


def test_order_statistics_many_ranges(spark):
    random.seed(9)
    vals = [random.randint(0, 500) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in vals], "v bigint")
    got = order_statistics(df, "v", lambda n: [0, n // 3, n - 1])
    s = sorted(vals)
    assert got == [s[0], s[len(s) // 3], s[-1]]


def test_cutoffs_for_ninety_times(spark):
    df = times_frame(spark, 90)
    assert temporal_cutoffs(df) == (T + dt.timedelta(hours=62), T + dt.timedelta(hours=76))
    counts = {r.split: r.n for r in split_counts_of(df, *temporal_cutoffs(df)).collect()}
    assert counts == {"train": 62, "validation": 14, "test": 14} and sum(counts.values()) == 90
