import hashlib
import random

import pytest
from pyspark.sql import functions as F

from cohortlab.llm.periodic_runs import find_runs, periodic_runs, run_summary


def every_run(words, min_words, min_periods):
    """All runs by trying every period at every place."""
    n, found = len(words), {}
    for period in range(1, n // min_periods + 1):
        i = 0
        while i + period < n:
            start = i
            while i + period < n and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(min_words, min_periods * period):
                found.setdefault((start, i + period), period)
            i += 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


@pytest.mark.parametrize("seed", range(8))
def test_runs_equal_those_of_every_period(seed):
    draw = random.Random(seed)
    for _ in range(200):
        words = [bytes([97 + draw.randrange(draw.choice([1, 2, 4]))]) for _ in range(draw.randrange(60))]
        if len(words) > 9:
            start, period = draw.randrange(len(words)), draw.randint(1, 7)
            for i in range(start + period, len(words)):
                words[i] = words[i - period]
        for least in ((1, 2), (6, 2), (12, 3), (24, 3)):
            assert sorted(map(tuple, find_runs(words, *least).tolist())) == every_run(words, *least)


def test_collapsed_text_keeps_the_first_period(spark):
    line = "please accept all cookies now "
    rows = [(1, "before " + line * 9 + "after"), (2, None), (3, ""), (4, " \t\n"), (5, "word " * 23), (6, "word word " * 24), (7, "a b c d e f g h " * 20_000)]
    found = {r.doc_id: r.found for r in spark.createDataFrame(rows, "doc_id int, text string").select("doc_id", periodic_runs("text").alias("found")).collect()}
    assert found[1].collapsed == "before please accept all cookies now after"
    assert [tuple(r) for r in found[1].runs] == [(1, 45, 5)]
    assert [found[i].collapsed for i in (2, 3, 4)] == ["", "", ""]
    assert found[5].runs == [] and found[5].collapsed == " ".join(["word"] * 23)
    assert [tuple(r) for r in found[6].runs] == [(0, 24, 1)]  # a no-break space is part of a word
    assert [tuple(r) for r in found[7].runs] == [(0, 160_000, 8)]


def test_summary_names_the_strongest_run(spark):
    text = " ".join(["x"] * 24 + ["y"] * 30 + [f"w{i}" for i in range(40)] + ["y"] * 30)
    docs = spark.createDataFrame([(1, text, "a", 0), (1, text, "b", 1), (None, "plain text", "c", 2)], "doc_id long, text string, runs string, start int")
    first, second, plain = run_summary(docs).orderBy(F.col("doc_id").desc_nulls_last()).collect()
    assert first == second
    assert first[1:6] == (3, 24, 30, 1, 30_000)
    assert first.runs_sha256 == hashlib.sha256(b"0,24,1\n24,30,1\n94,30,1\n").hexdigest()
    assert plain[1:6] == (0, None, None, None, None)
    assert plain.runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert run_summary(docs.limit(0)).count() == 0
