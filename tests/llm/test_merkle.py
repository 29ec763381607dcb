import hashlib

import pytest
from pyspark.sql import functions as F

from cohortlab.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels_of(digests):
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i : i + 3])) for i in range(0, len(levels[-1]), 3)])
    return levels


def siblings(levels, at):
    found = []
    for level in levels[:-1]:
        start = at - at % 3
        found.append(("".join(level[start:at]), "".join(level[at + 1 : start + 3])))
        at //= 3
    return found


@pytest.mark.parametrize("block_levels", [1, 2, 8])
def test_every_witness_equals_that_of_the_whole_tree(spark, block_levels):
    sizes = {None: 1, "": 3, "a": 28, "z": 4, "é": 9}
    rows = [(source, i, sha(f"{source} {i}"), "x") for source, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "source string, id int, leaf string, tree string").orderBy(F.rand(1))
    trees = {source: levels_of([sha(f"{source} {i}") for i in range(n)]) for source, n in sizes.items()}
    top = levels_of([trees[source][-1][0] for source in sizes])  # null first, then by bytes
    found = merkle.witnesses(leaves, "source", "id", block_levels).withColumn("folded", merkle.folded("leaf", "witness")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert [tuple(step) for step in r.witness] == siblings(trees[r.source], r.id) + siblings(top, list(sizes).index(r.source))
        assert (r.subroot, r.root, r.folded) == (trees[r.source][-1][0], top[-1][0], top[-1][0])


def test_one_leaf_is_the_root(spark):
    one = merkle.witnesses(spark.createDataFrame([(1, "s", "ab")], "id int, source string, leaf string"), "source", "id").first()
    assert (one.witness, one.subroot, one.root) == ([], "ab", "ab")


def test_record_digest_tells_null_empty_and_shifted_values_apart(spark):
    rows = [(1, "é"), (None, ""), (None, None), (11, ""), (1, "1")]
    found = [r[0] for r in spark.createDataFrame(rows, "a int, b string").select(merkle.record_digest("a", "b")).collect()]
    assert found == [sha(t) for t in ("1:12:é", "-0:", "--", "2:110:", "1:11:1")]


def test_audit_finds_changed_rows(spark):
    # Made-up rows with nulls, a repeated row and an unrelated column.
    rows = [(1, "s", "en", 3, "a\nb", "a\nb", 0), (1, "s", "en", 3, "a\nb", "a b", 0), (None, None, None, None, None, None, 0), (2, "s", None, 0, None, "", 0), (3, "t", "en", 1, "x" * 300_000, "x" * 300_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, received string, root int")
    found = merkle.audit(docs, "received")
    assert sorted((r.doc_id or 0, r.verified) for r in found.collect()) == [(0, True), (1, False), (1, True), (2, False), (3, True)]
    assert merkle.audit(docs.limit(0), "received").count() == 0
