"""Mixing sources to target weights by apportionment.

The mix has as many words as the corpus. Its words are dealt out in equal
blocks: the Sainte-Laguë method gives each block to the source with the
highest quotient ``target / (2 * blocks so far + 1)``, first among the sources
and then, for each source, among shards of the corpus. A shard lays the
source's documents end to end in seeded order and takes its quota as
consecutive blocks from a seeded block on, going round again where the quota
exceeds the source's words. All of it is plain DataFrame work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.llm.common import WORD, anonymous, documents, original_row

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 64
DOCS_PER_SHARD = 10_000
SEED = 17


def apportion(parties: DataFrame, group: Sequence[str], party: Sequence[str], votes: str, seats: str, out: str) -> DataFrame:
    """Add ``out``: the whole number of each group's ``seats`` that a party gets for its ``votes`` (Sainte-Laguë).

    Rounding each party's exact share gives the result for a nearby number of
    seats. The few seats missing are then given to the highest quotients, or
    the few too many taken from the lowest, which is what dealing all seats
    one by one arrives at. Equal quotients go by ``party``, the columns that
    tell a group's parties apart. Groups without votes get no seats.
    """
    whole = Window.partitionBy(*[F.col(g) for g in group]) if group else Window.partitionBy(F.lit(0))
    share = F.coalesce(F.try_divide(F.col(votes).cast("double"), F.sum(votes).over(whole)), F.lit(0.0))
    rounded = parties.withColumn("_share", share).withColumn("_seats", F.floor(F.col(seats) * F.col("_share") + 0.5))
    missing = F.when(F.sum("_share").over(whole) > 0, F.col(seats) - F.sum("_seats").over(whole)).otherwise(0)
    asked = rounded.withColumn("_missing", missing).withColumn("_parties", F.count(F.lit(1)).over(whole))
    # No party gains or loses more than its share of half the number of parties, and one.
    moves = F.sequence(F.lit(0), F.when(F.col("_missing") == 0, 0).otherwise(F.ceil(F.col("_share") * F.col("_parties") / 2) + 1).cast("int"))
    held = F.when(F.col("_missing") > 0, F.col("_seats") + F.col("_move") - 1).otherwise(F.col("_seats") - F.col("_move"))
    quotient = F.col("_share") / (2 * held + 1)
    ranked = asked.withColumn("_move", F.explode(moves)).withColumn("_real", (F.col("_move") > 0) & (held >= 0) & (F.col("_share") > 0))
    ranked = ranked.withColumn("_quotient", F.when(F.col("_missing") > 0, -quotient).otherwise(quotient))
    place = F.row_number().over(whole.orderBy(F.col("_real").desc(), "_quotient", *party, "_move"))
    moved = F.sum((F.col("_real") & (F.col("_place") <= F.abs("_missing"))).cast("long"))
    return (
        ranked.withColumn("_place", place)
        .groupBy(*parties.columns)
        .agg((F.first("_seats") + F.signum(F.first("_missing")).cast("long") * moved).alias(out))
    )


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Add ``target``, the words that each source should give to the mix.

    ``sources`` has a row for each source: ``absent`` and ``source`` (its
    order) and ``source_size``. The sources take ``weights`` in turn and share
    the sum of all sizes. No target exceeds ``most_repeats`` times its
    source's size; what lies above is shared by weight among the others.

    With the sources in order of ``limit / weight``, a first part of them is at
    the limit and the rest get ``level * weight`` each.
    """
    everything = Window.partitionBy(F.lit(0))  # one row for each source
    turn = F.pmod(F.row_number().over(everything.orderBy("absent", "source")) - 1, F.lit(len(weights)))
    weighted = sources.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    limited = weighted.withColumn("_limit", F.col("source_size") * float(most_repeats)).withColumn("_ratio", F.col("_limit") / F.col("_weight"))
    order = everything.orderBy("_ratio", "absent", "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    level = left / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
    levels = limited.withColumn("_level", level)
    common = F.min(F.when(F.col("_level") <= F.col("_ratio"), F.struct("_ratio", "absent", "source", "_level"))).over(everything)["_level"]
    return levels.select(*sources.columns, F.least(F.col("_limit"), F.col("_weight") * common).alias("target"))


def _overlap(begin: Column, end: Column, low: Column, high: Column) -> Column:
    """The part of ``[low, high)`` inside ``[begin, end)`` as (from, words), counted from ``begin``."""
    first = F.greatest(begin, low)
    return F.struct((first - begin).alias("first"), F.greatest(F.least(end, high) - first, F.lit(0)).alias("words"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    most_repeats: int = MOST_REPEATS,
    block_words: int = BLOCK_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Choose words from each source so that the mix has the sources' target sizes.

    Returns a row for each input row: ``row`` (all input columns), ``size``
    (words of the text; null: 0), ``source_size``, ``target`` (the source's),
    ``taken`` (words the mix takes, repeats counted), ``laps`` (how often it
    takes the whole text) and ``spans`` (pieces taken besides: first word and
    number of words). A null source is a source of its own, the last in
    order. A document without words gives none. Equal input gives an equal
    mix, however it is partitioned.
    """
    plain, names = anonymous(docs)
    id_, body, source = (names[docs.columns.index(c)] for c in ("doc_id", "text", "source"))
    shards = max(1, -(-docs.count() // DOCS_PER_SHARD))
    sized = plain.select(
        *names,
        F.col(source).isNull().alias("absent"),
        F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"),
        F.pmod(F.xxhash64(F.lit(seed), F.col(id_)), F.lit(shards)).alias("part"),
        F.coalesce(F.regexp_count(F.col(body), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(body).alias("tie"),
    )
    # A source has as many shards as its own documents fill, each made of whole parts.
    stratum = ["absent", "source", "shard"]
    parts = sized.groupBy("absent", "source", "part").agg(F.sum("size").alias("part_size"), F.count(F.lit(1)).alias("_docs"))
    own = F.ceil(F.sum("_docs").over(Window.partitionBy("absent", "source")) / DOCS_PER_SHARD)
    parts = parts.withColumn("shard", F.pmod("part", own))
    strata = parts.groupBy(*stratum).agg(F.sum("part_size").alias("shard_size"))
    sources = source_targets(strata.groupBy("absent", "source").agg(F.sum("shard_size").alias("source_size")), weights, most_repeats)
    blocks = F.round(F.sum("source_size").over(Window.partitionBy(F.lit(0))) / block_words).cast("long")
    sources = apportion(sources.withColumn("_blocks", blocks), [], ["absent", "source"], "target", "_blocks", "source_blocks")
    quotas = apportion(strata.join(sources, ["absent", "source"]), ["absent", "source"], ["shard"], "shard_size", "source_blocks", "blocks")
    quotas = quotas.select(*stratum, "shard_size", "source_size", "target", F.least(F.col("blocks") * block_words, F.col("shard_size") * most_repeats).alias("quota"))

    line = Window.partitionBy(*stratum).orderBy(F.xxhash64(F.lit(seed + 1), F.col(id_)), id_, "tie").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.col("end")
    begin = end - F.col("size")
    length = F.greatest(F.col("shard_size"), F.lit(1))
    first = F.pmod(F.xxhash64(F.lit(seed + 2), *stratum), F.ceil(length / block_words)) * block_words
    stop = F.col("first") + F.col("quota") % length
    spans = F.array(_overlap(begin, end, F.col("first"), F.least(stop, length)), _overlap(begin, end, F.lit(0), stop - length))
    shares = parts.select(*stratum, "part").join(quotas, stratum)
    placed = sized.join(shares, ["absent", "source", "part"]).withColumn("end", F.sum("size").over(line)).withColumn("first", first)
    return placed.withColumn("laps", F.floor(F.col("quota") / length)).withColumn("spans", F.filter(spans, lambda s: s["words"] > 0)).select(
        original_row(docs, names),
        "size",
        "source_size",
        "target",
        (F.col("laps") * F.col("size") + F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["words"])).alias("taken"),
        "laps",
        "spans",
    )


def mixed_rows(mix: DataFrame, text: str = "text") -> DataFrame:
    """The mix itself: the input rows, each as often as the mix takes it, a part of a text as a row with that part."""
    whole = F.transform(F.sequence(F.lit(1), F.col("laps").cast("int")), lambda _: F.struct(F.lit(0).cast("long").alias("first"), F.col("size").alias("words")))
    takes = F.concat(F.when(F.col("laps") > 0, whole).otherwise(F.array().cast("array<struct<first:bigint,words:bigint>>")), F.col("spans"))
    rows = mix.filter(F.col("taken") > 0).select("row", "size", F.explode(takes).alias("take"))
    words = F.regexp_extract_all(F.col(f"row.{text}"), F.lit(rf"\s*{WORD}"), F.lit(0))
    part = F.regexp_replace(F.array_join(F.slice(words, (F.col("take.first") + 1).cast("int"), F.col("take.words").cast("int")), ""), r"^\s+", "")
    kept = F.when(F.col("take.words") == F.col("size"), F.col(f"row.{text}")).otherwise(part)
    return rows.select(F.col("row").withField(text, kept).alias("row")).select("row.*")


def corpus_mix(spark: SparkSession, source: str) -> DataFrame:
    """How much of each document of the corpus the mix takes."""
    return mix_sources(documents(spark, source)).select("row.doc_id", "size", "source_size", "target", "taken")
