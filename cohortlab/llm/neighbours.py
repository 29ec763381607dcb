"""Nearest neighbours of vectors along shifted space-filling curves.

Vectors are projected to a few dimensions and ordered along several Hilbert
curves, each shifted and turned differently. Spark range-partitions the rows
by their place on a curve and cuts them into blocks. A query is compared with
the blocks around its own place on every curve, and the best of all windows
merge. Near vectors mostly lie near each other on some curve, but vectors
without clusters have no such order. So the windows' result also serves as a
bound: any block of the first curve that, by its centre and radius, could hold
something nearer is searched too. Clustered vectors need few such blocks,
structureless ones need all, and the result is exact for both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.llm.common import stored

CURVES = 3
DIMENSIONS = 8
BITS = 7
BLOCK_ROWS = 1024
NEIGHBOURS = 10
QUERY_STEP = 100
SEED = 5

BLOCKS = "curve int, low bigint, part int, seq int, ids array<bigint>, vectors binary, asked array<boolean>, centre array<double>, radius double"
FOUND = "query_id bigint, vec_id bigint, score double"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of integer points (a row each) with ``bits`` bits a coordinate.

    Turns each coordinate's bits, from the highest down, by the reflections
    and exchanges that the curve makes in that cell, then interleaves them.
    """
    x = cells.astype(np.int64).T.copy()
    for b in range(bits - 1, 0, -1):
        top, low = 1 << b, (1 << b) - 1
        for i in range(len(x)):
            set_ = (x[i] & top) != 0
            swap = np.where(set_, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(set_, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> b) & 1, (1 << b) - 1, 0)
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for row in x ^ turn:
            key = (key << 1) | ((row >> b) & 1)
    return key


def _nearest(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest vectors of a block for each query: smallest distance first, then smallest id."""
    rough = (queries**2).sum(1)[:, None] + (vectors**2).sum(1)[None, :] - 2 * queries @ vectors.T
    rough[query_ids[:, None] == ids[None, :]] = np.inf
    worst = np.partition(rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
    out = []
    for i, q in enumerate(query_ids):
        near = np.flatnonzero((rough[i] <= worst[i] + 1e-9 * (1 + abs(worst[i]))) & (rough[i] < np.inf))
        exact = np.sqrt(((vectors[near] - queries[i]) ** 2).sum(1))
        best = np.lexsort((ids[near], exact))[:k]
        out.append(pd.DataFrame({"query_id": q, "vec_id": ids[near][best], "score": exact[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _search(pairs: DataFrame, size: int, k: int) -> DataFrame:
    """Search pairs of query blocks (``query_ids``, ``queries``) and vector blocks (``ids``, ``vectors``)."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for p in batch.itertuples():
                vectors, queries = (np.frombuffer(b, np.float64).reshape(-1, size) for b in (p.vectors, p.queries))
                yield _nearest(np.asarray(p.ids), vectors, np.asarray(p.query_ids), queries, k)

    return pairs.select("ids", "vectors", "query_ids", "queries").mapInPandas(search, FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, curves: int = CURVES, block_rows: int = BLOCK_ROWS, seed: int = SEED) -> DataFrame:
    """The ``k`` rows of ``vectors`` (``vec_id``, ``embedding``) nearest to each row that ``is_query`` selects.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    Euclidean distance in double precision; equal distances go by ``vec_id``.
    A query isn't its own neighbour. Vectors that are null, zero or hold a null
    or non-finite number take no part, nor do those of another length than
    most. Of rows with the same id the smallest vector counts.
    """
    spark = vectors.sparkSession
    numbers = F.col("embedding").cast("array<double>")
    finite = F.forall(numbers, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(numbers, lambda v: v != 0)
    clean = vectors.filter(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))).select("vec_id", numbers.alias("embedding"), is_query.alias("asked"))
    lengths = clean.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").head(1)
    if not lengths:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    size = lengths[0]["n"]
    rows = clean.filter(F.size("embedding") == size).groupBy(F.col("vec_id").cast("bigint")).agg(F.min("embedding").alias("embedding"), F.max("asked").alias("asked"))
    rng = np.random.default_rng(seed)
    turns = [np.linalg.qr(rng.normal(size=(size, size)))[0][:, :DIMENSIONS] for _ in range(curves)]
    shifts = rng.random((curves, min(size, DIMENSIONS)))
    # The spread of all vectors scales the grid; its outermost cells hold what lies beyond.
    spread = rows.select(F.aggregate("embedding", F.lit(0.0), lambda s, v: s + v * v).alias("s")).agg(F.avg("s")).head()[0]
    cell = 6 * (spread / size) ** 0.5 / (1 << BITS)

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch["embedding"].to_numpy()) if len(batch) else np.zeros((0, size))
            for c in range(curves):
                cells = np.clip(x @ turns[c] / cell + (1 << BITS - 1) + shifts[c] * (1 << BITS - 2), 0, (1 << BITS) - 1)
                yield batch.assign(curve=c, key=hilbert_keys(cells.astype(np.int64), BITS))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, seq, held = TaskContext.get().partitionId(), 0, None

        def blocks(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
            nonlocal seq
            for _, b in rows.groupby("curve", sort=True):
                for i in range(0, len(b), block_rows):
                    r = b[i : i + block_rows]
                    x = np.stack(r["embedding"].to_numpy())
                    centre = x.mean(0)
                    radius = float(np.sqrt(((x - centre) ** 2).sum(1)).max())
                    yield pd.DataFrame({"curve": [r["curve"].iloc[0]], "low": [r["key"].iloc[0]], "part": [part], "seq": [seq], "ids": [r["vec_id"].to_numpy()], "vectors": [x.tobytes()], "asked": [r["asked"].to_numpy(bool)], "centre": [centre], "radius": [radius]})
                    seq += 1

        for batch in batches:
            held = batch if held is None else pd.concat([held, batch])
            full = len(held) // block_rows * block_rows
            yield from blocks(held[:full])
            held = held[full:]
        if held is not None:
            yield from blocks(held)

    placed = rows.mapInPandas(keys, "vec_id bigint, embedding array<double>, asked boolean, curve int, key bigint")
    line = placed.repartitionByRange("curve", "key").sortWithinPartitions("curve", "key", "vec_id")
    blocks = stored(line.select("vec_id", "embedding", "asked", "curve", "key").mapInPandas(cut, BLOCKS), "curve-blocks")
    number = Window.partitionBy("curve").orderBy("low", "part", "seq")  # one narrow row for each block
    numbered = stored(blocks.select("curve", "part", "seq", F.row_number().over(number).alias("block"), "centre", "radius", "low"), "block-numbers")

    def questions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                asked = np.asarray(b.asked, bool)
                if asked.any():
                    x = np.frombuffer(b.vectors, np.float64).reshape(-1, size)[asked]
                    yield pd.DataFrame({"curve": [b.curve], "block": [b.block], "query_ids": [np.asarray(b.ids)[asked]], "queries": [x.tobytes()]})

    whole = blocks.drop("centre", "radius", "low").join(numbered, ["curve", "part", "seq"])
    asked = whole.select("curve", "block", "ids", "vectors", "asked").mapInPandas(questions, "curve int, block int, query_ids array<bigint>, queries binary")
    around = asked.withColumn("block", F.explode(F.array(*[F.col("block") + i for i in (-1, 0, 1)])))
    first = stored(_best(_search(around.join(whole, ["curve", "block"]), size, k), k), "window-neighbours")

    # What a query has found so far bounds how far away a block may be that still matters.
    reach = first.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.max("score")).otherwise(float("inf")).alias("reach"))
    single = asked.filter("curve = 0").select("block", F.posexplode("query_ids").alias("at", "query_id"), "queries")
    wide = single.join(reach, "query_id", "left").groupBy("block").agg(F.max(F.coalesce("reach", F.lit(float("inf")))).alias("reach"))
    homes = numbered.filter("curve = 0").select("block", "centre", "radius")
    far = F.sqrt(F.aggregate(F.zip_with("centre", "_centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v))
    sources = homes.join(wide, "block").select(F.col("block").alias("_from"), F.col("centre").alias("_centre"), F.col("radius").alias("_radius"), "reach")
    near = (far - F.col("radius") - F.col("_radius") <= F.col("reach") + 1e-9) & (F.abs(F.col("block") - F.col("_from")) > 1)
    todo = homes.join(sources, near).select("block", "_from")
    rest = asked.filter("curve = 0").select(F.col("block").alias("_from"), "query_ids", "queries").join(todo, "_from")
    second = _search(rest.join(whole.filter("curve = 0"), "block"), size, k)
    return _best(first.select("query_id", "vec_id", "score").unionByName(second), k).select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def embedding_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """The nearest neighbours of every hundredth vector among all vectors."""
    vectors = spark.read.parquet(f"{source}/embeddings.parquet")
    return nearest_neighbours(vectors, F.pmod("vec_id", F.lit(QUERY_STEP)) == 0)
