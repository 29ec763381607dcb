"""Packing documents into training sequences with a controlled mixture of sources.

Every source is a queue of tokens. Deficit round-robin visits the queues once
for each window of the output and lets a queue send its share of the window;
what it could not send in whole tokens is carried to its next visit. After
``k`` windows a source has therefore sent ``floor(share * k)`` of its tokens,
whichever task looks, so the deficits carry across windows and partitions
without any task waiting for another: a document's position in its queue tells
its windows, and the source totals tell where these stand in the output.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.llm.common import documents, small_batches, stored
from cohortlab.llm.tokens import encoder, tokenizer_path

END_ID = 2
SEQUENCE_IDS = 4096
WINDOW_SEQUENCES = 32
# Encoded documents that a task hands on at a time.
HANDED_ON = 1_000

QUEUES = "doc_id bigint, source string, part int, begin bigint, n_tokens bigint, ids binary"
PLACES = "array<struct<start:bigint,length:bigint,sequence_id:bigint,offset:bigint>>"


class RoundRobin:
    """The order in which the sources' queues are drawn: which ids stand where in the output.

    ``totals`` has each queue's number of ids and ``weights`` its share of a
    window. When a queue is empty, the others share its part by weight.
    """

    def __init__(self, totals: list[int], weights: list[float], window: int):
        self.totals, self.weights, self.window = np.array(totals, np.int64), np.array(weights, float), window
        ends = np.unique(self.totals / self.weights)
        self.turns = np.array([0.0, *ends])
        self.sent = np.array([np.minimum(self.totals, self.weights * t).sum() for t in self.turns])
        self.windows = -(-int(self.totals.sum()) // window)
        self.drawn = functools.lru_cache(maxsize=512)(self._drawn)
        self.begins = functools.lru_cache(maxsize=512)(self._begins)

    def _drawn(self, k: int) -> np.ndarray:
        """How many ids each queue has sent before window ``k``."""
        if k >= self.windows:
            return self.totals
        return np.minimum(self.totals, np.floor(self.weights * np.interp(k * self.window, self.sent, self.turns)).astype(np.int64))

    def _begins(self, k: int) -> np.ndarray:
        """Where in the output the ids of each queue in window ``k`` begin."""
        sizes = self.drawn(k + 1) - self.drawn(k)
        return self.drawn(k).sum() + np.cumsum(sizes) - sizes

    def places(self, queue: int, begin: int, count: int) -> Iterator[tuple[int, int]]:
        """(place in the output, ids) of each stretch of ``count`` ids from ``begin`` in a queue."""
        k = int(np.interp(begin / self.weights[queue], self.turns, self.sent)) // self.window
        while k and self.drawn(k)[queue] > begin:
            k -= 1
        end = begin + count
        while begin < end:
            while self.drawn(k + 1)[queue] <= begin:
                k += 1
            n = min(end, int(self.drawn(k + 1)[queue])) - begin
            yield int(self.begins(k)[queue]) + begin - int(self.drawn(k)[queue]), n
            begin += n


class Sequences:
    """The output cut into sequences: full ones, then what is left in powers of two, which need no padding."""

    def __init__(self, total: int, length: int):
        self.length, self.full = length, total // length
        left = total % length
        sizes = [1 << b for b in reversed(range(left.bit_length())) if left >> b & 1]
        self.tail = np.cumsum([self.full * length, *sizes]).tolist()

    def pieces(self, place: int, count: int) -> Iterator[tuple[int, int, int]]:
        """(sequence, offset in it, ids) of each piece of a stretch of the output."""
        end = place + count
        while place < end:
            if place < self.tail[0]:
                sequence, offset = divmod(place, self.length)
                room = self.length - offset
            else:
                k = int(np.searchsorted(self.tail, place, "right"))
                sequence, offset, room = self.full + k - 1, place - self.tail[k - 1], self.tail[k] - place
            n = min(room, end - place)
            yield sequence, offset, n
            place += n


def _queues(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Each document's ids and its place in the part of its source's queue that one task holds."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        enc, part, end = encoder(tokenizer), TaskContext.get().partitionId(), end_id.to_bytes(4, "little")
        sent: dict[str | None, int] = {}
        for batch in (b[i : i + HANDED_ON] for b in batches for i in range(0, len(b), HANDED_ON)):
            ids = [enc.encode(text) + end for text in batch["text"]]
            lengths, begins = [len(i) // 4 for i in ids], []
            for source, n in zip(batch["source"], lengths):
                begins.append(sent.get(source, 0))
                sent[source] = begins[-1] + n
            yield batch[["doc_id", "source"]].assign(part=part, begin=begins, n_tokens=lengths, ids=ids)

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"), "text")
    with small_batches(docs.sparkSession):
        return stored(rows.mapInPandas(encode, QUEUES), "queues")


def pack_sequences(
    docs: DataFrame,
    tokenizer: str,
    shares: Mapping[str | None, float] | None = None,
    end_id: int = END_ID,
    sequence_ids: int = SEQUENCE_IDS,
    window_sequences: int = WINDOW_SEQUENCES,
) -> DataFrame:
    """Pack all documents into sequences of ``sequence_ids`` token ids.

    ``shares`` gives each source's part of a window of ``window_sequences``
    sequences and must name every source, a null one as ``None``; by default a
    source has its share of all tokens, so that all queues last to the end.
    Each text is encoded whole and ended with ``end_id``; a null text counts
    as empty. A document is cut where a window or sequence ends. Sequences are
    full but for the last few, which hold a power of two each.

    Returns a row for each piece: ``doc_id``, ``source``, ``start`` (ids of the
    document before it), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` and ``ids`` (little-endian unsigned 32-bit).
    """
    queues = _queues(docs, tokenizer, end_id)
    parts = queues.groupBy("source", "part").agg(F.sum("n_tokens").alias("n"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = stored(parts.select(F.col("source").alias("_source"), F.col("part").alias("_part"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"), "n"), "queue-parts")
    totals = {r["_source"]: r["n"] for r in bases.groupBy("_source").agg(F.sum("n").alias("n")).collect()}  # one row for each source
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    weights = [float(totals[s] if shares is None else shares[s]) for s in names]

    def place(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        queue = {s: i for i, s in enumerate(names)}
        order = RoundRobin([totals[s] for s in names], weights, sequence_ids * window_sequences)
        sequences = Sequences(sum(totals.values()), sequence_ids)
        for batch in batches:
            out, ends = [], [0]
            for source, begin, n_tokens in zip(*(column.to_pylist() for column in batch)):
                start = 0
                for at, count in order.places(queue[source], begin, n_tokens):
                    for sequence, offset, n in sequences.pieces(at, count):
                        out.append((start, n, sequence, offset))
                        start += n
                ends.append(len(out))
            columns = [pa.array(c) for c in np.array(out, np.int64).reshape(-1, 4).T]
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["start", "length", "sequence_id", "offset"]))

    same = (F.col("part") == F.col("_part")) & F.col("source").eqNullSafe(F.col("_source"))
    places = F.arrow_udf(place, PLACES)("source", F.col("base") + F.col("begin"), "n_tokens")
    # Only numbers go through Python; the ids are cut where they are.
    cut = lambda p: p.withField("ids", F.substring("ids", (4 * p["start"] + 1).cast("int"), (4 * p["length"]).cast("int")))
    placed = queues.join(bases, same).withColumn("places", places).select("doc_id", "source", F.col("n_tokens").alias("doc_tokens"), F.inline(F.transform("places", cut)))
    return placed.select("doc_id", "source", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")


def assembled(pieces: DataFrame) -> DataFrame:
    """The sequences themselves: ``sequence_id``, ``n_tokens`` and ``ids``, the pieces in their order."""
    in_order = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(in_order, F.lit(b""), lambda all_, p: F.concat(all_, p["ids"]))
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), ids.alias("ids"))


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Where each piece of the corpus stands in the packed sequences, with a checksum of its ids."""
    pieces = pack_sequences(documents(spark, source), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")
