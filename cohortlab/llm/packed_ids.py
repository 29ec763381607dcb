"""Token ids on disk at the smallest fixed width, with random access.

A vocabulary of V ids needs ``bits = ceil(log2(V))`` bits for each. A store is
a folder with two tables:

``blocks``
    whole documents in ascending id order, gathered into blocks of some
    thousand ids: ``part``, ``first`` (ids of the part before the block),
    ``n_ids``, ``bits``, ``payload`` (the ids, lowest bit first, without
    gaps), ``doc_ids`` and ``starts`` (where in the block each document
    begins, counted in ids).
``parts``
    for each part the number of ids in all parts before it.

Id ``i`` of a block lies at bit ``i * bits`` of its payload, so any range is
read without what precedes it, and a whole block unpacks in one numpy step.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.llm.common import documents
from cohortlab.llm.tokens import encoder, tokenizer_path
from cohortlab.session import work_path

BLOCK_IDS = 16_384
END_ID = 1
# Blocks that a task hands on, or decodes, at a time.
HANDED_ON = 64

BLOCKS = "part int, first bigint, n_ids bigint, bits int, payload binary, doc_ids array<bigint>, starts array<bigint>"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Unsigned 32-bit ids at ``bits`` bits each, lowest bit first; the last byte is filled with zeros."""
    if bits % 8 == 0:  # whole bytes
        return ids.astype("<u4").view(np.uint8).reshape(-1, 4)[:, : bits // 8].tobytes()
    single = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(single[:, :bits], bitorder="little").tobytes()


def unpack(payload: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from id number ``start`` on, read from the bytes that hold them alone."""
    begin, end = start * bits, (start + count) * bits
    if bits % 8 == 0:
        narrow = np.zeros((count, 4), np.uint8)
        narrow[:, : bits // 8] = np.frombuffer(payload, np.uint8)[begin // 8 : end // 8].reshape(count, bits // 8)
        return narrow.reshape(-1).view("<u4")
    single = np.unpackbits(np.frombuffer(payload, np.uint8)[begin // 8 : -(-end // 8)], bitorder="little")
    wide = np.zeros((count, 32), np.uint8)
    wide[:, :bits] = single[begin % 8 :][: count * bits].reshape(count, bits)
    return np.packbits(wide, bitorder="little").view("<u4")


def write_packed(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, block_ids: int = BLOCK_IDS) -> None:
    """Encode whole texts, end each with ``end_id`` and store them at ``path`` in ascending ``doc_id`` order.

    A null text counts as empty and is stored as the end id alone. Documents
    without an id come last; documents with equal ids stand in the order of
    their texts. A document longer than ``block_ids`` gets a longer block.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        enc, part, end = encoder(tokenizer), TaskContext.get().partitionId(), end_id.to_bytes(4, "little")
        bits = max(1, (max(enc.tokenizer.get_vocab_size(), end_id + 1) - 1).bit_length())
        first, held, ids, starts, blocks = 0, [], [], [], []

        def block() -> tuple:
            flat = np.frombuffer(b"".join(held), "<u4")
            return part, first, len(flat), bits, pack(flat, bits), ids, starts

        def rows() -> pd.DataFrame:
            return pd.DataFrame(blocks, columns=[c.split()[0] for c in BLOCKS.split(", ")])

        n = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                held.append(enc.encode(text) + end)
                ids.append(None if doc_id is None else int(doc_id))
                starts.append(n)
                n += len(held[-1]) // 4
                if n >= block_ids:
                    blocks.append(block())
                    first, n, held, ids, starts = first + n, 0, [], [], []
                    if len(blocks) == HANDED_ON:
                        yield rows()
                        blocks = []
        if held:
            blocks.append(block())
        if blocks:
            yield rows()

    order = [F.col("doc_id").asc_nulls_last(), F.col("_tie")]
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text"), F.xxhash64("text").alias("_tie"))
    # As text, since pandas rounds large ids that stand beside a null one.
    in_order = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    in_order.select(F.col("doc_id").cast("string"), "text").mapInPandas(encode, BLOCKS).write.parquet(f"{path}/blocks")
    blocks = docs.sparkSession.read.parquet(f"{path}/blocks")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))  # one row for each task that wrote
    parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")).write.parquet(f"{path}/parts")


def _placed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BLOCKS).parquet(f"{path}/blocks").join(spark.read.schema("part int, base bigint").parquet(f"{path}/parts"), "part")


def _decoded(spark: SparkSession, path: str, name: str, kind: str, value: Callable[[np.ndarray], Any]) -> DataFrame:
    """Each document's place in the store, and ``value`` of its ids as column ``name``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in (b.slice(i, HANDED_ON) for b in batches for i in range(0, b.num_rows, HANDED_ON)):
            starts, lengths, values = [], [], []
            for first, base, n_ids, bits, payload, at in zip(*(blocks.column(c) for c in ("first", "base", "n_ids", "bits", "payload", "starts"))):
                flat, at = unpack(payload.as_buffer(), bits.as_py(), 0, n_ids.as_py()), at.values.to_numpy()
                starts.append(at + first.as_py() + base.as_py())
                lengths.append(np.diff(at, append=len(flat)))
                values += map(value, np.split(flat, at[1:]))
            made = pa.array(values, pa.binary() if kind == "binary" else pa.int64())
            columns = [blocks.column("doc_ids").flatten(), pa.array(np.concatenate(starts)), pa.array(np.concatenate(lengths)), made]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", name])

    return _placed(spark, path).mapInArrow(decode, f"doc_id bigint, start bigint, n_tokens bigint, {name} {kind}")


def read_packed(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a store: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids`` (little-endian unsigned 32-bit)."""
    return _decoded(spark, path, "ids", "binary", np.ndarray.tobytes)


def packed_checksums(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a store as in ``read_packed``, with ``ids_crc32`` in place of their ids, which stay in the task that reads them."""
    return _decoded(spark, path, "ids_crc32", "bigint", zlib.crc32)


def read_ids(spark: SparkSession, path: str, start: int, count: int) -> np.ndarray:
    """Ids ``start`` to ``start + count`` of the whole store, from the blocks that hold them.

    For single samples and training batches: the result is one array here.
    """
    begin = F.col("first") + F.col("base")
    hit = _placed(spark, path).filter((begin < start + count) & (begin + F.col("n_ids") > start)).withColumn("begin", begin)
    out = [np.zeros(0, "<u4")]
    for b in hit.select("begin", "n_ids", "bits", "payload").orderBy("begin").collect():
        a, z = max(start - b.begin, 0), min(start + count - b.begin, b.n_ids)
        out.append(unpack(b.payload, b.bits, a, z - a))
    return np.concatenate(out)


def packed_corpus(spark: SparkSession, source: str) -> DataFrame:
    """Store the corpus as packed ids and read back each document's place, length and checksum."""
    path = work_path(spark, "llm", f"packed-{uuid.uuid4().hex}")
    write_packed(documents(spark, source), path, tokenizer_path())
    return packed_checksums(spark, path)
