"""Exact de-duplication by sorting documents on their content.

Documents are range-partitioned on their normalised text (Spark samples the
splitters), sorted inside each range, and every text is compared in full with
its neighbour; of a run of equal texts the smallest id stays. The range key is
the text's first characters and its digest, so the sample that reaches the
driver stays small however long the texts are; the comparison is on the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.llm.common import anonymous, documents, one_space, original_row

LEAD_CHARS = 32


def mark_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Mark all but one of the documents whose texts are equal up to white space.

    Returns a row for each input row: ``row`` (all input columns), ``keep_id``
    (the smallest id of the equal texts), ``group_size``, ``kept`` and
    ``text_sha256``. A null text counts as empty, so null and empty texts are
    equal; a text of white space only is one space. A null id is kept only
    when no copy has an id. Repeated rows with the same id and text count in
    ``group_size``; one of them is kept.

    A text with more copies than a quarter of an average partition is split
    over several ranges by its ids. There are at most ``4 * partitions`` such
    texts, so their counts are small enough to broadcast; they are summed
    before any text is shuffled and replace the counts of the separate runs.
    """
    spark = docs.sparkSession
    plain, names = anonymous(docs)
    id_, body = names[docs.columns.index(doc_id)], names[docs.columns.index(text)]
    keyed = plain.withColumn("_digest", F.sha2(one_space(F.col(body)), 256))

    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.count()
    hot = (
        keyed.groupBy("_digest")
        .agg(F.min(id_).alias("_hot_keep"), F.count(F.lit(1)).alias("_hot_size"))
        .filter(F.col("_hot_size") * ranges > F.greatest(F.lit(rows), F.lit(ranges)))
    )
    salt = F.pmod(F.xxhash64(id_), F.ceil(F.col("_hot_size") * ranges / F.lit(max(rows, 1))))
    dealt = (
        keyed.join(F.broadcast(hot), "_digest", "left")
        .withColumn("_lead", F.substring(one_space(F.col(body)), 1, LEAD_CHARS))
        .withColumn("_salt", F.coalesce(salt, F.lit(0)))
        .repartitionByRange("_lead", "_digest", "_salt")
        .withColumn("_text", one_space(F.col(body)))
    )
    # Partitioned by the text itself: Spark compares each sorted row's text with the one before it.
    run = Window.partitionBy("_lead", "_digest", "_salt", "_text").orderBy(F.col(id_).asc_nulls_last())
    whole = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = (
        dealt.withColumn("_first", F.row_number().over(run) == 1)
        .withColumn("_keep", F.min(id_).over(whole))
        .withColumn("_size", F.count(F.lit(1)).over(whole))
        .withColumn("_keep", F.when(F.col("_hot_size").isNull(), F.col("_keep")).otherwise(F.col("_hot_keep")))
    )
    return marked.select(
        original_row(docs, names),
        F.col("_keep").alias("keep_id"),
        F.coalesce("_hot_size", "_size").alias("group_size"),
        (F.col("_first") & F.col(id_).eqNullSafe(F.col("_keep"))).alias("kept"),
        F.col("_digest").alias("text_sha256"),
    )


def duplicate_texts(spark: SparkSession, source: str) -> DataFrame:
    """Every document of the corpus with the copy that stays in its place."""
    marked = mark_copies(documents(spark, source))
    return marked.select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


DUPLICATE_TEXTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       sha256(body) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY body)
"""
