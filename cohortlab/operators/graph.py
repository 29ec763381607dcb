"""Connected components of an id graph by minimum-label propagation with pointer jumping.

Nodes are ``(node_type, node_id)`` pairs; every node starts labelled by
itself and repeatedly takes the smallest label among itself and its
neighbours, then its label's label, until no label changes. Each round is a
few joins and a grouped minimum (combined map-side). The labels are
checkpointed to the shared folder every round, so the plan does not grow and
a lost executor recomputes one round, not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of an undirected graph.

    ``edges`` has ``src_type, src_id, dst_type, dst_id``. Returns
    ``node_type, node_id, component`` where ``component`` is the smallest
    ``node_id`` in the node's component.

    Each label is a node, ``(label_id, label_type)``, ordered by id then type.
    A round takes the smallest label among a node and its neighbours, then
    jumps: a node takes its label's own label. Jumping shortens the paths
    labels travel, so long chains need far fewer rounds than their length.
    """
    both = (
        edges.select("src_type", "src_id", "dst_type", "dst_id")
        .unionByName(edges.select(F.col("dst_type").alias("src_type"), F.col("dst_id").alias("src_id"), F.col("src_type").alias("dst_type"), F.col("src_id").alias("dst_id")))
        .dropna()
        .distinct()
    )
    both = cut_lineage(both)
    nodes = both.select(F.col("src_type").alias("node_type"), F.col("src_id").alias("node_id")).distinct()
    labels = cut_lineage(nodes.withColumn("label", F.struct(F.col("node_id").alias("id"), F.col("node_type").alias("type"))))
    while True:
        offers = (
            both.join(labels.withColumnRenamed("node_type", "src_type").withColumnRenamed("node_id", "src_id"), ["src_type", "src_id"])
            .groupBy(F.col("dst_type").alias("node_type"), F.col("dst_id").alias("node_id"))
            .agg(F.min("label").alias("_offer"))
        )
        spread = labels.join(offers, ["node_type", "node_id"], "left").select(
            "node_type", "node_id", F.least("label", F.coalesce("_offer", "label")).alias("label")
        )
        targets = spread.select(F.col("node_type").alias("_lt"), F.col("node_id").alias("_lid"), F.col("label").alias("_jump"))
        jumped = spread.join(targets, (F.col("label.type") == F.col("_lt")) & (F.col("label.id") == F.col("_lid")), "left").select(
            "node_type", "node_id", F.least("label", F.coalesce("_jump", "label")).alias("label")
        )
        updated = cut_lineage(
            jumped.join(labels.withColumnRenamed("label", "_old"), ["node_type", "node_id"]).withColumn("_changed", F.col("label") != F.col("_old")).drop("_old")
        )
        changed = updated.filter(F.col("_changed")).count()
        labels = updated.drop("_changed")
        if changed == 0:
            return labels.select("node_type", "node_id", F.col("label.id").alias("component"))


def id_edges(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Edges between every pair of the given id columns within each row.

    ``columns`` maps a column name to its node type; names absent from ``df``
    are skipped. Rows with a null id give no edge for that id. Every other id
    also has an edge to itself, so one without a partner is a component.
    """
    names = [c for c in columns if c in df.columns]
    node = lambda c: (F.lit(columns[c]), F.col(c).cast("bigint"))
    pairs = []
    for i, a in enumerate(names):
        for b in names[i:]:  # an id with itself keeps ids that stand alone
            (src_type, src_id), (dst_type, dst_id) = node(a), node(b)
            pairs.append(F.struct(src_type.alias("src_type"), src_id.alias("src_id"), dst_type.alias("dst_type"), dst_id.alias("dst_id")))
    return df.select(F.explode(F.array(*pairs)).alias("edge")).select("edge.*").dropna().distinct()
