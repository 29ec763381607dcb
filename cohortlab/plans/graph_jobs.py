"""The cohort database as a graph: rows are numbered nodes, foreign keys are edges."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.ordering import dense_index, number_rows
from cohortlab.operators.quality import union_all
from cohortlab.plans.database import DatabaseBuilder
from cohortlab.plans.model import Database


def table_nodes(db: Database, root: str) -> dict[str, DataFrame]:
    """Write the node numbers of every table below ``root``, and return the tables' key columns with their ``child_idx``.

    A table with a primary key has a node for each distinct value of it,
    numbered in ascending order; its mapping is ``<root>/<table>``. In other
    tables each row is a node, and the mapping holds the rows' foreign keys.
    """
    numbered = {}
    for name, table in db.tables.items():
        keys = [k for k in table.fkey_col_to_pkey_table if k in table.df.columns]
        if table.pkey_col is None:
            numbered[name] = number_rows(table.df.select(*keys), f"{root}/{name}", "child_idx")
        else:
            dense_index(table.df, table.pkey_col, "child_idx").write.parquet(f"{root}/{name}")
            index = table.df.sparkSession.read.parquet(f"{root}/{name}")
            numbered[name] = table.df.select(table.pkey_col, *keys).distinct().join(index, table.pkey_col)
    return numbered


def graph_edges(db: Database, root: str) -> DataFrame:
    """One row for each row of a table and other node that it names: ``child_table, child_idx, parent_table, parent_idx``.

    Null and unknown keys give no edge. A row meets all its parents in one
    pass, so its edges carry one number.
    """
    spark = next(iter(db.tables.values())).df.sparkSession
    edges = []
    for name, rows in table_nodes(db, root).items():
        parents = db[name].fkey_col_to_pkey_table
        if not parents:
            continue
        for i, (key, parent) in enumerate(parents.items()):
            index = spark.read.parquet(f"{root}/{parent}").select(F.col(db[parent].pkey_col).alias(f"_k{i}"), F.col("child_idx").alias(f"_p{i}"))
            rows = rows.join(index, F.col(key) == F.col(f"_k{i}"), "left")
        named = F.array(*[F.struct(F.lit(p).alias("parent_table"), F.col(f"_p{i}").alias("parent_idx")) for i, p in enumerate(parents.values())])
        found = rows.select(F.lit(name).alias("child_table"), "child_idx", F.explode(named).alias("parent")).select("child_table", "child_idx", "parent.*")
        found = found.filter("parent_idx IS NOT NULL")
        edges.append(found if db[name].pkey_col is None else found.distinct())
    return union_all(edges)


def relational_graph_edges(spark: SparkSession, source: str) -> DataFrame:
    """The edges of the cohort database's graph, as a relational deep-learning model reads it."""
    builder = DatabaseBuilder(spark, source)
    return graph_edges(builder.build(embed=False), f"{builder.root}/graph-{uuid.uuid4().hex}")
