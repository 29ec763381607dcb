"""Training inputs without a look into the future: study tables, finding changes and a database cut in time."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.functions.timefuncs import MICROS_PER_DAY, MICROS_PER_HOUR, epoch_micros, ntz_literal
from cohortlab.operators.cleaning import recode_labels
from cohortlab.operators.quality import union_all
from cohortlab.operators.temporal import window_join
from cohortlab.plans.cohort_jobs import all_studies
from cohortlab.plans.database import DatabaseBuilder
from cohortlab.plans.model import Database, Table
from cohortlab.plans.splits import assign_split
from cohortlab.plans.tasks import pneumonia_task, ventilation_task
from cohortlab.sources.storage import materialize_table
from cohortlab.sources.tables import Sources

LOOKBACK = dt.timedelta(hours=24)


def last_known(df: DataFrame, entity: str, time: str, state: str, out: str) -> DataFrame:
    """Add ``out``: the ``state`` at the entity's latest earlier time that has one; of several there, the highest.

    An as-of join of a table with itself. Rows at the same time don't see each
    other.
    """
    earlier = Window.partitionBy(entity).orderBy(epoch_micros(time)).rangeBetween(Window.unboundedPreceding, -1)
    known = F.when(F.col(state).isNotNull(), F.struct(F.col(time), F.col(state)))
    return df.withColumn(out, F.max(known).over(earlier).getField(state))


def study_rows(builder: DatabaseBuilder) -> DataFrame:
    """One row for each cohort study with a time: what was known then, its two labels and its split."""
    studies = builder.table("metadata").select("study_id", "subject_id", "study_time").filter("study_time IS NOT NULL")
    findings = recode_labels(builder.table("chexpert").select("study_id", "Pneumonia"), "Pneumonia").groupBy("study_id").agg(F.max("Pneumonia").alias("_pneumonia"))
    rows = last_known(studies.join(findings, "study_id", "left"), "subject_id", "study_time", "_pneumonia", "last_pneumonia")
    in_order = Window.partitionBy("subject_id").orderBy("study_time")
    rows = rows.withColumn("prior_studies", (F.rank().over(in_order) - 1).cast("bigint")).drop("_pneumonia")

    started = builder.table("icustays").groupBy("subject_id").agg(F.min("intime").alias("_intime"))
    hours = (epoch_micros("study_time") - epoch_micros("_intime")) / MICROS_PER_HOUR
    orders = builder.table("procedureevents").select("subject_id", "orderid", "starttime")
    recent = window_join(studies, orders, "subject_id", "study_time", "starttime", -LOOKBACK, dt.timedelta(0))
    ventilation = ventilation_task(builder.table("metadata"), builder.table("procedureevents"), builder.table("d_items"), keep=["study_id"])
    pneumonia = pneumonia_task(builder.table("metadata"), builder.table("chexpert"), keep=["study_id"])
    joined = (
        rows.join(builder.table("patients").select("subject_id", "age", "gender"), "subject_id", "left")
        .join(started, "subject_id", "left")
        .join(recent.groupBy("study_id").agg(F.countDistinct("orderid").alias("_orders")), "study_id", "left")
        .join(ventilation.select("study_id", "ventilation_24h"), "study_id", "left")
        .join(pneumonia.groupBy("study_id").agg(F.max("pneumonia_next_7d").alias("pneumonia_next_7d")), "study_id", "left")
        .withColumn("hours_in_icu", F.when(hours >= 0, hours))
        .withColumn("prior_procedures", F.coalesce("_orders", F.lit(0)))
    )
    columns = ["study_id", "subject_id", "study_time", "age", "gender", "hours_in_icu", "prior_studies", "last_pneumonia", "prior_procedures", "ventilation_24h", "pneumonia_next_7d"]
    return assign_split(joined.select(*columns), *builder.cutoffs())


def study_training_table(spark: SparkSession, source: str) -> DataFrame:
    """The training rows of all cohort studies (stored with the database)."""
    builder = DatabaseBuilder(spark, source)
    return materialize_table(spark, builder.path("study_training"), lambda: study_rows(builder))


def consecutive_changes(studies: DataFrame, labels: DataFrame, findings: list[str]) -> DataFrame:
    """How each finding changes from a patient's labelled study to the next: ``finding, from_state, to_state, n, mean_days``.

    A study read several times has the highest state of its rows, with
    uncertain as positive and unmentioned as negative.
    """
    for name in findings:
        labels = recode_labels(labels, name)
    states = labels.groupBy("study_id").agg(F.array(*[F.max(name) for name in findings]).alias("state"))
    in_order = Window.partitionBy("subject_id").orderBy("study_time", "study_id")
    following = F.lead(F.struct("study_time", "state")).over(in_order)
    pairs = studies.join(states, "study_id").withColumn("next", following).filter("next IS NOT NULL")
    days = (epoch_micros("next.study_time") - epoch_micros("study_time")) / MICROS_PER_DAY
    changes = F.explode(F.arrays_zip(F.array(*map(F.lit, findings)).alias("finding"), F.col("state").alias("from_state"), F.col("next.state").alias("to_state")))
    each = pairs.select(days.alias("days"), changes.alias("change")).select("days", F.col("change").getField("finding").alias("finding"), F.col("change").getField("from_state").alias("from_state"), F.col("change").getField("to_state").alias("to_state"))
    return each.groupBy("finding", "from_state", "to_state").agg(F.count(F.lit(1)).alias("n"), F.avg("days").alias("mean_days"))


def finding_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Changes of all X-ray findings between consecutive studies, over every study of the source."""
    labels = Sources(spark, source).cxr_chexpert.withColumnRenamed("Study_ID", "study_id")
    findings = [c for c in labels.columns if c not in ("subject_id", "study_id")]
    studies = all_studies(spark, source).filter("study_time IS NOT NULL").select("study_id", "subject_id", "study_time")
    return consecutive_changes(studies, labels, findings)


def cut_before(db: Database, end: dt.datetime, root: str) -> Database:
    """Write the database as it was before ``end`` to ``root``, and return it.

    In a table with a time column only earlier rows stay; a null time goes. A
    row that names a removed row by a foreign key goes too, and so on along
    the keys. Rows that name nothing, or a row that was never there, stay.
    """
    spark = next(iter(db.tables.values())).df.sparkSession
    kept: dict[str, Table] = {}
    removed: dict[str, DataFrame] = {}
    waiting = list(db.tables)
    while waiting:
        # Parents first: a table is cut when all tables that it refers to are.
        name = next(n for n in waiting if not set(db[n].fkey_col_to_pkey_table.values()) & set(waiting))
        waiting.remove(name)
        table = db[name]
        rows = table.df if table.time_col is None else table.df.filter(F.col(table.time_col) < ntz_literal(end))
        gone = {key: removed[parent] for key, parent in table.fkey_col_to_pkey_table.items() if parent in removed}
        for key, ids in gone.items():
            rows = rows.join(ids.withColumnRenamed(ids.columns[0], key), key, "left_anti")
        rows.select(*table.df.columns).write.parquet(f"{root}/{name}")
        stored = spark.read.parquet(f"{root}/{name}")
        kept[name] = Table(stored, table.pkey_col, table.fkey_col_to_pkey_table, table.time_col)
        if table.pkey_col and (table.time_col or gone):
            removed[name] = table.df.select(table.pkey_col).distinct().join(stored.select(table.pkey_col), table.pkey_col, "left_anti")
    return Database({name: kept[name] for name in db.tables}, db.val_timestamp, db.test_timestamp)


def database_before_test_period(spark: SparkSession, source: str) -> DataFrame:
    """Write the cohort database without its test period; rows before and after and the last time of each table."""
    builder = DatabaseBuilder(spark, source)
    db = builder.build(embed=False)
    cut = cut_before(db, db.test_timestamp, f"{builder.root}/before_test-{uuid.uuid4().hex}")
    reports = []
    for name, table in cut.tables.items():
        last = F.max(table.time_col) if table.time_col else F.lit(None).cast("timestamp_ntz")
        before = db.df(name).agg(F.count(F.lit(1)).alias("rows_before"))
        after = table.df.agg(F.count(F.lit(1)).alias("rows_kept"), last.alias("last_time"))
        reports.append(before.join(after).select(F.lit(name).alias("table_name"), "rows_before", "rows_kept", "last_time"))  # one row each
    return union_all(reports)
