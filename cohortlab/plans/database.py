"""Building, checkpointing, snapshotting and exporting the cohort database.

``DatabaseBuilder`` materialises each built table once under
``<work>/databases/<source>/<parameters>/<table>``: a table whose write
committed is reused, anything else is recomputed. A build stopped after any
table therefore resumes where it stopped, and a build with other parameters
(age, stay bounds, cap, table list, drop lists) lands in another folder and
never sees these tables. Reading stored tables back also cuts the lineage, so
a lost executor recomputes from the stored table, not from the sources.

A *snapshot* is a self-contained copy: one folder per table and a manifest of
keys, foreign keys, time columns, row counts and the two cut-offs. Loading a
snapshot reads no source table.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.cohort import orphan_counts
from cohortlab.operators.images import BlockMeanModel, attach_embeddings, model_id
from cohortlab.operators.quality import union_all
from cohortlab.plans.cohort_db import PRIMARY_KEYS, CohortConfig, cohort_ids
from cohortlab.plans.splits import assign_split, cutoffs_frame, split_counts_of, temporal_cutoffs
from cohortlab.plans.cohort_plan import CohortPlan
from cohortlab.plans.image_jobs import default_store, study_images
from cohortlab.plans.model import Database, Table, find_time_col, foreign_keys
from cohortlab.plans.tasks import procedure_link_task, pneumonia_task, ventilation_task
from cohortlab.session import work_path
from cohortlab.sources.embedding_store import EmbeddingStore
from cohortlab.sources.tables import Sources
from cohortlab.sources.storage import FORMAT_VERSION, materialize_table, stored_version, read_json_records, read_table, source_tag, write_json_records, write_table

BUILD_FORMAT = FORMAT_VERSION

MANIFEST_SCHEMA = "table_name string, row_count bigint, primary_key string, time_column string"

TASKS = ("ventilation_24h", "pneumonia_next_7d", "procedure_link")


class DatabaseBuilder:
    """Builds the cohort tables of one source under one set of parameters.

    ``sources`` reads the source's tables; by default they are typed tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        config: CohortConfig = CohortConfig(),
        root: str | None = None,
        model_factory: Callable = BlockMeanModel,
        on_table_done: Callable[[str], None] | None = None,
        sources: Sources | None = None,
    ):
        self.spark = spark
        self.source = source
        self.config = config
        self.root = root or work_path(spark, "databases", source_tag(spark, source), f"v{BUILD_FORMAT}-{config.fingerprint()}")
        self.model_factory = model_factory
        self.on_table_done = on_table_done
        self.plan = CohortPlan(spark, source, config, sources)
        self._stored: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _materialize(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._stored:
            fresh = stored_version(self.spark, self.path(name)) is None
            self._stored[name] = materialize_table(self.spark, self.path(name), compute)
            if fresh and self.on_table_done is not None:
                self.on_table_done(name)
        return self._stored[name]

    # Scoping tables come first: everything else is cut down by their ids.
    def _scope(self) -> None:
        patients = self._materialize("patients", lambda: self.plan.patients)
        self.plan.__dict__["patients"] = patients
        icustays = self._materialize("icustays", lambda: self.plan.icustays)
        self.plan.__dict__["icustays"] = icustays
        self.plan.__dict__["ids"] = cohort_ids(icustays)

    def table(self, name: str) -> DataFrame:
        """The stored built table ``name`` (building it and what it needs first)."""
        self._scope()
        if name in ("patients", "icustays"):
            return self._stored[name]
        if name == "chexpert":
            self.plan.__dict__["metadata"] = self.table("metadata")
        return self._materialize(name, lambda: self.plan.table(name))

    def embedding_store(self) -> EmbeddingStore:
        return default_store(self.spark, self.source, self.model_factory)

    def metadata_with_embeddings(self) -> DataFrame:
        """Cohort studies with ``image_embedding`` from the store (zeros when missing)."""
        studies = self.table("metadata")

        def compute() -> DataFrame:
            store = self.embedding_store().upsert(study_images(studies, self.plan.src.cxr_images), self.model_factory)
            return attach_embeddings(studies, store, one_per_key=True)

        return self._materialize(f"metadata_embedded_{model_id(self.model_factory)}", compute)

    def task(self, name: str) -> DataFrame:
        """A stored task table built from the stored cohort tables."""

        def ventilation() -> DataFrame:
            return ventilation_task(self.table("metadata"), self.table("procedureevents"), self.table("d_items"))

        def pneumonia() -> DataFrame:
            return pneumonia_task(self.table("metadata"), self.table("chexpert"))

        def procedure_link() -> DataFrame:
            return procedure_link_task(self.table("metadata"), self.table("procedureevents"), self.table("d_items"))

        builders = {"ventilation_24h": ventilation, "pneumonia_next_7d": pneumonia, "procedure_link": procedure_link}
        return self._materialize(f"tasks/{name}", builders[name])

    def build(self, embed: bool = True, parallel_jobs: int = 4) -> Database:
        """Build every table of the configured list, the cut-offs and the build report.

        The scoping tables and the studies come first; the remaining tables
        (and the image embedding) depend only on them and are submitted as
        concurrent Spark jobs, up to ``parallel_jobs`` at a time.
        """
        self.table("metadata")
        rest = [n for n in self.config.tables if n not in ("patients", "icustays", "metadata")]
        steps = [lambda n=n: self.table(n) for n in rest]
        if embed and "metadata" in self.config.tables:
            steps.append(self.metadata_with_embeddings)
        with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
            for future in [pool.submit(step) for step in steps]:
                future.result()
        tables: dict[str, Table] = {}
        pkeys = {t: PRIMARY_KEYS.get(t) for t in self.config.tables}
        for name in self.config.tables:
            df = self.metadata_with_embeddings() if (name == "metadata" and embed) else self.table(name)
            tables[name] = Table(
                df=df,
                pkey_col=pkeys[name],
                # The ids beside a patient's own say which stay was chosen; they aren't references.
                fkey_col_to_pkey_table={} if name == "patients" else foreign_keys(df.columns, pkeys, name),
                time_col=find_time_col(df.columns),
            )
        val, test = self.cutoffs()
        db = Database(tables, val, test)
        self._report(db)
        return db

    def cutoffs(self) -> tuple[dt.datetime, dt.datetime]:
        """The validation and test cut-offs of the study times, stored with the tables."""
        studies = self.table("metadata")
        row = materialize_table(self.spark, self.path("cutoffs"), lambda: cutoffs_frame(self.spark, *temporal_cutoffs(studies))).first()
        return row["val_timestamp"], row["test_timestamp"]

    def label_orphans(self) -> DataFrame:
        """Finding label rows of the cohort's patients: before, kept, and dropped for want of a study; stored with the tables."""
        studies = self.table("metadata")
        labels = self.plan.src.cxr_chexpert.join(self.plan.ids["subject_id"], "subject_id", "left_semi")
        return materialize_table(self.spark, self.path("reports/label_orphans"), lambda: orphan_counts(labels, studies, "Study_ID", "study_id"))

    def _report(self, db: Database) -> None:
        """Store what the build dropped and how its studies are split, under ``reports``."""
        if "chexpert" in db.tables:
            self.label_orphans()
        studies = self.table("metadata")
        materialize_table(self.spark, self.path("reports/split_counts"), lambda: split_counts_of(studies, db.val_timestamp, db.test_timestamp))


def manifest_records(db: Database) -> list[dict]:
    records = []
    for name, t in db.tables.items():
        records.append(
            {
                "table_name": name,
                "row_count": t.df.count(),
                "primary_key": t.pkey_col,
                "time_column": t.time_col,
                "foreign_keys": t.fkey_col_to_pkey_table,
            }
        )
    return records


def manifest_frame(spark: SparkSession, records: list[dict]) -> DataFrame:
    rows = [(r["table_name"], r["row_count"], r["primary_key"], r["time_column"]) for r in records]
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def save_snapshot(db: Database, path: str) -> list[dict]:
    """Write one folder per table and a manifest (keys, time columns, cut-offs); return the manifest."""
    spark = next(iter(db.tables.values())).df.sparkSession
    for name, t in db.tables.items():
        t.df.write.mode("overwrite").parquet(f"{path}/tables/{name}")
    stored = Database({n: Table(read_table(spark, f"{path}/tables/{n}"), t.pkey_col, t.fkey_col_to_pkey_table, t.time_col) for n, t in db.tables.items()})
    records = manifest_records(stored)
    cutoffs = {"val_timestamp": db.val_timestamp.isoformat(), "test_timestamp": db.test_timestamp.isoformat()}
    write_json_records(spark, [{"kind": "table", **r} for r in records] + [{"kind": "cutoffs", **cutoffs}], f"{path}/manifest")
    return records


def load_snapshot(spark: SparkSession, path: str) -> Database:
    """Load a snapshot: its tables, keys and stored cut-offs. No source table is read."""
    records = read_json_records(spark, f"{path}/manifest")
    tables = {}
    val = test = None
    for r in records:
        if r["kind"] == "cutoffs":
            val = dt.datetime.fromisoformat(r["val_timestamp"])
            test = dt.datetime.fromisoformat(r["test_timestamp"])
        else:
            tables[r["table_name"]] = Table(read_table(spark, f"{path}/tables/{r['table_name']}"), r["primary_key"], r["foreign_keys"], r["time_column"])
    order = [r["table_name"] for r in records if r["kind"] == "table"]
    return Database({n: tables[n] for n in order}, val, test)


def snapshot_path(spark: SparkSession, source: str, config: CohortConfig = CohortConfig()) -> str:
    return work_path(spark, "snapshots", source_tag(spark, source), f"v{BUILD_FORMAT}-{config.fingerprint()}")


def scope_violations(db: Database, ids: dict[str, DataFrame]) -> DataFrame:
    """Per built table and id column: rows whose id is null or outside the cohort's id list.

    Each table is read once: its id columns are left-joined to the id lists in
    turn and one aggregate counts the misses of every column.
    """
    frames = []
    for name in ("admissions", "icustays", "chartevents", "procedureevents", "metadata", "chexpert"):
        if name not in db.tables:
            continue
        df = db.df(name)
        keys = [k for k in ids if k in df.columns]
        if not keys:
            continue
        joined = df.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)])
        for i, k in enumerate(keys):
            hits = ids[k].select(F.col(k).alias(f"_id{i}")).withColumn(f"_in{i}", F.lit(True))
            joined = joined.join(hits, F.col(f"_k{i}") == F.col(f"_id{i}"), "left")
        counts = joined.agg(*[F.count_if(F.col(f"_in{i}").isNull()).cast("bigint").alias(f"_o{i}") for i in range(len(keys))])
        rows = [F.struct(F.lit(name).alias("table_name"), F.lit(k).alias("column_name"), F.col(f"_o{i}").alias("outside_rows")) for i, k in enumerate(keys)]
        frames.append(counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*"))
    return union_all(frames)


def write_task_splits(tasks: dict[str, DataFrame], val: dt.datetime, test: dt.datetime, root: str) -> dict[tuple[str, str], DataFrame]:
    """Write each task's train, validation and test tables; return them read back."""
    out = {}
    for name, df in tasks.items():
        split = assign_split(df, val, test)
        for s in ("train", "validation", "test"):
            out[(name, s)] = write_table(split.filter(F.col("split") == s).drop("split"), f"{root}/{name}/{s}")
    return out
