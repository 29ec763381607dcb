"""Writing and re-reading stored tables on the shared file system.

All I/O goes through Spark and the Hadoop file system of the session, so the
same code works on a local disk, HDFS or an object store. A table counts as
stored only when Spark's commit marker (``_SUCCESS``) is present, so a run
stopped half-way is never mistaken for a finished one.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession


# Names the form of stored tables and states in their paths. Raise it when a change of
# the library makes earlier ones wrong; other changes keep them.
FORMAT_VERSION = "f2"


def source_tag(spark: SparkSession, source: str, contents: bool = True) -> str:
    """A short stable name for a source export, used in stored paths.

    With ``contents`` it covers the source's location and the names, sizes
    and modification times of its files, one level of table folders deep, so
    an export refreshed in place gets new stored tables on any file system
    that Spark reads. Without ``contents`` it names the location only, for
    state that must persist while new files arrive (streams, the embedding
    store). A catalog database is named by its name and, with ``contents``, by
    the files of its tables, which every refresh writes anew.
    """
    if not is_folder(spark, source):
        files = [f for t in spark.catalog.listTables(source) if not t.isTemporary for f in sorted(spark.table(f"{source}.{t.name}").inputFiles())] if contents else []
        return hashlib.sha256("\n".join([source, *files]).encode()).hexdigest()[:12]
    fs, path = fs_path(spark, source)
    digest = hashlib.sha256(str(fs.makeQualified(path).toString()).encode())
    if contents:
        for entry in sorted(fs.listStatus(path), key=lambda e: e.getPath().getName()):
            files = fs.listStatus(entry.getPath()) if entry.isDirectory() else [entry]
            for f in sorted(files, key=lambda e: e.getPath().getName()):
                digest.update(f"{entry.getPath().getName()}/{f.getPath().getName()}:{f.getLen()}:{f.getModificationTime()}".encode())
    return digest.hexdigest()[:12]


def params_tag(params: dict) -> str:
    """A short stable hash of a parameter dictionary."""
    return hashlib.sha256(json.dumps(params, sort_keys=True, default=str).encode()).hexdigest()[:16]


def fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = fs_path(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose write job finished."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the stored table, read back lazily."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def list_dirs(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Sub-folders of ``path`` whose name starts with ``prefix``, sorted (empty when ``path`` is absent)."""
    fs, p = fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(st.getPath().toString()) for st in fs.listStatus(p) if st.isDirectory() and st.getPath().getName().startswith(prefix))


def stored_version(spark: SparkSession, path: str) -> str | None:
    """The committed version folder of a read-through table at ``path``, if any."""
    committed = [d for d in list_dirs(spark, path, "v-") if is_committed(spark, d)]
    return committed[0] if committed else None


def materialize_table(spark: SparkSession, path: str, compute) -> DataFrame:
    """Read-through checkpoint: reuse the committed table at ``path`` or compute and store it.

    Each attempt writes its own ``v-<id>`` folder and readers take the first
    committed one, so a stopped attempt leaves nothing that counts and two
    runs building the same table at once never overwrite each other.
    ``path`` must name every parameter ``compute`` depends on (see
    ``params_tag``), so a stored table is never returned for other parameters.
    """
    found = stored_version(spark, path)
    if found is None:
        target = f"{path.rstrip('/')}/v-{uuid.uuid4().hex}"
        compute().write.mode("errorifexists").parquet(target)
        found = stored_version(spark, path)
    return read_table(spark, found)


def write_json_records(spark: SparkSession, records: list[dict], path: str) -> None:
    """Store small metadata records (a manifest) as one JSON file, through Spark."""
    lines = [json.dumps(r, sort_keys=True, default=str) for r in records]
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_json_records(spark: SparkSession, path: str) -> list[dict]:
    return [json.loads(r.value) for r in spark.read.text(path).collect()]
