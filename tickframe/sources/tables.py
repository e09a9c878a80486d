"""Table access and stage storage.

Stages are Parquet folders.  A job's stages go under a run folder inside the
shared folder the session names in ``spark.checkpoint.dir`` (or
``tickframe.stage.dir`` when set), so executors on any node can read them and
a lost executor can recompute from a written stage instead of the whole
lineage.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def read_stage(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Parquet scan of a stage, whole or as a column subset (pruned at the scan)."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def stage_root(spark: SparkSession) -> str:
    """Shared folder for stages: ``tickframe.stage.dir`` or the checkpoint dir."""
    root = spark.conf.get("tickframe.stage.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "no shared folder: set spark.checkpoint.dir or tickframe.stage.dir")
        # A single-machine session with nothing configured: its own temporary
        # folder is shared by every task, so it serves as the stage folder.
        root = tempfile.mkdtemp(prefix="tickframe-")
        spark.sparkContext.setCheckpointDir(root + "/checkpoints")
        spark.conf.set("tickframe.stage.dir", root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared stage folder."""
    return f"{stage_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def write_stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet stage in place of an unfinished one; a marker file ends it.

    Every row is written once for each stage, so the files are packed with zstd, the tightest quick codec.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new run folder and read it back.

    Whatever reads the result more than once starts from the same written rows.
    """
    path = new_run_dir(df.sparkSession, name)
    write_stage(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_shape(df: DataFrame, by: str = "file_id") -> DataFrame:
    """Rows per value of ``by`` plus a total row (``by`` NULL), with the column count."""
    n_columns = len(df.columns)
    return (df.rollup(by).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.col(by).cast("bigint").alias(by),
                    F.col("rows").cast("bigint").alias("rows"),
                    F.lit(n_columns).cast("bigint").alias("n_columns")))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def fingerprint(spark: SparkSession, paths: list[str], code: str = "") -> str:
    """A short digest of every input file's path, size and modification time, and of ``code``.

    Files in subfolders count too.  Only their listing is read, not their content.
    """
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
             .agg(F.count(F.lit(1)), F.sum("length"),
                  F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())
    return hashlib.sha1(f"{paths}|{tuple(found)}|{code}".encode()).hexdigest()[:16]


def stage_exists(spark: SparkSession, path: str) -> bool:
    """Whether a stage was completely written (its commit marker is present)."""
    fs, p = _fs(spark, path + "/_SUCCESS")
    return bool(fs.exists(p))


def finished_stages(spark: SparkSession, folder: str) -> list[str]:
    """Names of the completely written stages directly under ``folder``, in order."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
    return [n for n in names if stage_exists(spark, f"{folder}/{n}")]


def publish(spark: SparkSession, tmp: str, final: str) -> None:
    """Move a finished stage into place; if another run published first, keep theirs."""
    fs, src = _fs(spark, tmp)
    _, dst = _fs(spark, final)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst) and not stage_exists(spark, final):
        raise RuntimeError(f"could not publish stage {final}")
