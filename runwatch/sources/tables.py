"""Reading inputs under declared schemas and replacing stored tables.

Inputs are Parquet datasets named after the table (``<folder>/<name>.parquet``)
and are always read with the schema declared in :mod:`runwatch.schemas`, so
column pruning and filter push-down reach the Parquet scan and a changed type
fails loudly.  Stored tables are replaced whole: ``overwrite_table`` uses
static partition overwrite, so a partition missing from the new data is
removed instead of surviving from an older write.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from runwatch import schemas


def read_input(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the raw input ``name`` from ``folder`` under its declared schema."""
    declared = schema if schema is not None else schemas.RAW_INPUTS[name]
    return spark.read.schema(declared).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_stored_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored monitoring table back under its declared schema and column order."""
    schema = schemas.MONITORING_TABLES[name]
    df = spark.read.schema(schema).format(fmt).load(path)
    return df.select(*schema.fieldNames())


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet", gathered: bool = False
) -> None:
    """Replace the whole contents of the table at ``path`` with ``df``.

    The write forces static partition overwrite for this write only, so
    partitions absent from ``df`` disappear (dynamic overwrite would keep
    them).  Rewriting the same data twice leaves the same table.  Rows are first
    gathered by partition, so the number of files follows the amount of data;
    ``gathered`` tells that they are read in that order and needn't be shuffled.
    """
    if partition_by and not gathered:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").format(fmt).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system that Spark reads."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path)


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file, in any file system that Spark writes to."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(jvm_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def complete_folders(spark: SparkSession, parent: str, marker: str = "_SUCCESS") -> list[str]:
    """The sub-folders of ``parent`` that hold ``marker``, by name; a write that was interrupted left none."""
    if not path_exists(spark, parent):
        return []
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(parent)
    found = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(jvm_path)
    names = sorted(status.getPath().getName() for status in found)
    return [f"{parent}/{name}" for name in names if path_exists(spark, f"{parent}/{name}/{marker}")]


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for intermediate or published tables of one run.

    It lies under the cluster's shared ``spark.checkpoint.dir`` or, where that is
    unset, in the warehouse.  Every executor can reach both, so written tables
    survive the loss of an executor.  The folder does not exist yet; the caller
    creates it by writing to it.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    base = base or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/runwatch/{purpose}/{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage; the session's checkpoint folder is set if it has none."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(work_folder(df.sparkSession, "checkpoints"))
    return df.checkpoint()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Compute ``df`` once: write it to a new work folder and read it back, for steps that pass over it several times."""
    path = f"{work_folder(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
