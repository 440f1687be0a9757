"""Small tables that a stream writes with each micro-batch, in one folder per epoch.

An epoch that is replayed after a crash writes its own folder again and reads only the folders
of earlier ones, so nothing is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runwatch.sources.tables import path_exists


def write_epoch(rows: DataFrame, path: str, epoch_id: int) -> None:
    """Write the rows of one epoch, replacing what an interrupted attempt left."""
    rows.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")


def read_epoch(spark: SparkSession, path: str, epoch_id: int, schema: str | T.StructType) -> DataFrame:
    """The rows of one epoch; none before the first one."""
    return spark.read.schema(schema).parquet(f"{path}/epoch={epoch_id}") if epoch_id >= 0 else spark.createDataFrame([], schema)


def read_epochs(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The rows of all epochs, or of those ``before`` one."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(path)
    return (rows if before is None else rows.where(F.col("epoch") < before)).drop("epoch")
