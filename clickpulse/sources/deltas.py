"""Tables keyed by micro-batch: written one batch partition at a time with
dynamic partition overwrite, so writing a batch again (a replay after a
restart) replaces that batch instead of adding to it.

A backfill of many small batches is packed: a day's batches share a folder,
and rows carry the attempt that wrote them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def write_batches(df: DataFrame, path: str, partition_col: str | list[str] = "batch_id", cluster: bool = False) -> None:
    """Replace the ``partition_col`` partitions present in ``df`` at ``path``.

    A micro-batch writes one partition from all its tasks.  A backfill of
    many batches sets ``cluster``: rows are rebalanced by the partition
    column, so small batches are written as one file each while adaptive
    execution splits a batch holding a large share of the rows over
    several tasks.
    """
    if cluster:
        df = df.hint("rebalance", partition_col)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def read_if_present(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, or an empty one if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a batch-partitioned table with its declared schema, so partition
    values keep their type instead of being inferred."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_and_read(df: DataFrame, path: str, partition_col: str = "batch_id") -> DataFrame:
    """Write ``df`` batch-partitioned at ``path`` and return the table read back."""
    write_batches(df, path, partition_col, cluster=True)
    return read_batches(df.sparkSession, path, df.schema)


#: Minute batches whose rows lie in one folder: a day.
PACKED = 1440


def write_packed(deltas: DataFrame, path: str, attempt: int = 0, placed: bool = False) -> None:
    """Add the batches in ``deltas`` to the table at ``path``, a folder per day.

    A batch may be written again with a higher ``attempt``, whose rows then
    count instead of the earlier ones.  Rows that are ``placed`` lie together by
    day already and are written without a shuffle."""
    rows = deltas.withColumn("attempt", F.lit(attempt).cast("long")).withColumn("day", F.floor(F.col("batch_id") / PACKED))
    rows = rows if placed else rows.hint("rebalance", "day")
    rows.write.mode("append").partitionBy("day").parquet(path)


def read_packed(spark: SparkSession, path: str, schema) -> DataFrame:
    """Of each batch written by ``write_packed`` the rows of its newest attempt."""
    rows = spark.read.schema(f"{schema.toDDL()}, attempt long, day long").parquet(path)
    newest = rows.groupBy(F.col("batch_id").alias("batch"), F.col("day").alias("of")).agg(F.max("attempt").alias("newest"))
    wins = (F.col("day") == F.col("of")) & (F.col("batch_id") == F.col("batch")) & (F.col("attempt") == F.col("newest"))
    # One row per batch, so the deltas stay where they are.
    return rows.join(F.broadcast(newest), wins, "left_semi").select(*schema.fieldNames())
