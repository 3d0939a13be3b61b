"""Tables kept as versions, each of which names the folders it consists of.

Rows lie in one folder per part, such as a day.  A change writes only the parts
it touches to new folders and commits the next version, which names those and
every untouched folder of the version before.  Readers take the newest
committed version, so they never see a half-made change.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "version int, part long, folder string"


def data_folder(table: str) -> str:
    return f"{table}/data"


def write_parts(rows: DataFrame, table: str, part: str, within: tuple[str, ...] = (), placed: bool = False) -> dict[int, str]:
    """Write ``rows`` to a new folder for each value of their column ``part``,
    partitioned by the columns ``within`` it; not committed yet.  Adaptive
    execution splits parts that hold many rows."""
    folder, by = f"{data_folder(table)}/change={uuid.uuid4().hex[:12]}", ["part", *within]
    parts = rows.withColumn("part", F.col(part).cast("long"))
    (parts if placed else parts.hint("rebalance", *by)).write.partitionBy(*by).parquet(folder)
    # One row per part; only folder names are read.
    written = rows.sparkSession.read.schema("part long").parquet(folder).select("part").distinct().collect()
    return {p: f"{folder}/part={p}" for (p,) in written}


def commit(spark: SparkSession, table: str, version: int, parts: dict[int, str]) -> None:
    rows = spark.createDataFrame([(version, *part) for part in parts.items()] or [(version, None, None)], MANIFEST)
    rows.coalesce(1).write.mode("append").parquet(f"{table}/manifest")


def current(spark: SparkSession, table: str) -> tuple[int, dict[int, str]]:
    """The newest version and the folder of each of its parts."""
    manifest = spark.read.schema(MANIFEST).parquet(f"{table}/manifest")
    version = manifest.agg(F.max("version")).first()[0]
    rows = manifest.filter(F.col("version") == version).collect()
    return version, {r.part: r.folder for r in rows if r.folder is not None}


def read_parts(spark: SparkSession, folders, schema) -> DataFrame:
    """The rows in ``folders``, which may be none."""
    folders = list(folders)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_current(spark: SparkSession, table: str, schema) -> DataFrame:
    return read_parts(spark, current(spark, table)[1].values(), schema)
