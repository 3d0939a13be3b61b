"""Ranks and running sums that stay distributed.

A window with no ``partitionBy`` moves every row into one task.  These
helpers give the same results while keeping the work spread out:

* ``global_rank`` range-partitions and sorts the rows, numbers them inside
  each partition from ``monotonically_increasing_id`` (which counts rows in
  partition order), and adds the sizes of all earlier partitions, taken
  from a table with one row per partition.
* ``running_sum`` splits the ordering key into fixed-size blocks, sums
  inside each block with a block-partitioned window, and adds the totals of
  all earlier blocks (one row per block).
* ``with_previous`` looks back inside each block, and from a block's first
  row to the last row of the block before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ID_SHIFT = 33  # monotonically_increasing_id puts the partition id in the upper 31 bits


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``rank_col`` following ``order`` across the whole frame.

    ``order`` must be a total order (end it with a unique key) so that
    recomputing a lost partition yields the same numbers.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from a random sample, so the partitioned rows are
    # stored once: the sizes and the numbered rows below see the same ones.
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint()
    ranged = ranged.withColumn("_rid", F.monotonically_increasing_id())
    ranged = ranged.withColumn("_pid", F.shiftright("_rid", _ID_SHIFT)).withColumn(
        "_local", F.col("_rid") - F.shiftleft(F.col("_pid"), _ID_SHIFT) + 1
    )
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a bounded table, so the window and broadcast are safe.
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    out = ranged.join(F.broadcast(offsets), "_pid")
    return out.withColumn(rank_col, (F.col("_local") + F.col("_offset")).cast("long")).drop(
        "_rid", "_pid", "_local", "_offset"
    )


def running_sum(
    df: DataFrame,
    order_col: str,
    value_cols: list[str],
    out_cols: list[str] | None = None,
    partition_by: tuple[str, ...] = (),
    block: int = 4096,
) -> DataFrame:
    """Add inclusive running sums of ``value_cols`` in ascending integer
    ``order_col`` (unique within ``partition_by``)."""
    out_cols = out_cols or [f"running_{c}" for c in value_cols]
    keys = list(partition_by)
    b = F.floor(F.col(order_col) / block)
    d = df.withColumn("_blk", b)
    inner = Window.partitionBy(*keys, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    d = d.select("*", *[F.sum(c).over(inner).alias(f"_in_{c}") for c in value_cols])
    totals = d.groupBy(*keys, "_blk").agg(*[F.sum(c).alias(f"_bt_{c}") for c in value_cols])
    # One row per block (and partition key): a small table by construction.
    prior = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_blk", *[F.coalesce(F.sum(f"_bt_{c}").over(prior), F.lit(0)).alias(f"_off_{c}") for c in value_cols]
    )
    out = d.join(offsets, keys + ["_blk"])
    for c, o in zip(value_cols, out_cols):
        out = out.withColumn(o, (F.col(f"_in_{c}") + F.col(f"_off_{c}")).cast("long"))
    return out.drop("_blk", *[f"_in_{c}" for c in value_cols], *[f"_off_{c}" for c in value_cols])


def with_previous(df: DataFrame, order: Column, columns: list[str], block: int = 1_000_000) -> DataFrame:
    """Add struct ``previous`` with the ``columns`` of the row before each one
    in ascending integer ``order`` (unique), null for the first."""
    row = F.struct(*columns)
    d = df.withColumn("_at", order).withColumn("_blk", F.floor(F.col("_at") / block))
    # One row per block: a small table by construction.
    lasts = d.groupBy("_blk").agg(F.max_by(row, "_at").alias("_last"))
    earlier = lasts.select("_blk", F.lag("_last").over(Window.orderBy("_blk")).alias("_earlier"))
    inside = F.lag(row).over(Window.partitionBy("_blk").orderBy("_at"))
    out = d.withColumn("_inside", inside).join(earlier, "_blk").withColumn("previous", F.coalesce("_inside", "_earlier"))
    return out.drop("_at", "_blk", "_inside", "_earlier")
