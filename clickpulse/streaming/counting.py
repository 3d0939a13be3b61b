"""The counting stream.

Reads topic records (Kafka, or Parquet record files arriving in a folder),
and per micro-batch:

1. drops redelivered copies of a record position, and skips the batch when
   nothing is left;
2. validates and decodes every record once (the batch is persisted, so the
   side outputs below reuse it);
3. writes rejected records with a reason to ``rejects`` and accepted events
   with their record position to ``events``;
4. optionally appends the accepted events to the partitioned ``archive``;
5. writes the batch's count deltas of the ten breakdowns
   (``rollup_deltas``), its per-window, per-type counts (``window_deltas``)
   and per-window distinct-user sketches (``window_sketches``);
6. brings the counters that have not expired up to date (``live``);
7. optionally writes one metric snapshot (``snapshots``), keeping the
   users seen so far in ``seen_users``;
8. optionally writes what it adds to each user's visits (``visits``).

Every table is partitioned by ``batch_id`` and written with dynamic
partition overwrite, so a batch replayed after a restart replaces its own
output instead of adding to it; the batch's processing time is recorded in
``batches`` on first run and reused on replay.  Together with the
checkpoint this makes the output exactly-once.  All-time and per-window
results are read by summing the deltas (``clickpulse.streaming.views``):
late records of any age update their window, and no watermark drops them.
Archive and snapshot failures are logged and do not stop the stream.

A record position counts once, however late or far apart its copies arrive:
the offsets of every batch are kept in ``positions``, one bit each, and a
batch is checked against the earlier ones in the ranges it touches.  No
record is dropped for its age.

Every ``compact_every`` batches the tables are compacted, so a batch lists and
reads as much in an old stream as in a new one.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta, timezone

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.functions.events import EVENT_FIELDS
from clickpulse.functions.timeparse import event_time
from clickpulse.operators import rollups
from clickpulse.operators.decode import POSITION, checked_records
from clickpulse.operators.visits import visit_parts
from clickpulse.operators.windows import users_sketch, windowed
from clickpulse.sources import archive as archive_io
from clickpulse.sources import deltas as delta_io
from clickpulse.streaming import generations, tables, views
from clickpulse.streaming.compaction import compact
from clickpulse.streaming.generations import Generation

log = logging.getLogger(__name__)

#: Offsets whose maps lie together.
OFFSET_RANGE = 2**25


def span() -> Column:
    """The part of the offsets that one map holds."""
    return F.bitmap_bucket_number("record_offset").alias("span")


def offset_range() -> Column:
    return F.floor(F.col("record_offset") / OFFSET_RANGE).alias("offset_range")


def in_map(offsets: str) -> Column:
    """Whether ``record_offset`` is set in its span's map of ``offsets``."""
    bit = F.bitmap_bit_position("record_offset")
    byte = F.conv(F.hex(F.substring(offsets, F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1


class CountingStream:
    """Per-batch processing of the counting stream, writing under ``root``."""

    def __init__(
        self,
        root: str,
        archive: bool = False,
        snapshots: bool = False,
        ttl: str = "1 hour",
        clock=None,
        compact_every: int | None = 100,
        visits: bool = False,
    ):
        self.root = root.rstrip("/")
        self.archive = archive
        self.snapshots = snapshots
        self.ttl = ttl
        self.clock = clock or (lambda: datetime.now(timezone.utc))
        self.compact_every = compact_every
        self.visits = visits

    def _begin(self, spark: SparkSession, batch_id: int) -> tuple[Generation, datetime]:
        """The generation to write to and the processing time of ``batch_id``:
        recorded on its first run, reused on a replay so its window writes
        land at the same moment."""
        now = generations.current(spark, self.root)
        own = F.col("batch_id") == batch_id
        batches = now.read(spark, "batches", tables.BATCHES)
        earlier, at = batches.agg(F.count_if(~own), F.max(F.when(own, F.unix_micros("processed_at")))).first()
        if self.compact_every and earlier > self.compact_every:
            compact(spark, self.root, batch_id - 1)
            now = generations.current(spark, self.root)
        if at is not None:
            return now, datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=at)
        processed_at = self.clock()
        row = spark.createDataFrame([(processed_at, batch_id)], tables.BATCHES)
        delta_io.write_batches(row, f"{now.folder}/batches")
        return now, processed_at

    def _first_deliveries(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The records of ``batch`` whose position no earlier batch handled."""
        spark = batch.sparkSession
        records = batch.dropDuplicates(list(POSITION)).withColumn("span", span())
        handled = generations.current(spark, self.root).read(spark, "positions", tables.POSITIONS)
        # A topic partition's part of a batch touches one or two ranges.
        ranges = [r[0] for r in batch.select(offset_range()).distinct().collect()]
        earlier = handled.filter((F.col("batch_id") < batch_id) & F.col("offset_range").isin(ranges))
        maps = earlier.groupBy("topic", "topic_partition", "span").agg(F.bitmap_or_agg("offsets").alias("offsets"))
        joined = records.join(maps, ["topic", "topic_partition", "span"], "left")
        return joined.filter(F.col("offsets").isNull() | ~in_map("offsets")).select(*batch.columns)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = self._first_deliveries(batch, batch_id)
        checked = checked_records(new).persist(StorageLevel.MEMORY_AND_DISK)
        if checked.isEmpty():
            checked.unpersist()
            return
        now, processed_at = self._begin(spark, batch_id)
        bid = F.lit(batch_id).cast("long")

        def write(rows: DataFrame, table: str) -> None:
            delta_io.write_batches(rows.withColumn("batch_id", bid), f"{now.folder}/{table}")

        try:
            offsets = F.bitmap_construct_agg(F.bitmap_bit_position("record_offset")).alias("offsets")
            write(checked.groupBy("topic", "topic_partition", offset_range(), span()).agg(offsets), "positions")
            rejects = checked.filter(~F.col("is_valid")).select(*POSITION, "received_at", "value", "reason")
            delta_io.write_batches(rejects.withColumn("batch_id", bid), f"{self.root}/rejects")
            events = checked.filter("is_valid").select(
                *POSITION, "received_at", *EVENT_FIELDS, event_time("timestamp").alias("ts")
            )
            delta_io.write_batches(events.withColumn("batch_id", bid), f"{self.root}/events")
            if self.archive:
                try:
                    archive_io.write_archive(events.withColumn("batch_id", bid), f"{now.folder}/archive", "batch_id")
                except Exception:
                    log.exception("archive write failed for batch %s", batch_id)
            write(rollups.fused_rollup(events), "rollup_deltas")
            win = windowed(events)
            write(win.groupBy("window_start", "event_type").agg(F.count(F.lit(1)).alias("n")), "window_deltas")
            write(win.groupBy("window_start").agg(users_sketch("user_id").alias("users_sketch")), "window_sketches")
            write(views.live_after(spark, now, batch_id, processed_at, self.ttl), "live")
            if self.visits:
                write(visit_parts(events), "visits")
            if self.snapshots:
                try:
                    write(views.snapshot_at(spark, now, batch_id, processed_at), "snapshots")
                except Exception:
                    log.exception("snapshot write failed for batch %s", batch_id)
        finally:
            checked.unpersist()


def start_counting_stream(
    records: DataFrame,
    root: str,
    checkpoint: str | None = None,
    archive: bool = False,
    snapshots: bool = False,
    ttl: str = "1 hour",
    available_now: bool = False,
    processing_time: str | None = None,
    clock=None,
    compact_every: int | None = 100,
    visits: bool = False,
) -> StreamingQuery:
    """Start the counting stream over streaming ``records``.

    The output tables live under ``root`` and belong to one checkpoint
    (``root/_checkpoint`` by default): batch ids restart with a new one.
    """
    sink = CountingStream(
        root, archive=archive, snapshots=snapshots, ttl=ttl, clock=clock, compact_every=compact_every, visits=visits
    )
    writer = (
        records.writeStream.foreachBatch(sink.process)
        .option("checkpointLocation", checkpoint or f"{root.rstrip('/')}/_checkpoint")
        .queryName(f"counting-{abs(hash(root)) % 10**8}")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
