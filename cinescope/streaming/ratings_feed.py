"""Structured Streaming jobs over the rating change feed.

The feed is read as a stream in delivery order. Updates delivered more than 24
hours after their event time are late and ignored; updates without a rating or
vote count are broken and ignored; repeated deliveries count once.

Duplicates are dropped with ``dropDuplicatesWithinWatermark`` on an event-time
watermark 24 hours behind the newest event seen. Because batches follow
delivery order and an on-time update is at most 24 hours old when it arrives,
its event time is never behind that watermark, so no on-time update is
dropped as late, and the de-duplication state is evicted as time moves on.

Results are plain Parquet tables. Each micro-batch appends its rows under its
batch id, and readers take a title's newest row, so rows of a batch that is
replayed after a stop change nothing. Every few batches the whole state is
written, and readers start there. The hourly table, whose rows never change,
uses Spark's own exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cinescope.functions.columns import rating_tenths
from cinescope.plans import feed
from cinescope.sources import typed

MAX_DELAY = "24 hours"
MAX_DELAY_HOURS = 24
PARTITIONS = "spark.sql.shuffle.partitions"


def _started(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream whose state has at most one partition per core.

    Every batch saves every partition of the state, however few rows it changes, so the many
    partitions that suit large batch jobs would take most of a stream's time. A stream copies the
    session's settings when it starts, and its checkpoint keeps the number for later starts.
    """
    before = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        return writer.start()
    finally:
        spark.conf.set(PARTITIONS, before)


def read_feed_stream(spark: SparkSession, source_path: str, files_per_batch: int | None = None) -> DataFrame:
    """The feed files under ``source_path`` as a stream, oldest file first."""
    reader = spark.readStream.schema(typed.UPDATES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_path)


def usable_updates(stream: DataFrame) -> DataFrame:
    """Valid, on-time updates, each delivered update once."""
    watermarked = stream.withWatermark("event_time", MAX_DELAY)
    valid = watermarked.filter(F.col("averageRating").isNotNull() & F.col("numVotes").isNotNull()
                               & feed.on_time(MAX_DELAY_HOURS))
    return valid.dropDuplicatesWithinWatermark(["update_id"])


def latest_rating_state(stream: DataFrame) -> DataFrame:
    """Per title, the latest usable update and the count of usable updates, kept as state."""
    return feed.latest_per_title(usable_updates(stream))


LATEST_SCHEMA = ("tconst string, averageRating double, numVotes bigint, event_time timestamp, "
                 "update_id bigint, n_updates bigint")
HOURLY_SCHEMA = "window_start timestamp, window_end timestamp, n_updates bigint, n_titles bigint, mean_rating double"


def _append_latest(rows: DataFrame, output_dir: str, batch_id: int, whole: bool) -> None:
    rows.withColumn("whole", F.lit(whole)).withColumn("batch_id", F.lit(batch_id).cast("long")) \
        .write.mode("append").partitionBy("whole", "batch_id").parquet(output_dir)


def _write_latest_batch(output_dir: str, whole_every: int):
    """Sink of the latest-rating job: append the batch's changed rows, or every few batches all rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        whole = (batch_id + 1) % whole_every == 0
        if whole:
            stored = _latest_rows(batch.sparkSession, output_dir).filter(F.col("batch_id") < batch_id)
            batch = _newest(stored.unionByName(batch.withColumn("batch_id", F.lit(batch_id).cast("long"))))
        _append_latest(batch, output_dir, batch_id, whole)
    return write


def start_latest_ratings(spark: SparkSession, source_path: str, checkpoint_dir: str, output_dir: str,
                         files_per_batch: int | None = 1, available_now: bool = True,
                         whole_every: int = 8) -> StreamingQuery:
    """Start the latest-rating table job.

    In update mode each batch emits the titles it changed, with their full
    state. Every ``whole_every`` batches the sink writes all titles, so readers
    never scan an ever-growing number of batches.
    """
    _append_latest(spark.createDataFrame([], LATEST_SCHEMA), output_dir, -1, False)
    state = latest_rating_state(read_feed_stream(spark, source_path, files_per_batch))
    writer = (state.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_write_latest_batch(output_dir, whole_every)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return _started(spark, writer)


def run_latest_ratings(spark: SparkSession, source_path: str, checkpoint_dir: str, output_dir: str,
                       files_per_batch: int | None = 1) -> None:
    """Process everything now available, then stop; safe to call again after new files arrive."""
    start_latest_ratings(spark, source_path, checkpoint_dir, output_dir, files_per_batch).awaitTermination()


def _latest_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """Stored rows from the newest whole state on, with their batch ids.

    A batch has been written in full once a later one exists, so the newest batch never counts as whole.
    """
    rows = spark.read.schema(f"{LATEST_SCHEMA}, whole boolean, batch_id bigint").parquet(output_dir)
    newest = rows.agg(F.max("batch_id")).first()[0]
    since = rows.filter(F.col("whole") & (F.col("batch_id") < newest)).agg(F.max("batch_id")).first()[0]
    return (rows if since is None else rows.filter(F.col("batch_id") >= since)).drop("whole")


def _newest(rows: DataFrame) -> DataFrame:
    """Each title's row from the last batch that changed it."""
    row = F.max(F.struct("batch_id", "event_time", "update_id", "averageRating", "numVotes", "n_updates")).alias("row")
    return rows.groupBy("tconst").agg(row).select("tconst", "row.averageRating", "row.numVotes", "row.event_time",
                                                  "row.update_id", "row.n_updates")


def read_latest_ratings(spark: SparkSession, output_dir: str) -> DataFrame:
    """The result table: one row per title."""
    return _newest(_latest_rows(spark, output_dir))


def apply_batch_to_catalog(table_dir: str, compact_every: int):
    """A ``foreachBatch`` sink that upserts a batch's usable updates into the stored catalogue.

    Each batch appends only its newest update per title to the table's changes;
    every ``compact_every`` batches these are merged into a new copy of the catalogue.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        feed.append_catalog_changes(table_dir, batch, batch_id)
        if (batch_id + 1) % compact_every == 0:
            feed.compact_catalog(batch.sparkSession, table_dir, batch_id)
    return upsert


def start_catalog_upsert(spark: SparkSession, source_path: str, checkpoint_dir: str, table_dir: str,
                         files_per_batch: int | None = 1, compact_every: int = 4) -> StreamingQuery:
    """Start applying the feed to the catalogue table at ``table_dir``, batch by batch.

    The table must have been started with ``feed.start_catalog_table``. The
    merge keeps the newest update per title by (event time, update id) and is
    idempotent, so replaying a batch after a restart changes nothing and an
    older update arriving late never overwrites a newer one.
    """
    updates = usable_updates(read_feed_stream(spark, source_path, files_per_batch))
    return _started(spark, updates.writeStream.outputMode("append").option("checkpointLocation", checkpoint_dir)
                    .foreachBatch(apply_batch_to_catalog(table_dir, compact_every)).trigger(availableNow=True))


def hourly_activity(stream: DataFrame) -> DataFrame:
    """Per event-time hour: usable updates, distinct titles and mean new rating.

    Two chained windowed aggregations: per (hour, title) first, then per hour,
    so distinct titles are counted exactly. Append mode emits each hour once,
    after the watermark has passed its end by 24 hours.
    """
    updates = usable_updates(stream)
    per_title = (updates.groupBy(F.window("event_time", "1 hour").alias("hour"), "tconst")
                 .agg(F.count("*").alias("n"), F.sum(rating_tenths("averageRating")).alias("tenths")))
    per_hour = (per_title.groupBy(F.window(F.window_time("hour"), "1 hour").alias("hour"))
                .agg(F.sum("n").alias("n_updates"), F.count("*").alias("n_titles"),
                     F.sum("tenths").alias("tenths")))
    return per_hour.select(F.col("hour.start").alias("window_start"), F.col("hour.end").alias("window_end"),
                           F.col("n_updates").cast("bigint"), F.col("n_titles").cast("bigint"),
                           (F.col("tenths").cast("double") / (F.col("n_updates") * 10).cast("double"))
                           .alias("mean_rating"))


def start_hourly_activity(spark: SparkSession, source_path: str, checkpoint_dir: str, output_dir: str,
                          files_per_batch: int | None = 1) -> StreamingQuery:
    hourly = hourly_activity(read_feed_stream(spark, source_path, files_per_batch))
    return _started(spark, hourly.writeStream.outputMode("append").option("checkpointLocation", checkpoint_dir)
                    .format("parquet").option("path", output_dir).trigger(availableNow=True))


def read_hourly_activity(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema(HOURLY_SCHEMA).parquet(output_dir)
