"""Structured Streaming jobs over the clickstream event log.

Both jobs read ``page_events`` as a file stream with its declared schema,
count repeated events (same visit_id and sequence_number) once across the
whole stream, keep running aggregates in the state store and upsert the
changed rows into a Parquet table after every micro-batch.

Events may arrive arbitrarily late and must still count, so no watermark
evicts state. The visit summary keeps one row of state per visit; the hourly
counts keep one per event besides, as an event may return in any batch to an
hour that other visits share. The jobs therefore switch a new
stream to the RocksDB state store, which keeps state on local disk and
snapshots it to the checkpoint, instead of executor memory.

The result tables are merge-on-read: each micro-batch writes the new
values of the keys it changed into its own ``batch_id=N`` folder,
replacing that folder when a batch is replayed after a failure, and
readers take each key's row from the highest batch. Restarting a stream
with the same checkpoint and table resumes where it stopped without
losing or double counting events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from casebook.session import shared_dir
from casebook.sources.schemas import SCHEMAS
from casebook.sources.store import new_folder
from casebook.sources.tables import table_path as source_path

PAGE_VIEW, CART_ADD, PURCHASE = 1, 2, 3

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def read_event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``page_events`` data at ``path`` as a stream, oldest files first.

    ``path`` is a folder of Parquet files or a glob; a glob also matches a
    single file, or a folder whose files are then all read.
    """
    reader = spark.readStream.schema(SCHEMAS["page_events"]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _use_disk_state(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session already names a provider."""
    if not spark.conf.get(_PROVIDER_KEY, None) or spark.conf.get(_PROVIDER_KEY) == (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    ):
        spark.conf.set(_PROVIDER_KEY, ROCKSDB_PROVIDER)


def _is(event_type: int):
    return F.col("event_type") == event_type


def hourly_page_activity(events: DataFrame) -> DataFrame:
    """Running page views, cart adds and purchases per page and hour of event time.

    Repeated events count once; events without a time or page are left out.
    Hours are those of the recorded time, whatever the session's time zone.
    """
    # date_trunc would go through the session's time zone, which skips an hour in spring.
    hour = F.expr("event_time - make_dt_interval(0, 0, minute(event_time), extract(SECOND FROM event_time))")
    kept = events.filter(F.col("event_time").isNotNull() & F.col("page_id").isNotNull())
    return (
        kept.dropDuplicates(["visit_id", "sequence_number"])
        .groupBy(hour.alias("window_start"), "page_id")
        .agg(
            F.count_if(_is(PAGE_VIEW)).alias("views"),
            F.count_if(_is(CART_ADD)).alias("cart_adds"),
            F.count_if(_is(PURCHASE)).alias("purchases"),
        )
    )


def visit_summary(events: DataFrame) -> DataFrame:
    """Running summary per visit: cookie, first and last event time, events, page
    views, cart adds and whether it purchased. Repeated events count once."""
    seen = events.groupBy("visit_id").agg(
        F.max("cookie_id").alias("cookie_id"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        # The events of one visit, so few; copies fall together.
        F.collect_set(F.struct("sequence_number", "event_type")).alias("seen"),
    )
    count = lambda kind: F.array_size(F.filter("seen", lambda e: e["event_type"] == kind)).cast("long")
    return seen.select(
        "visit_id",
        "cookie_id",
        "first_event_time",
        "last_event_time",
        F.array_size("seen").cast("long").alias("events"),
        count(PAGE_VIEW).alias("page_views"),
        count(CART_ADD).alias("cart_adds"),
        (count(PURCHASE) > 0).alias("purchased"),
    )


def _upsert_into(table_path: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")

    return write_batch


def start_upsert_stream(
    rows: DataFrame,
    table_path: str,
    checkpoint: str,
    name: str,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start a stream upserting the changed rows of ``rows`` into ``table_path``.

    With ``available_now`` the stream processes everything that has arrived
    and stops; otherwise it keeps running, triggered every
    ``processing_time`` when given.
    """
    _use_disk_state(rows.sparkSession)
    writer = (
        rows.writeStream.queryName(name)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert_into(table_path))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_upserted(spark: SparkSession, table_path: str, keys: list[str], schema) -> DataFrame:
    """The current table: each key's row from the highest micro-batch that wrote it."""
    with_batch = StructType([*schema.fields, StructField("batch_id", LongType())])
    changes = spark.read.schema(with_batch).parquet(table_path)
    others = [f.name for f in schema.fields if f.name not in keys]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch_id").alias("row"))
    return latest.select(*keys, "row.*").select(*schema.names)


def compact_upserted(
    spark: SparkSession, table_path: str, keys: list[str], schema, target_path: str
) -> DataFrame:
    """Write the current rows of an upserted table to ``target_path`` as plain Parquet.

    Readers can switch to the compacted copy; the stream keeps appending
    batches to ``table_path``, whose older batch folders may then be
    archived by the table's owner.
    """
    read_upserted(spark, table_path, keys, schema).write.mode("errorifexists").parquet(target_path)
    return spark.read.schema(schema).parquet(target_path)


def stream_to_table(
    spark: SparkSession,
    rows: DataFrame,
    keys: list[str],
    table_path: str,
    checkpoint: str,
    name: str,
) -> DataFrame:
    """Process every event that has arrived, then return the current table."""
    query = start_upsert_stream(rows, table_path, checkpoint, name)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    schema = rows.schema
    return read_upserted(spark, table_path, keys, schema)


# ---------------------------------------------------------------- runners


def _run(spark: SparkSession, root: str, name: str, build, keys: list[str], state_dir: str | None) -> DataFrame:
    base = state_dir or new_folder(shared_dir(spark), name)
    # Braces make the table path a glob, which matches a single file as well as a folder.
    source = source_path(root, "page_events")
    folder, file = source.rsplit("/", 1)
    rows = build(read_event_stream(spark, f"{folder}/{{{file}}}"))
    return stream_to_table(spark, rows, keys, f"{base}/table", f"{base}/checkpoint", name)


def run_stream_page_activity_hourly(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Stream the event log into the hourly page activity table; returns the table.

    A run with the ``state_dir`` of an earlier one resumes it; without one the
    table begins anew in the shared folder.
    """
    return _run(spark, root, "stream_page_activity_hourly", hourly_page_activity, ["window_start", "page_id"], state_dir)


def run_stream_visit_summary(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Stream the event log into the per-visit summary table; returns the table.

    ``state_dir`` resumes an earlier run, as for the hourly activity.
    """
    return _run(spark, root, "stream_visit_summary", visit_summary, ["visit_id"], state_dir)


_KEPT = """(SELECT DISTINCT ON (visit_id, sequence_number) * FROM page_events)"""

STREAM_PAGE_ACTIVITY_HOURLY_SQL = f"""
SELECT date_trunc('hour', event_time) AS window_start, page_id,
       count(*) FILTER (WHERE event_type = 1) AS views,
       count(*) FILTER (WHERE event_type = 2) AS cart_adds,
       count(*) FILTER (WHERE event_type = 3) AS purchases
FROM (SELECT DISTINCT ON (visit_id, sequence_number) * FROM page_events
      WHERE event_time IS NOT NULL AND page_id IS NOT NULL)
GROUP BY 1, 2
"""

STREAM_VISIT_SUMMARY_SQL = f"""
SELECT visit_id, max(cookie_id) AS cookie_id, min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       count(*) AS events,
       count(*) FILTER (WHERE event_type = 1) AS page_views,
       count(*) FILTER (WHERE event_type = 2) AS cart_adds,
       coalesce(bool_or(event_type = 3), false) AS purchased
FROM {_KEPT}
GROUP BY visit_id
"""
