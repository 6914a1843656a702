"""Monitoring streams for feed gap detection and lineage capture."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import MICROSECOND, microseconds_between, time_bucket
from tillhouse.lineage.edges import extract_event_edges
from tillhouse.operators.rows import labelled, union_by_name
from tillhouse.sources.merged_tables import MergedTable
from tillhouse.streaming.runner import (
    deduplicate_stream,
    maintain_running_totals,
    start,
)

MAX_FEED_GAP = timedelta(hours=6)


def monitor_feed_gaps(
    feeds: Mapping[str, DataFrame],
    table: MergedTable,
    max_gap: timedelta = MAX_FEED_GAP,
    every: str | None = None,
) -> StreamingQuery:
    """Track gaps longer than ``max_gap`` between consecutive timestamps in each named single-column stream.

    Such a gap can't fit inside a time bucket of length ``max_gap``, so the state holds only each bucket's
    first and last timestamp. State size depends on the time range covered, not on the row count.
    """
    event_times = union_by_name(
        labelled(feed.toDF("time"), table_name=name) for name, feed in feeds.items()
    ).dropna()
    buckets = event_times.groupBy(
        "table_name", time_bucket("time", max_gap).alias("slot")
    ).agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"))

    def write_batch(all_buckets: DataFrame, stamp: str) -> None:
        previous_time = lag("last_time").over(
            Window.partitionBy("table_name").orderBy("slot")
        )
        gaps = (
            all_buckets.select(
                "table_name",
                previous_time.alias("gap_start"),
                col("first_time").alias("gap_end"),
            )
            .withColumn(
                "gap_microseconds", microseconds_between("gap_start", "gap_end")
            )
            .filter(col("gap_microseconds") > max_gap // MICROSECOND)
        )
        table.replace(gaps, stamp=stamp)

    return start(buckets, table, write_batch, "complete", every)


def capture_lineage(
    events: DataFrame, table: MergedTable, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain each lineage edge's event count, first and last seen times, and latest event and run IDs."""
    ordering_key = struct("last_seen", "last_event_id")
    aggregates = {
        "event_count": F.sum("event_count"),
        "first_seen": F.min("first_seen"),
        "last_seen": F.max("last_seen"),
        "last_run_id": max_by("last_run_id", ordering_key),
        "last_event_id": max_by("last_event_id", ordering_key),
    }

    def compute_increments(new_events: DataFrame) -> DataFrame:
        return extract_event_edges(new_events).selectExpr(
            "source_relation",
            "target_relation",
            "1L AS event_count",
            "event_time AS first_seen",
            "event_time AS last_seen",
            "run_id AS last_run_id",
            "event_id AS last_event_id",
        )

    key_columns = ["source_relation", "target_relation"]
    return maintain_running_totals(
        deduplicate_stream(events),
        compute_increments,
        table,
        key_columns,
        aggregates,
        "update",
        every,
    )
