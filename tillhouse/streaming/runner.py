"""Helpers for running streaming queries that write to tables with exactly-once semantics."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tillhouse.session import apply_defaults
from tillhouse.sources.files import Folder
from tillhouse.sources.inputs import create_local_dataframe
from tillhouse.sources.merged_tables import MergedTable
from tillhouse.sources.scratch import written_briefly

# Defaults that the session can override. State never expires, so RocksDB keeps it off the JVM heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchWriter = Callable[[DataFrame, str], object]

_query_start_lock = threading.Lock()


def start(
    stream: DataFrame,
    table: MergedTable,
    write_batch: BatchWriter,
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its stamp (an idempotency key) to ``write_batch``.

    The last step of ``write_batch`` must write to ``table`` with that stamp. Spark can replay the last
    micro-batch after a restart, and the write is skipped if the table already has its stamp. The checkpoint
    is stored in the table's directory so the two stay together. The query processes the available input
    and stops, unless ``every`` sets a trigger interval such as '1 minute'.
    """

    def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        stamp = f"batch {batch_id}"
        if table.has_stamp(stamp):
            # Spark must still execute the batch to update its state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, stamp)

    return _start_query(
        stream, f"{table.path}/progress", write_idempotently, output_mode, every
    )


def chain_batch_transform(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    table: MergedTable,
    output_mode: str = "append",
    every: str | None = None,
) -> tuple[StreamingQuery, DataFrame]:
    """Apply ``transform`` to each micro-batch, and return the query and a second stream of its results.

    A stateful stream can't split skewed join keys or aggregate twice in update mode, so the upstream
    query does that work in batch and writes intermediate files to the table's directory. Without
    ``every``, this blocks until the upstream query has finished.
    """
    spark = table.spark
    staging_dir = Folder(table.spark, f"{table.path}/relay")
    schema = transform(create_local_dataframe(spark, [], stream.schema)).schema

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with written_briefly(spark, batch_df) as staged_df:
            staging_dir.publish_rows_once(
                f"batch-{batch_id}", transform(staged_df).write
            )

    query = _start_query(
        stream, f"{table.path}/relay-progress", publish_batch, output_mode, every
    )
    if not every:
        await_query(query)
    return query, spark.readStream.schema(schema).parquet(f"{staging_dir.path}/batch-*")


def maintain_running_totals(
    stream: DataFrame,
    compute_increments: Callable[[DataFrame], DataFrame],
    table: MergedTable,
    key_columns: Sequence[str],
    aggregates: Mapping[str, Column],
    output_mode: str = "append",
    every: str | None = None,
) -> list[StreamingQuery]:
    """Aggregate each micro-batch's increments like ``upsert_aggregates``, but for high-cardinality keys.

    The totals are kept in Spark's state store and only changed totals are written, so micro-batches
    never read the table. Returns the upstream query from ``chain_batch_transform`` and the downstream query.
    """
    upstream_query, increments = chain_batch_transform(
        stream,
        lambda batch_df: _aggregate_by_key(
            compute_increments(batch_df), key_columns, aggregates
        ),
        table,
        output_mode,
        every,
    )

    def write_batch(updated_totals: DataFrame, stamp: str) -> None:
        table.merge(updated_totals, key_columns, stamp=stamp)

    return [
        upstream_query,
        start(
            _aggregate_by_key(increments, key_columns, aggregates),
            table,
            write_batch,
            "update",
            every,
        ),
    ]


def await_query(query: StreamingQuery) -> None:
    """Wait for a query to terminate, and stop it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def with_staged_batch(spark: SparkSession, write_batch: BatchWriter) -> BatchWriter:
    """Wrap ``write_batch`` to receive a materialised copy of each micro-batch, for writers that join or reread it.

    The copy belongs to the batch session ``spark`` and has a known size, so Spark broadcasts it if
    it is small and otherwise splits its skewed keys. A stream's own session does neither.
    """

    def write_staged_batch(batch_df: DataFrame, stamp: str) -> None:
        with written_briefly(spark, batch_df) as staged_df:
            write_batch(staged_df, stamp)

    return write_staged_batch


def upsert_aggregates(
    table: MergedTable,
    increments: DataFrame,
    key_columns: Sequence[str],
    aggregates: Mapping[str, Column],
    stamp: str,
) -> None:
    """Aggregate increments into a small table with one row per key, upserting only the affected keys.

    ``aggregates`` defines each non-key column. The expressions are applied first to the increments and then
    to the union of that result and the existing rows, so they must be re-aggregatable, like sum, min and max.
    """
    if not table.exists():
        table.replace(
            _aggregate_by_key(increments, key_columns, aggregates), stamp=stamp
        )
        return
    with written_briefly(
        table.spark, _aggregate_by_key(increments, key_columns, aggregates)
    ) as batch_totals:
        table.merge(
            _aggregate_by_key(
                batch_totals.unionByName(table.rows_for(batch_totals, key_columns)),
                key_columns,
                aggregates,
            ),
            key_columns,
            stamp=stamp,
        )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first arrives. Requires update mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas partial aggregation
    combines them before the shuffle. A row is new if its earliest and latest batch timestamps are equal.
    """
    grouped = stream.withColumn("_batch_time", current_timestamp()).groupBy(
        *stream.columns
    )
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return grouped.agg(is_new.alias("_is_new")).filter("_is_new").drop("_is_new")


def _aggregate_by_key(
    df: DataFrame, key_columns: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    return df.groupBy(*key_columns).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )


def _start_query(
    stream: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str,
    every: str | None,
) -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _use_state_store_conf(stream.sparkSession):
        return writer.foreachBatch(process_batch).start()


@contextmanager
def _use_state_store_conf(spark: SparkSession) -> Iterator[None]:
    """Apply the state store defaults only during query startup, when the query copies the session config."""
    with _query_start_lock:
        added_keys = apply_defaults(spark, STATE_STORE_CONF)
        try:
            yield
        finally:
            for key in added_keys:
                spark.conf.unset(key)
