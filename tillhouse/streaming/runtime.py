"""Helpers for starting streaming queries, deduplicating streams, and writing to append and upsert sinks."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.session import is_local
from tillhouse.sources.tables import Partitioning, Table

DEFAULT_INTERVAL = "10 seconds"

# State grows with key cardinality, so keep it on disk in RocksDB and checkpoint it incrementally.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = Lock()


class Appends:
    """Streaming queries that append each named stream to a table of the same name, exactly once, via the file sink."""

    def __init__(
        self,
        streams: Mapping[str, tuple[DataFrame, Partitioning]],
        base_path: str,
        interval: str | None,
    ):
        self._streams = streams
        self._folder = base_path
        self.queries = []
        try:
            for name, (stream_df, partitioning) in streams.items():
                sink = (
                    partitioning.add_to(stream_df)
                    .writeStream.format("parquet")
                    .option("path", f"{base_path}/{name}")
                )
                writer = sink.partitionBy(partitioning.column)
                self.queries.append(
                    start(
                        stream_df.sparkSession,
                        writer,
                        f"{base_path}/{name}/_progress",
                        interval,
                    )
                )
        except BaseException:
            for query in self.queries:
                query.stop()
            raise

    def run_to_end(self) -> "Appends":
        """Wait for the queries to terminate. Intended for queries started without a trigger interval."""
        run_to_end(*self.queries)
        return self

    def read(self, name: str, *, as_stream: bool = False) -> DataFrame:
        """Read the named output table as a batch or streaming DataFrame."""
        stream_df, partitioning = self._streams[name]
        reader = (
            stream_df.sparkSession.readStream
            if as_stream
            else stream_df.sparkSession.read
        )
        table_df = reader.schema(partitioning.add_to(stream_df).schema).parquet(
            f"{self._folder}/{name}"
        )
        return table_df.drop(partitioning.column)


def start(
    spark: SparkSession, writer: DataStreamWriter, base_path: str, interval: str | None
) -> StreamingQuery:
    """Start a query checkpointed under ``base_path``, triggered every ``interval`` or, if unset, ``availableNow``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _apply_stream_defaults(spark):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{base_path}/checkpoint"
        )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    base_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch's new or updated rows. A batch may be replayed after a restart."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
    return start(stream_df.sparkSession, writer, base_path, interval)


def start_upserts(
    agg_df: DataFrame,
    keys: Sequence[str],
    table: Table,
    base_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that upserts a streaming aggregation into ``table``, rewriting only the affected partitions."""
    return start_foreach_batch(
        agg_df, lambda batch_df: table.upsert(batch_df, keys), base_path, interval
    )


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for queries started without a trigger interval, stopping all if one fails or the wait is interrupted."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def with_optional_watermark(
    stream_df: DataFrame, time_col: str, horizon: str | None
) -> DataFrame:
    """Add a watermark with a delay of ``horizon``, if set, so that older state can be evicted."""
    return stream_df.withWatermark(time_col, horizon) if horizon else stream_df


def drop_repeats(
    stream_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    horizon: str | None = None,
    *,
    thin_locally: bool = False,
) -> DataFrame:
    """Deduplicate a stream on ``keys`` and ``time_col``.

    Stateful deduplication sends all copies of a row to one task with no map-side combine, so a burst of redeliveries
    causes skew. To spread the load, a first pass salted by input partition ID keeps one copy per input partition.

    That pass shuffles and stores every row one extra time. With ``thin_locally``, rows are instead pre-deduplicated
    map-side, which needs a Python worker but no shuffle or state. Checkpoints are not compatible between the two modes.
    """
    dedup_cols = [*keys, time_col]
    if thin_locally:
        return with_optional_watermark(
            _deduplicate_within_arrow_batches(stream_df, dedup_cols), time_col, horizon
        ).dropDuplicates(dedup_cols)
    salted_df = with_optional_watermark(stream_df, time_col, horizon).withColumn(
        "_reader", spark_partition_id()
    )
    return (
        salted_df.dropDuplicates([*dedup_cols, "_reader"])
        .drop("_reader")
        .dropDuplicates(dedup_cols)
    )


def _deduplicate_within_arrow_batches(
    stream_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Keep the first row per key within each Arrow batch. Null keys compare equal.

    Uses Arrow because Spark's built-in deduplication and aggregation need a shuffle and a state store on a stream.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_table = pa.Table.from_batches([batch]).append_column(
                "_row", pa.array(np.arange(batch.num_rows))
            )
            first_indices = indexed_table.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)


@contextmanager
def _apply_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults for configs the user has not set. A query copies them when it starts."""
    defaults = dict(_STATE_SETTINGS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _SETTINGS_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
