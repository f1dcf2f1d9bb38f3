"""Incremental loads that update tables without reprocessing their history.

Processed files are tracked in a Structured Streaming checkpoint, so late rows and rows with tied or null timestamps
are never missed. The checkpoint is stored inside its silver table's directory, hidden from readers, and is deleted
when a full refresh overwrites that table. Every step is idempotent, so a run can be interrupted at any point. This
module collects only one row per affected calendar day to the driver.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from tillhouse.functions.columns import named
from tillhouse.functions.times import is_on_dates, utc_date
from tillhouse.jobs.refresh import GOLD_TABLES, get_gold_table, get_silver_table
from tillhouse.jobs.running import run_in_parallel, stage
from tillhouse.operators import gold, silver
from tillhouse.operators.keyed import join_by_key
from tillhouse.operators.silver import SILVER_TABLES, DEDUP_ORDER, SilverTable
from tillhouse.sources.readers import create_local_dataframe
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table
from tillhouse.streaming import ingest
from tillhouse.streaming.runtime import run_to_end, start_foreach_batch

LOAD_MODES = ("incremental", "full")


def update_lakehouse(
    messages: DataFrame, lake_dir: str, *, feed: str = "landing"
) -> None:
    """Ingest new event log messages from a stream into bronze, merge them into silver, and then update gold.

    ``feed`` is the landing subdirectory and must be unique per message source.
    """
    spark = messages.sparkSession
    landing_dir = f"{lake_dir}/{feed}"
    with stage("bronze"):
        run_to_end(ingest.start_bronze(messages, landing_dir, interval=None))
    load_silver(
        ingest.stream_bronze(spark, landing_dir), f"{lake_dir}/silver", feed=feed
    )
    update_gold(spark, f"{lake_dir}/silver", f"{lake_dir}/gold")


def load_silver(
    bronze: DataFrame,
    silver_dir: str,
    *,
    feed: str = "bronze",
    mode: str = "incremental",
    grain: str | None = None,
) -> None:
    """Upsert unprocessed rows from a bronze stream into each silver table.

    Checkpoints are kept per table and ``feed``, the name of the stream's source. Missing tables are fully backfilled;
    ``full`` mode truncates and reloads every table. New tables are partitioned by event time at the given ``grain``.
    """
    if mode not in LOAD_MODES:
        raise ValueError(f"mode must be one of {', '.join(LOAD_MODES)}, not {mode!r}")
    spark = bronze.sparkSession

    def load_table(spec: SilverTable) -> None:
        with stage(f"silver/{spec.name}"):
            table = get_silver_table(spark, silver_dir, spec, grain)
            events = silver.select_valid_events(bronze, spec)
            if mode == "full":
                table.replace(create_local_dataframe(spark, [], events.schema))
            checkpoint_dir = f"{table.path}/_progress/feeds/{feed}"
            run_to_end(
                start_foreach_batch(
                    events,
                    lambda batch_df: _upsert_events(table, spec, batch_df),
                    checkpoint_dir,
                    None,
                )
            )
            if not table.exists:
                table.append(create_local_dataframe(spark, [], events.schema))

    run_in_parallel(spark, load_table, SILVER_TABLES)


def update_gold(spark: SparkSession, silver_dir: str, gold_dir: str) -> None:
    """Update the gold tables from the silver partitions that have new files since the last update.

    Each mart stores partial aggregates per partition. Only changed partitions are reread, and the partial aggregates
    are then combined. Marts with an unchanged source are skipped. The first update after a full refresh reads all
    partitions.
    """

    def update_marts(spec: SilverTable) -> None:
        source = get_silver_table(spark, silver_dir, spec)
        reader = spark.readStream.schema(
            f"event_timestamp timestamp, {source.partitioning.column} date"
        )
        stream_df = reader.option("ignoreMissingFiles", True).parquet(source.path)

        def process_batch(batch_df: DataFrame) -> None:
            changed_partitions = source.partitioning.touched_by(batch_df)
            mart_names = [
                name for name, table in GOLD_TABLES.items() if table.source is spec
            ]
            run_in_parallel(
                spark,
                lambda name: _update_mart(source, changed_partitions, gold_dir, name),
                mart_names,
            )

        with stage(f"gold from {spec.name}"):
            run_to_end(
                start_foreach_batch(
                    stream_df, process_batch, f"{source.path}/_progress/gold", None
                )
            )

    run_in_parallel(spark, update_marts, SILVER_TABLES)


def refresh_daily_orders(
    bronze: DataFrame, new_rows: DataFrame, gold_dir: str
) -> list[date | None]:
    """Recompute the daily orders partitions affected by ``new_rows`` and return their dates (None for null).

    ``bronze`` must include the new rows. Duplicate events share a timestamp, so each day can be deduplicated
    independently. A missing table is built from all of bronze. An unpartitioned table is rewritten partitioned by
    date, and later full refreshes preserve that partitioning.
    """
    table = get_gold_table(bronze.sparkSession, gold_dir, "daily_orders", by_date=True)
    if table.exists and not table.stored_partition_column:
        table.replace(materialize(table.read()))
    event_dates = _get_event_dates(
        silver.select_valid_events(new_rows if table.exists else bronze, silver.ORDERS)
    )
    orders = silver.build_silver_table(
        bronze.where(is_on_dates("event_timestamp", event_dates)), silver.ORDERS
    )
    table.replace_partitions(gold.daily_orders(orders))
    return event_dates


def append_sales(
    bronze: DataFrame, silver_dir: str, extra_fields: Mapping[str, str] | None = None
) -> DataFrame:
    """Append valid sales with a new order ID to the ``sales`` table and return the updated table.

    ``extra_fields`` supports schema evolution: it maps payload fields that earlier appends lacked to their types.
    """
    table = Table(bronze.sparkSession, silver_dir, "sales")
    sales = silver.clean_sales(bronze, extra_fields).withColumn(
        "processed_at", current_timestamp()
    )
    if table.exists:
        stored_df = table.read_evolved()
        if type_conflicts := [
            name
            for name, dtype in sales.dtypes
            if dict(stored_df.dtypes).get(name, dtype) != dtype
        ]:
            raise ValueError(
                f"{type_conflicts[0]} is stored as {dict(stored_df.dtypes)[type_conflicts[0]]}"
            )
        sales = sales.join(stored_df, "order_id", "left_anti")
    stored_df = table.append(sales).read_evolved()
    return stored_df.select(*dict.fromkeys([*sales.columns, *stored_df.columns]))


def _get_event_dates(events: DataFrame) -> list[date | None]:
    return [
        row.day
        for row in events.select(*named(day=utc_date("event_timestamp")))
        .distinct()
        .collect()
    ]


def _upsert_events(table: Table, spec: SilverTable, events: DataFrame) -> None:
    """Append new events, and rewrite only the partitions where an incoming duplicate outranks the stored row."""
    incoming_df = silver.deduplicate_events(events, spec)
    rank_expr = f"struct({DEDUP_ORDER})"
    if not table.exists:
        table.append(incoming_df)
        return
    incoming_df = materialize(incoming_df)
    if not (event_dates := _get_event_dates(incoming_df)):
        return
    existing_df = table.read(table.partitioning.touched_by(incoming_df)).where(
        is_on_dates("event_timestamp", event_dates)
    )
    joined_df = join_by_key(
        incoming_df,
        existing_df.selectExpr(*spec.keys, f"{rank_expr} AS stored_rank"),
        spec.keys,
    )
    upserts_df = materialize(
        joined_df.where(f"stored_rank IS NULL OR {rank_expr} < stored_rank")
    )
    updates_df = upserts_df.where("stored_rank IS NOT NULL").drop("stored_rank")
    if changed_partitions := table.partitioning.touched_by(updates_df):
        table.replace_partitions(
            silver.deduplicate_events(
                table.read(changed_partitions).unionByName(updates_df), spec
            )
        )
    table.append(upserts_df.where("stored_rank IS NULL").drop("stored_rank"))


def _update_mart(
    source: Table, changed_partitions: set[str], gold_dir: str, name: str
) -> None:
    mart = GOLD_TABLES[name].build
    partitioning = source.partitioning
    table = get_gold_table(source.spark, gold_dir, name)
    subtotals_table = Table(
        source.spark, source.path, f"_progress/subtotals/{name}", partitioning
    )
    events = partitioning.add_to(source.read(changed_partitions))
    # Any event timestamp in the group is enough to derive the subtotal's partition.
    subtotals_df = mart.subtotals(
        events, partitioning.column, event_timestamp="min(event_timestamp)"
    )
    subtotals_table.replace_partitions(subtotals_df.drop(partitioning.column))
    if table.partitioning and changed_partitions != source.partitions():
        table.replace_partitions(
            mart.combined(subtotals_table.read(changed_partitions))
        )
    else:
        table.replace(mart.combined(subtotals_table.read()))
