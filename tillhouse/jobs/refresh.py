"""Full refresh of the lakehouse: bronze to silver to gold."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit

from tillhouse.functions.columns import named, quoted
from tillhouse.jobs.running import run_in_parallel, stage
from tillhouse.operators import gold, silver
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.silver import SILVER_TABLES, SilverTable
from tillhouse.sources.readers import Source, read_source, create_local_dataframe
from tillhouse.sources.tables import DEFAULT_GRAIN, Table, partition_by_period


@dataclass(frozen=True)
class GoldTable:
    """A gold table definition: its mart, source silver table and optional date column."""

    build: gold.Mart
    source: SilverTable
    date_column: str | None = None


GOLD_TABLES = {
    "daily_orders": GoldTable(gold.daily_orders, silver.ORDERS, "order_date"),
    "order_status": GoldTable(gold.order_status, silver.ORDERS),
    "product_performance": GoldTable(gold.product_performance, silver.PRODUCTS),
    "category_performance": GoldTable(gold.category_performance, silver.PRODUCTS),
    "payment_metrics": GoldTable(gold.payment_metrics, silver.PAYMENTS),
    "daily_payments": GoldTable(gold.daily_payments, silver.PAYMENTS, "payment_date"),
    "inventory_summary": GoldTable(gold.inventory_summary, silver.INVENTORY),
    "customer_metrics": GoldTable(gold.customer_metrics, silver.ORDERS),
}


def get_silver_table(
    spark: SparkSession, silver_dir: str, spec: SilverTable, grain: str | None = None
) -> Table:
    """Return a silver table partitioned by event time. ``grain`` defaults to the existing grain, or else month."""
    grain = (
        grain
        or Table(spark, silver_dir, spec.name).stored_partition_column
        or DEFAULT_GRAIN
    )
    return Table(
        spark, silver_dir, spec.name, partition_by_period("event_timestamp", grain)
    )


def get_gold_table(
    spark: SparkSession, gold_dir: str, name: str, *, by_date: bool = False
) -> Table:
    """Return a gold table. Daily tables are partitioned by date if ``by_date`` is set or they already are."""
    table = Table(spark, gold_dir, name)
    date_column = GOLD_TABLES[name].date_column
    if by_date and not date_column:
        raise ValueError(f"{name} has no date to be partitioned by")
    if date_column and (by_date or table.stored_partition_column):
        return Table(spark, gold_dir, name, partition_by_period(date_column, "day"))
    return table


def read_silver(spark: SparkSession, silver_dir: str, spec: SilverTable) -> DataFrame:
    """Read a silver table written by either a full refresh or incremental loads."""
    return Table(spark, silver_dir, spec.name).read().select(*spec.columns)


def refresh_silver_table(
    spark: SparkSession,
    bronze: Source,
    silver_dir: str,
    spec: SilverTable,
    *,
    grain: str | None = None,
) -> DataFrame:
    """Overwrite one silver table from bronze (a DataFrame, directory or table name) and return the written table."""
    deduplicated_df = silver.deduplicate_events(
        silver.select_valid_events(read_source(spark, bronze), spec), spec
    )
    return (
        get_silver_table(spark, silver_dir, spec, grain)
        .replace(deduplicated_df)
        .read()
        .select(*spec.columns)
    )


def refresh_silver(
    spark: SparkSession, bronze: Source, silver_dir: str, *, grain: str | None = None
) -> DataFrame:
    """Overwrite the four silver tables and return a data quality report.

    Each table is verified after writing: its stage fails on a null ID or a mismatch with the written row count.
    """
    with stage("bronze"):
        events = read_source(spark, bronze)

    def refresh_table(spec: SilverTable) -> tuple:
        with stage(f"silver/{spec.name}"):
            observation = Observation()
            deduplicated_df = silver.deduplicate_events(
                silver.select_valid_events(events, spec), spec
            )
            observed_df = deduplicated_df.observe(observation, *named(rows="count(*)"))
            stored_df = (
                get_silver_table(spark, silver_dir, spec, grain)
                .replace(observed_df)
                .read()
            )
            report = silver.quality({spec.name: stored_df}).first()
            if report.null_ids or report.total_rows != observation.get["rows"]:
                raise ValueError(
                    f"wrote {observation.get['rows']} rows with ids, but read back {report}"
                )
            return tuple(report)

    schema = (
        "table_name string, total_rows bigint, null_ids bigint, null_measures bigint"
    )
    return create_local_dataframe(
        spark, run_in_parallel(spark, refresh_table, SILVER_TABLES), schema
    )


def refresh_gold_table(
    spark: SparkSession,
    silver_dir: str,
    gold_dir: str,
    name: str,
    *,
    by_date: bool = False,
    database: str | None = None,
) -> DataFrame:
    """Overwrite one gold table from its source silver table and return the written table.

    Set ``by_date`` to partition a daily table by date. If ``database`` is given, the table is also registered there.
    """
    spec = GOLD_TABLES[name]
    table = get_gold_table(spark, gold_dir, name, by_date=by_date)
    table.replace(spec.build(read_silver(spark, silver_dir, spec.source)))
    if database:
        table.register(f"{database}.{name}")
    return table.read()


def refresh_lakehouse(
    spark: SparkSession,
    bronze: Source,
    silver_dir: str,
    gold_dir: str,
    *,
    grain: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Overwrite all silver tables and, if that succeeds, all gold tables. Return the row count of each table.

    On failure, raises ``StageFailed`` identifying the table. That table may be missing until the job is rerun.
    """
    quality_report = refresh_silver(spark, bronze, silver_dir, grain=grain)
    if database:
        _create_database(spark, gold_dir, database)

    def refresh_table(name: str) -> DataFrame:
        with stage(f"gold/{name}"):
            return refresh_gold_table(
                spark, silver_dir, gold_dir, name, database=database
            )

    marts = dict(zip(GOLD_TABLES, run_in_parallel(spark, refresh_table, GOLD_TABLES)))
    return union_by_name(
        [
            quality_report.selectExpr(
                "'silver' AS layer", "table_name", "total_rows AS row_count"
            ),
            silver.row_counts(marts).withColumn("layer", lit("gold")),
        ]
    )


def register_gold_tables(spark: SparkSession, gold_dir: str, database: str) -> None:
    """Register the existing gold tables in a database, or refresh their metadata after an incremental update."""
    _create_database(spark, gold_dir, database)
    for name in GOLD_TABLES:
        if (table := Table(spark, gold_dir, name)).exists:
            table.register(f"{database}.{name}")


def _create_database(spark: SparkSession, location: str, name: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION {quoted(str(location))}",
        args={"name": name},
    )
