"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from tests.helpers import PLANS, get_physical_plan, get_sample_data_dir, settings
from tillhouse.jobs.accounts import PersonalDataRule, remove_or_anonymise_rows
from tillhouse.operators import allocation, orders, reservations
from tillhouse.operators.adjustments import decide_adjustments
from tillhouse.operators.keyed import join_by_key
from tillhouse.operators.timelines import SLICE_ROWS_SETTING
from tillhouse.plans.common import load_raw_tables

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
}
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def steps(spark, odd_data):
    with settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield lambda name: get_physical_plan(PLANS[name](spark, odd_data))


def test_report_prunes_columns_and_pushes_down_filters(steps):
    plan = steps("recent_daily_orders")
    assert "data:struct<order_id:string,total_amount:decimal(18,2)>" in plan
    assert (
        "EqualTo(event_type,OrderEvent)" in plan
        and "GreaterThanOrEqual(event_timestamp" in plan
    )


def test_order_line_scan_prunes_product_name(steps):
    assert "product_name" not in steps("catalog_stock_outcomes")


def test_top_n_deduplicates_before_shuffle_and_avoids_global_sort(steps):
    plan = steps("popular_products")
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert "TakeOrderedAndProject" in plan and "SinglePartition" not in plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("stock_status", 0),
        ("stock_ledger", 1),
        ("payment_states", 1),
        ("refund_decisions", 1),
        ("payment_velocity_checks", 1),
        ("customer_order_history", 1),
        ("order_states", 2),
        ("revenue_attribution", 2),
    ],
)
def test_shuffle_count(steps, name, shuffles):
    assert steps(name).count("Exchange") == shuffles


@pytest.mark.parametrize(
    "name", ["latest_events_by_type", "capture_rejections", "daily_orders_with_backlog"]
)
def test_json_body_is_parsed_once_with_fallback_on_failure(steps, name):
    plan = steps(name)
    assert (plan.count("parseJson(concat"), plan.count("parseJson")) == (1, 2)


@pytest.mark.parametrize(
    "name", ["payment_states", "refund_decisions", "shopping_visits"]
)
def test_hot_key_handling_adds_no_extra_row_shuffle(spark, name):
    with settings(spark, {SLICE_ROWS_SETTING: "20"}):
        plan = get_physical_plan(PLANS[name](spark, get_sample_data_dir("sf0.01")))
    # Besides the shuffle by key and slice, allow one before it to deduplicate and one after it to aggregate slices.
    assert "_slice" in plan and plan.count("Exchange hashpartitioning") <= 3


@pytest.mark.parametrize("name", ["search_orders", "search_products"])
def test_early_search_page_reads_directly_from_source_tables(spark, odd_data, name):
    assert all(odd_data in file for file in PLANS[name](spark, odd_data).inputFiles())


def test_decide_adjustments_uses_no_python_udfs(spark, odd_data):
    plan = get_physical_plan(
        decide_adjustments(
            *load_raw_tables(spark, odd_data, "stock_movements", "inventory_items")
        )
    )
    assert not re.findall("Python|Arrow|Pandas", plan)


def test_aqe_splits_hot_key_joined_to_its_own_aggregate(spark):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 > 0, 0, id) AS key", "md5(string(id)) AS value"
    )
    with settings(spark, SKEW_JOIN_CONF):
        joined_df = join_by_key(df, df.groupBy("key").count(), ["key"])
        aggregated_df = joined_df.groupBy("key").agg({"value": "max", "count": "max"})
        assert aggregated_df.toArrow().num_rows == 30_000
    assert "skew=true" in get_physical_plan(aggregated_df)


@pytest.mark.parametrize(
    "rule",
    [
        orders.price_orders,
        reservations.check_reservations,
        reservations.catalog_stock_outcomes,
        allocation.demand_and_supply,
    ],
)
def test_aqe_splits_hot_product_when_joining_order_lines_to_stock(spark, rule):
    product_id_expr = "string(if(id % 3 > 0, id, 0)) AS product_id"
    orders_df = spark.range(30_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS order_id",
        "timestamp_seconds(id) AS created_at",
        f"array(struct({product_id_expr}, 1.0 AS unit_price, 1 AS quantity)) AS items",
        *(
            f"'x' AS {column}"
            for column in ("customer_id", "customer_email", "customer_name", "notes")
        ),
    )
    stock_df = spark.range(100).selectExpr(
        "string(id) AS product_id",
        "'Pan' AS name",
        "true AS is_active",
        *(
            f"1 AS {column}"
            for column in (
                "price",
                "stock_quantity",
                "quantity_on_hand",
                "quantity_reserved",
            )
        ),
    )
    with settings(spark, SKEW_JOIN_CONF | MANY_PARTITIONS_CONF):
        result_df = rule(orders_df, stock_df)
        assert result_df.toArrow().num_rows == 30_000
    assert re.search(r"skew=true\) \[product_id", get_physical_plan(result_df))


@pytest.mark.parametrize("kept", [False, True])
def test_aqe_splits_null_customer_keys_in_erasure_join(spark, kept):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, id, NULL) AS customer", "md5(string(id)) AS detail"
    )
    with settings(spark, SKEW_JOIN_CONF | MANY_PARTITIONS_CONF):
        cleaned_df = remove_or_anonymise_rows(
            df, PersonalDataRule("customer", kept), spark.range(30).toDF("_owner")
        )
        assert cleaned_df.toArrow().num_rows == (60_000 if kept else 59_990)
    assert "skew=true" in get_physical_plan(cleaned_df)
