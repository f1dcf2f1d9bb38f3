"""Compare distributed algorithms with brute-force implementations, using small limits to cover every code path."""

from collections import Counter
from itertools import permutations
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    PLANS,
    assert_rows_equal,
    minute,
    make_raw_df,
    get_sample_data_dir,
    settings,
)
from tillhouse.operators.adjustments import decide_adjustments
from tillhouse.operators.allocation import allocate_stock
from tillhouse.operators.baskets import find_frequent_pairs
from tillhouse.operators.components import connected_components
from tillhouse.operators.timelines import SLICE_ROWS_SETTING
from tillhouse.sources.readers import create_local_dataframe


def make_orders(baskets):
    return [
        {
            "order_id": f"order-{index:04}",
            "created_at": minute(index // 3),
            "items": [
                {"product_id": product_id, "quantity": 1} for product_id in basket
            ],
        }
        for index, basket in enumerate(baskets)
    ]


def allocate_sequentially(orders, inventory):
    available = {
        item["product_id"]: item["quantity_on_hand"] - item["quantity_reserved"]
        for item in inventory
    }
    unique_orders = {order["order_id"]: order for order in orders}.values()
    for order in sorted(
        unique_orders, key=lambda order: (order["created_at"], order["order_id"])
    ):
        items = [item or {} for item in order["items"] or []]
        requested = Counter()
        for item in items:
            requested[item.get("product_id")] += item.get("quantity") or 0
        is_valid = items and all(
            item.get("product_id") in available and (item.get("quantity") or 0) > 0
            for item in items
        )
        if is_valid and all(
            units <= available[product_id] for product_id, units in requested.items()
        ):
            available |= {
                product_id: available[product_id] - units
                for product_id, units in requested.items()
            }
            yield order["order_id"], True, requested.total()
        else:
            yield order["order_id"], False, 0


def test_allocation_on_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.01")
    table_rows = [
        pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
        for table in ("placed_orders", "inventory_items")
    ]
    assert_rows_equal(
        PLANS["stock_allocation"](spark, data_dir),
        list(allocate_sequentially(*table_rows)),
    )


def test_allocation_of_edge_case_orders_in_multiple_passes(harsh_spark, odd_rows):
    orders = odd_rows["placed_orders"]
    inventory = odd_rows["inventory_items"]
    input_dfs = make_raw_df(harsh_spark, "placed_orders", orders), make_raw_df(
        harsh_spark, "inventory_items", inventory
    )
    assert_rows_equal(
        allocate_stock(*input_dfs, lines_per_task=8),
        list(allocate_sequentially(orders, inventory)),
    )


def test_allocation_of_order_dependency_chain(spark):
    orders = make_orders([f"p{index}", f"p{index + 1}"] for index in range(40))
    inventory = [
        {"product_id": f"p{index}", "quantity_on_hand": 1, "quantity_reserved": 0}
        for index in range(41)
    ]
    input_dfs = make_raw_df(spark, "placed_orders", orders), make_raw_df(
        spark, "inventory_items", inventory
    )
    assert_rows_equal(
        allocate_stock(*input_dfs, lines_per_task=25),
        list(allocate_sequentially(orders, inventory)),
    )


def test_allocation_without_orders(spark, empty_data):
    assert PLANS["stock_allocation"](spark, empty_data).isEmpty()


@pytest.mark.parametrize(
    "changes",
    [(-3, -1, 2, 5), (-7, -4, -1, 3), (1, 2, 3, 4, -40)],
    ids=["ample", "scarce", "big removals"],
)
def test_adjustments_with_skewed_product_key(spark, changes):
    rng = Random(5)
    rows = [
        {
            "movement_id": index,
            "product_id": rng.choice(["hot", "hot", f"p{index % 50}"]),
            "kind": "Adjust",
            "moved_at": minute(index // 40),
            "quantity": rng.choice(changes),
            "reason": "Stocktake",
        }
        for index in range(900)
    ]
    on_hand = dict.fromkeys((row["product_id"] for row in rows), 9)
    expected = []
    inventory = [
        {"product_id": product_id, "quantity_on_hand": 9, "quantity_reserved": 2}
        for product_id in on_hand
    ]
    for row in rows:
        is_rejected = on_hand[row["product_id"]] - 2 + row["quantity"] < 0
        on_hand[row["product_id"]] += 0 if is_rejected else row["quantity"]
        expected.append((row["movement_id"], is_rejected, on_hand[row["product_id"]]))
    with settings(spark, {SLICE_ROWS_SETTING: "10"}):
        outcomes_df = decide_adjustments(
            make_raw_df(spark, "stock_movements", rows),
            make_raw_df(spark, "inventory_items", inventory),
        )
    assert_rows_equal(
        outcomes_df.selectExpr(
            "movement_id", "outcome = 'insufficient'", "on_hand_after"
        ),
        expected,
    )


@pytest.mark.parametrize("links_per_task", [0, 60, 10_000])
def test_connected_components_of_chain_star_and_random_graphs(spark, links_per_task):
    rng = Random(2)
    edges = [(f"chain{index}", f"chain{index + 1}") for index in range(150)]
    edges += [("hub", f"spoke{index}") for index in range(150)]
    edges += [
        tuple(f"n{node}" for node in rng.sample(range(200), 2)) for _ in range(110)
    ]
    expected_by_node = {}
    for a, b in edges:
        merged = expected_by_node.get(a, frozenset([a])) | expected_by_node.get(
            b, frozenset([b])
        )
        expected_by_node |= dict.fromkeys(merged, merged)
    components_df = connected_components(
        create_local_dataframe(spark, edges + edges[:9], "a string, b string"),
        links_per_task,
    )
    actual = {}
    for node, component in components_df.collect():
        actual.setdefault(component, []).append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(expected_by_node.values()))
    )


@pytest.mark.parametrize("retail_size", [1, 4, 25, 1000])
def test_frequent_pairs_fully_count_bulk_baskets(spark, retail_size):
    rng = Random(3)
    products = [f"p{index:03}" for index in range(120)]
    baskets = [rng.sample(products[:50], rng.randint(1, 4)) for _ in range(150)]
    baskets += [rng.sample(products[:80], rng.randint(10, 30)) for _ in range(6)]
    baskets += [products, products[40:110], products[40:110], []]
    support = Counter(product for basket in baskets for product in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for product in products:
        ranked = sorted(
            (-count, consequent)
            for (antecedent, consequent), count in pair_counts.items()
            if antecedent == product and count >= 2
        )
        for rank, (negated_count, consequent) in enumerate(ranked[:5], start=1):
            confidence = -negated_count / support[product]
            lift = confidence / (support[consequent] / (len(baskets) - 1))
            expected.append(
                (product, rank, consequent, -negated_count, confidence, lift)
            )
    orders_df = make_raw_df(spark, "placed_orders", make_orders(baskets))
    assert_rows_equal(find_frequent_pairs(orders_df, retail_size=retail_size), expected)


def test_huge_baskets_are_not_expanded_into_pairs(spark):
    catalog = [f"p{index:05}" for index in range(50_000)]
    pairs_df = find_frequent_pairs(
        make_raw_df(
            spark, "placed_orders", make_orders([catalog, catalog, catalog[:30_000]])
        )
    )
    assert_rows_equal(
        pairs_df.groupBy("orders_together").count(), [(2, 5 * 20_000), (3, 5 * 30_000)]
    )


def test_pair_counts_are_exact_for_large_randomly_overlapping_baskets(spark):
    rng = Random(4)
    catalog = [f"p{index:04}" for index in range(4000)]
    baskets = [rng.sample(catalog, 2000) for _ in range(16)]
    incidence_matrix = np.array(
        [np.isin(catalog, basket) for basket in baskets], np.float32
    )
    cooccurrence = (incidence_matrix.T @ incidence_matrix).astype(np.int8)
    np.fill_diagonal(cooccurrence, 0)
    expected = [
        (catalog[i], rank, catalog[j], cooccurrence[i, j].item())
        for i, top_indices in enumerate(np.argsort(-cooccurrence, kind="stable")[:, :5])
        for rank, j in enumerate(top_indices, start=1)
        if cooccurrence[i, j] >= 2
    ]
    pairs_df = find_frequent_pairs(
        make_raw_df(spark, "placed_orders", make_orders(baskets))
    )
    assert_rows_equal(pairs_df.drop("confidence", "lift"), expected)
