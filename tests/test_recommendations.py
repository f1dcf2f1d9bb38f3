"""Test that the recommender prunes candidates early and still returns the exact top N by model score."""

import random
from collections import Counter
from datetime import date

import pytest

from tests.helpers import minute, make_raw_df, count_shuffled_rows, to_sorted_tuples
from tillhouse.models.recommendations import recommend_products


def shop(categories, products, buyers):
    """Generate synthetic product categories, purchases and views, with popularity skewed towards low product IDs."""
    rng = random.Random(1)
    catalog = {
        f"p{i:04}": f"shelf {i % categories}" if i % 13 else None
        for i in range(products)
    }
    weights = [1 / (i + 20) for i in range(products)]

    def sample_interactions(count):
        return {
            (f"c{buyer}", product)
            for buyer in range(buyers)
            for product in rng.choices([*catalog], weights, k=count)
        }

    return catalog, sample_interactions(8), sample_interactions(60)


def run_recommender(spark, catalog, purchases, views, top_n=10):
    orders_df = make_raw_df(
        spark,
        "placed_orders",
        [
            {
                "customer_id": customer,
                "created_at": minute(0),
                "items": [{"product_id": product, "quantity": 1}],
            }
            for customer, product in sorted(purchases)
        ],
    )
    views_df = make_raw_df(
        spark,
        "behaviour_events",
        [
            {
                "customer_id": customer,
                "event_time": minute(0),
                "event_type": "View",
                "product_id": product,
                "category": catalog[product],
            }
            for customer, product in sorted(views)
        ],
    )
    return recommend_products(orders_df, views_df, date(2026, 4, 1), top_n)


def test_shuffled_candidates_are_bounded_when_interests_span_many_categories(spark):
    recs_df = run_recommender(spark, *shop(categories=20, products=600, buyers=200))
    assert recs_df.count() == 2000
    assert 2000 <= count_shuffled_rows(recs_df) < 8 * 2000


@pytest.mark.parametrize("count", [1, 10, 120])
def test_products_tie_breaks_and_scores_match_brute_force_scoring(spark, count):
    catalog, purchases, views = shop(categories=2, products=400, buyers=30)
    purchases |= {("reseller", product) for product in list(catalog)[:330]}
    sold_products = {product for _, product in purchases}
    category_by_product = {product: catalog[product] for _, product in views}
    popularity = Counter()
    category_totals = Counter()
    affinities = Counter()
    for customer, product in [*views, *list(purchases) * 3]:
        if product in sold_products:
            popularity[product] += 1
            category_totals[category_by_product.get(product)] += 1
            affinities[customer, category_by_product.get(product)] += 1

    def compute_score(customer, product):
        category = category_by_product.get(product)
        category_score = (
            affinities[customer, category]
            * (popularity[product] / category_totals[category])
            if category
            else 0
        )
        return category_score + 10 * (popularity[product] / category_totals.total())

    expected = []
    for customer in {customer for customer, _ in purchases}:
        ranked = sorted(
            (-compute_score(customer, product), product)
            for product in sold_products
            if (customer, product) not in purchases
        )
        expected += [
            (customer, position, product, -neg_score)
            for position, (neg_score, product) in enumerate(ranked[:count], 1)
        ]
    assert to_sorted_tuples(
        run_recommender(spark, catalog, purchases, views, count)
    ) == to_sorted_tuples(expected)
