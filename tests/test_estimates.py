"""Test approximate aggregates against exact results, and ML models against holdout data and simple baselines."""

import math
from collections import Counter
from datetime import UTC, datetime

import numpy as np
import pytest

from tests.helpers import (
    PLANS,
    assert_rows_equal,
    append_raw_file,
    run_duckdb_query,
    get_sample_data_dir,
    to_sorted_tuples,
)
from tillhouse.models.forecasts import extrapolate_daily_totals
from tillhouse.plans.common_sql import ORDERS, SOLD_LINES, day, month
from tillhouse.plans.shoppers_sql import EXACT_ACTIVE_CUSTOMERS
from tillhouse.sources.tables import Table

# Maps each model to its training cutoff and the output columns that must depend only on pre-cutoff rows.
MODELS = {
    "churn_prediction": (
        datetime(2026, 2, 1, tzinfo=UTC),
        ["customer_id", "churn_probability"],
    ),
    "product_recommendations": (
        datetime(2026, 3, 1, tzinfo=UTC),
        ["customer_id", "position", "product_id", "score"],
    ),
    "demand_forecast": (
        datetime(2026, 3, 2, tzinfo=UTC),
        ["product_id", "week_start", "forecast_units"],
    ),
    "revenue_forecast": (
        datetime(2026, 3, 2, tzinfo=UTC),
        ["forecast_date", "forecast_revenue"],
    ),
    "fraud_scores": (datetime(2026, 3, 20, tzinfo=UTC), ["payment_id", "fraud_score"]),
}


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_data):
    return get_sample_data_dir("sf0.1") if request.param == "sample" else odd_data


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        scores.astype(float).rank()[labels].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)


def read_model_metrics(spark, out_dir, model_name):
    return tuple(Table(spark, out_dir, f"models/{model_name}/quality").read().first())[
        1:
    ]


def test_approx_active_customers_are_within_five_percent(spark, folder):
    estimates = to_sorted_tuples(PLANS["active_customers_approx"](spark, folder))
    for estimated, exact in zip(
        estimates,
        to_sorted_tuples(run_duckdb_query(folder, EXACT_ACTIVE_CUSTOMERS)),
        strict=True,
    ):
        assert estimated[0] == exact[0]
        assert estimated[1:] == pytest.approx(exact[1:], rel=0.05, abs=2)


def test_lag_percentile_rank_error_is_within_half_a_percent(spark, folder):
    exact_lags = run_duckdb_query(
        folder,
        f"""
        SELECT event_type, {month('event_enqueued_utc_time')},
               list_sort(list(epoch_us(event_processed_utc_time) - epoch_us(event_enqueued_utc_time)))
        FROM bronze_events GROUP BY 1, 2""",
    )
    estimates = to_sorted_tuples(PLANS["ingest_lag_percentiles_approx"](spark, folder))
    for (*key, count, p50, p95, p99, max_lag), (*exact_key, lags) in zip(
        estimates, to_sorted_tuples(exact_lags), strict=True
    ):
        assert (key, count, max_lag) == (exact_key, len(lags), lags[-1])
        for quantile, estimate in ((0.5, p50), (0.95, p95), (0.99, p99)):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert (
                lags[max(min_rank, 1) - 1] <= estimate <= lags[min(max_rank, count) - 1]
            )


def test_clusters_are_compact_and_assign_customers_to_nearest_centroid(spark):
    folder = get_sample_data_dir("sf0.1")
    clusters_df = PLANS["customer_clusters"](spark, folder)
    assert_rows_equal(
        clusters_df.drop("segment"),
        run_duckdb_query(
            folder,
            f"""
        SELECT customer_id, DATE '2026-03-31' - max({day('created_at')}) AS recency_days, count(*) AS frequency,
               sum(total_amount) AS monetary
        FROM {ORDERS} WHERE customer_id IS NOT NULL AND total_amount > 0 GROUP BY 1""",
        ),
    )
    pdf = clusters_df.toPandas()
    features = np.column_stack(
        [pdf.recency_days, np.log(pdf.frequency), np.log(pdf.monetary.astype(float))]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(pdf.segment) == set(range(5))
    centroids = np.array(
        [features[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.97
    assert ((features - centroids[pdf.segment]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()


def test_churn_model_outperforms_recency_baseline(spark, tmp_path):
    folder = get_sample_data_dir("sf0.1")
    predictions_df = PLANS["churn_prediction"](spark, folder, str(tmp_path))
    assert_rows_equal(
        predictions_df.drop("churn_probability"),
        run_duckdb_query(
            folder,
            f"""
        SELECT customer_id, DATE '2026-02-01' - max(placed) FILTER (placed < '2026-02-01') AS recency_days,
               NOT bool_or(placed BETWEEN '2026-02-01' AND '2026-03-31') AS churned
        FROM (SELECT *, {day('created_at')} AS placed FROM placed_orders)
        WHERE customer_id IS NOT NULL GROUP BY 1 HAVING recency_days IS NOT NULL""",
        ),
    )
    pdf = predictions_df.toPandas()
    model_auc, baseline_auc = (
        area_under_roc(pdf[score_col], pdf.churned)
        for score_col in ("churn_probability", "recency_days")
    )
    assert pdf.churn_probability.between(0, 1).all() and model_auc > baseline_auc
    assert read_model_metrics(spark, tmp_path, "churn") == pytest.approx(
        (model_auc, baseline_auc)
    )


def test_fraud_model_outperforms_amount_baseline_by_a_margin(spark, tmp_path):
    folder = get_sample_data_dir("sf0.1")
    scores_df = PLANS["fraud_scores"](spark, folder, str(tmp_path))
    assert_rows_equal(
        scores_df.drop("fraud_score"),
        run_duckdb_query(
            folder,
            """
        SELECT payment_id, occurred_at AS created_at, amount, payment_id IN (
            SELECT payment_id FROM payment_events WHERE action = 'Refund' AND reason ILIKE '%fraud%') AS is_fraud
        FROM payment_events WHERE action = 'Create'
        QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY occurred_at, event_id) = 1
            AND occurred_at >= '2026-02-15 00:00:00+00'""",
        ),
    )
    pdf = scores_df.fillna(0, "amount").toPandas()
    model_auc, baseline_auc = (
        area_under_roc(pdf[score_col], pdf.is_fraud)
        for score_col in ("fraud_score", "amount")
    )
    assert pdf.fraud_score.between(0, 1).all() and model_auc >= baseline_auc + 0.05
    assert read_model_metrics(spark, tmp_path, "fraud") == pytest.approx(
        (model_auc, baseline_auc)
    )


def test_demand_forecast_outperforms_last_week_baseline(spark, tmp_path):
    folder = get_sample_data_dir("sf0.1")
    units_sold = Counter(
        {
            (product, week): units
            for product, week, units in to_sorted_tuples(
                run_duckdb_query(
                    folder,
                    f"""
        SELECT product_id, date_trunc('week', {day('created_at')})::DATE::VARCHAR, sum(quantity)::BIGINT
        FROM {SOLD_LINES} GROUP BY 1, 2""",
                )
            )
        }
    )
    forecasts_df = PLANS["demand_forecast"](spark, folder, str(tmp_path))
    assert_rows_equal(
        forecasts_df.selectExpr("product_id", "string(week_start)", "actual_units"),
        [
            (
                product,
                f"2026-03-{start_day:02}",
                units_sold[product, f"2026-03-{start_day:02}"],
            )
            for product in {
                product for product, week in units_sold if week < "2026-03-02"
            }
            for start_day in (2, 9, 16, 23)
        ],
    )
    rows = forecasts_df.collect()
    model_sse = sum((row.actual_units - row.forecast_units) ** 2 for row in rows)
    baseline_sse = sum(
        (row.actual_units - units_sold[row.product_id, "2026-02-23"]) ** 2
        for row in rows
    )
    assert min(row.forecast_units for row in rows) >= 0 and model_sse < baseline_sse
    assert read_model_metrics(spark, tmp_path, "demand") == pytest.approx(
        (model_sse, baseline_sse)
    )


def test_revenue_forecast_outperforms_mean_baseline(spark, tmp_path):
    folder = get_sample_data_dir("sf0.1")
    daily_revenue = Counter(
        dict(
            to_sorted_tuples(
                run_duckdb_query(
                    folder,
                    f"""
        SELECT {day('created_at')} - DATE '2026-03-02', sum(total_amount) FROM {ORDERS} GROUP BY 1""",
                )
            )
        )
    )
    rows = to_sorted_tuples(PLANS["revenue_forecast"](spark, folder, str(tmp_path)))
    assert [(row[0].day, row[1]) for row in rows] == [
        (2 + offset, daily_revenue[offset]) for offset in range(28)
    ]
    historical_mean = np.mean(
        [float(daily_revenue[offset]) for offset in range(min(daily_revenue), 0)]
    )
    model_mae = np.mean([abs(float(actual) - forecast) for _, actual, forecast in rows])
    baseline_mae = np.mean(
        [abs(float(actual) - historical_mean) for _, actual, _ in rows]
    )
    assert model_mae < baseline_mae
    assert read_model_metrics(spark, tmp_path, "revenue") == pytest.approx(
        (model_mae, baseline_mae)
    )


def test_forecast_captures_trend_and_weekly_seasonality_and_ignores_outliers():
    def expected_total(offset):
        return (500 + 2 * offset) * (2 if offset % 7 == 5 else 1)

    history = {days_ago: expected_total(-days_ago) for days_ago in range(1, 100)} | {
        3: 9000,
        20: 0,
    }
    assert extrapolate_daily_totals(history, 14) == pytest.approx(
        [expected_total(offset) for offset in range(14)], rel=0.01
    )


@pytest.mark.parametrize(
    "history",
    [{}, {1: -5}, {3: 7}, {400: 1}, {700_000: 5, 1: 3}, dict.fromkeys(range(1, 30), 4)],
)
def test_forecast_is_finite_and_non_negative_for_edge_case_history(history):
    forecast = extrapolate_daily_totals(history, 28)
    assert np.isfinite(forecast).all() and (forecast >= 0).all()


def test_recommendations_are_complete_exclude_purchases_and_outperform_best_sellers(
    spark, folder
):
    past_purchases, holdout_purchases = {}, set()
    for customer, product, is_before_cutoff in to_sorted_tuples(
        run_duckdb_query(
            folder,
            f"""
            SELECT customer_id, product_id, created_at < '2026-03-01 00:00:00+00'
            FROM {SOLD_LINES} WHERE customer_id IS NOT NULL""",
        )
    ):
        if is_before_cutoff:
            past_purchases.setdefault(customer, set()).add(product)
        else:
            holdout_purchases.add((customer, product))
    buyer_counts = Counter(
        product for products in past_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recs_by_customer = {customer: [] for customer in past_purchases}
    for customer, *rec in to_sorted_tuples(
        PLANS["product_recommendations"](spark, folder)
    ):
        recs_by_customer[customer].append(rec)

    hits = baseline_hits = 0
    for customer, recs in recs_by_customer.items():
        eligible = [
            product
            for product in best_sellers
            if product not in past_purchases[customer]
        ]
        products, scores = {product for _, product, _ in recs}, [
            score for _, _, score in recs
        ]
        assert [position for position, _, _ in recs] == list(
            range(1, min(10, len(eligible)) + 1)
        )
        assert len(products) == len(recs) and products <= set(eligible)
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
        hits += sum((customer, product) in holdout_purchases for product in products)
        baseline_hits += sum(
            (customer, product) in holdout_purchases for product in eligible[:10]
        )
    assert len(past_purchases) < 1000 or hits > 1.5 * baseline_hits


def test_recommendations_match_exact_top_ten_by_model_score(spark):
    folder = get_sample_data_dir("sf0.01")
    before_cutoff = "< '2026-03-01 00:00:00+00'"
    assert_rows_equal(
        PLANS["product_recommendations"](spark, folder).drop("product_id"),
        run_duckdb_query(
            folder,
            f"""
        WITH bought AS (
            SELECT DISTINCT customer_id, product_id FROM {SOLD_LINES}
            WHERE customer_id IS NOT NULL AND created_at {before_cutoff}),
        viewed AS (
            SELECT DISTINCT customer_id, product_id, category FROM behaviour_events
            WHERE event_type = 'View' AND event_time {before_cutoff}),
        shelves AS (
            SELECT product_id, category FROM viewed WHERE category IS NOT NULL GROUP BY 1, 2
            QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, category) = 1),
        interests AS (
            SELECT * FROM (SELECT *, 3 AS interest FROM bought UNION ALL SELECT customer_id, product_id, 1 FROM viewed)
            SEMI JOIN bought USING (product_id) LEFT JOIN shelves USING (product_id)),
        shares AS (
            SELECT product_id, category, sum(interest) / sum(sum(interest)) OVER () AS of_shop,
                   sum(interest) / sum(sum(interest)) OVER (PARTITION BY category) AS of_category
            FROM interests GROUP BY 1, 2),
        scored AS (
            SELECT customer_id, 10 * of_shop + coalesce(taste, 0) * of_category AS score
            FROM (SELECT * FROM (SELECT DISTINCT customer_id FROM bought), shares)
            ANTI JOIN bought USING (customer_id, product_id)
            LEFT JOIN (SELECT customer_id, category, sum(interest) AS taste FROM interests GROUP BY 1, 2)
            USING (customer_id, category))
        SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC) AS position, score
        FROM scored QUALIFY position <= 10""",
        ),
    )


def test_recommends_remaining_products_to_customer_who_bought_most_of_catalog(
    spark, tmp_path
):
    def make_order(customer_id, product_numbers):
        items = [
            {"product_id": f"p{number:04}", "quantity": 1} for number in product_numbers
        ]
        return {
            "order_id": customer_id,
            "customer_id": customer_id,
            "created_at": datetime(2026, 1, 1),
            "items": items,
        }

    append_raw_file(
        tmp_path,
        "placed_orders",
        [make_order("reseller", range(2500)), make_order("shopper", range(2499, 2503))],
    )
    append_raw_file(tmp_path, "behaviour_events", [])
    recs_df = PLANS["product_recommendations"](spark, str(tmp_path)).where(
        "customer_id = 'reseller'"
    )
    assert to_sorted_tuples(recs_df.select("position", "product_id")) == [
        (1, "p2500"),
        (2, "p2501"),
        (3, "p2502"),
    ]


@pytest.mark.parametrize("name", MODELS)
def test_post_cutoff_rows_do_not_leak_into_model(
    spark, harsh_spark, odd_rows, odd_data, tmp_path, name
):
    cutoff, columns = MODELS[name]
    time_cols = {
        "placed_orders": "created_at",
        "behaviour_events": "event_time",
        "payment_events": "occurred_at",
    }
    for table, time_col in time_cols.items():
        append_raw_file(
            tmp_path, table, [row for row in odd_rows[table] if row[time_col] < cutoff]
        )
    full_history_df = PLANS[name](harsh_spark, odd_data)
    if name == "fraud_scores":
        full_history_df = full_history_df.where(full_history_df.created_at < cutoff)
    assert not full_history_df.isEmpty()
    assert_rows_equal(
        full_history_df.select(*columns).dropna(),
        PLANS[name](spark, str(tmp_path)).select(*columns),
    )


@pytest.mark.parametrize(
    "name", [*MODELS, "customer_clusters", "active_customers_approx"]
)
def test_handles_empty_input(spark, empty_data, name):
    rows = to_sorted_tuples(PLANS[name](spark, empty_data))
    assert [row[1:] for row in rows] == (
        [(0, 0.0)] * 28 if name == "revenue_forecast" else []
    )
