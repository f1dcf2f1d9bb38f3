"""Product catalog transformations: CDC merges, replicas, search and price history."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.columns import is_not_true, first_matching_label, named
from tillhouse.functions.money import cast_to_money_total, divide_or_null
from tillhouse.functions.times import DAY, floor_timestamp, to_micros
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.keyed import first_per_key, join_by_key
from tillhouse.operators.orders import IS_SALE, explode_order_lines
from tillhouse.operators.ranking import paginate
from tillhouse.operators.timelines import Timelines
from tillhouse.sources.scratch import materialize

IS_VALID_CHANGE_TYPE = "change_type IN ('Created', 'Updated', 'Deleted')"

# Columns set by a Created or Updated event.
UPDATABLE_COLUMNS = ("name", "price", "stock_quantity")

_CHANGE_SORT_KEY = "struct(changed_at, change_id)"


def merge_catalog(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge each product's latest change into the catalog and record each row's ``merge_action``.

    The merge is idempotent: reapplying the same changes gives the same result.
    """
    latest_changes = first_per_key(
        changes.where(IS_VALID_CHANGE_TYPE),
        ["product_id"],
        "changed_at DESC, change_id DESC",
    ).select(
        "product_id",
        *named(
            change=f"struct(change_type, changed_at, {', '.join(UPDATABLE_COLUMNS)})"
        ),
    )
    merged = catalog.selectExpr("*", "true AS is_stored").join(
        latest_changes, "product_id", "full"
    )
    is_new = "is_stored IS NULL"
    if "merge_action" in catalog.columns:
        is_new = f"({is_new} OR merge_action = 'inserted' AND created_at = change.changed_at)"
    column_exprs = {column: f"`{column}`" for column in catalog.columns} | {
        **{
            column: f"if(change IS NULL, {column}, change.{column})"
            for column in UPDATABLE_COLUMNS
        },
        "is_active": f"if({is_new}, true, is_active)",
        "created_at": f"if({is_new}, change.changed_at, created_at)",
        "updated_at": "coalesce(change.changed_at, updated_at)",
        "merge_action": first_matching_label(
            {"kept": "change IS NULL", "inserted": is_new}, "updated"
        ),
    }
    return merged.where(is_not_true("change.change_type = 'Deleted'")).select(
        *named(**column_exprs)
    )


def compact_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate changes and drop those before each product's latest create or delete.

    This is safe with late-arriving data, which cannot make the dropped changes relevant again.
    """
    last_resets = (
        changes.where("change_type IN ('Created', 'Deleted')")
        .groupBy("product_id")
        .agg(*named(last_reset=f"max({_CHANGE_SORT_KEY})"))
    )
    with_resets = join_by_key(
        changes.where(IS_VALID_CHANGE_TYPE).distinct(), last_resets, ["product_id"]
    )
    return with_resets.where(is_not_true(f"{_CHANGE_SORT_KEY} < last_reset")).drop(
        "last_reset"
    )


def get_latest_product_states(changes: DataFrame) -> DataFrame:
    """Return the latest state of each product in the change log, with an ``is_deleted`` flag."""
    return (
        compact_changes(changes)
        .groupBy("product_id")
        .agg(
            *named(
                **{
                    column: f"max_by({column}, {_CHANGE_SORT_KEY})"
                    for column in UPDATABLE_COLUMNS
                },
                created_at="min(changed_at) FILTER (WHERE change_type != 'Deleted')",
                updated_at="max(changed_at)",
                is_deleted="every(change_type = 'Deleted')",
            )
        )
    )


def catalog_replica(changes: DataFrame) -> DataFrame:
    """Build a catalog replica from the change log. Updates are treated as upserts."""
    return get_latest_product_states(changes).where("NOT is_deleted").drop("is_deleted")


def find_stale_products(products: DataFrame, replica: DataFrame) -> DataFrame:
    """Return active products that are missing from the replica or have different values in it."""
    values_struct = f"struct({', '.join(UPDATABLE_COLUMNS)})"
    replica_values = replica.selectExpr("product_id", f"{values_struct} AS held")
    stale = (
        products.where("is_active")
        .join(replica_values, "product_id", "left")
        .where(f"NOT (held <=> {values_struct})")
    )
    return stale.selectExpr(
        "product_id",
        "if(held IS NULL, 'missing', 'changed') AS reason",
        *UPDATABLE_COLUMNS,
    )


def search_products(
    products: DataFrame,
    *,
    pattern: str | None = None,
    category: str | None = None,
    min_price: Decimal | None = None,
    max_price: Decimal | None = None,
    page: int = 1,
    page_size: int = 10,
) -> DataFrame:
    """Return one page of active products matching all filters, sorted by name. Blank filters are ignored.

    ``pattern`` is a regular expression matched against the name and the full description, ignoring ASCII case.
    """
    matches = products.where("is_active")
    if category and category.strip():
        matches = matches.where(col("category") == category)
    if min_price is not None:
        matches = matches.where(col("price") >= min_price)
    if max_price is not None:
        matches = matches.where(col("price") <= max_price)
    if pattern and pattern.strip():
        matches = matches.where(
            col("name").rlike(f"(?i){pattern}")
            | col("description").rlike(f"(?i){pattern}")
        )
    return paginate(
        matches.select("product_id", "name", "price"),
        ["name", "product_id"],
        page,
        page_size,
    )


def price_history(product_events: DataFrame) -> DataFrame:
    """Build the SCD Type 2 price history of each product from the silver products table."""
    price_intervals = (
        Timelines.of(
            _select_price_events(product_events), ["product_id"], ["valid_from"]
        )
        .previous(price_before="price")
        .where("NOT (price <=> price_before)")
        .following(valid_to="valid_from")
    )
    return price_intervals.rows.selectExpr(
        "product_id",
        "valid_from",
        "valid_to",
        "price",
        "valid_to IS NULL AS is_current",
    )


def audit_order_prices(
    placed_orders: DataFrame, product_events: DataFrame
) -> DataFrame:
    """Return order lines whose submitted price differs from the catalog price at order time.

    The as-of join unions lines and prices into one timeline per product, with prices sorted first on timestamp ties.
    Each line is therefore compared with at most one price, however often its product was repriced.
    """
    lines = (
        placed_orders.selectExpr(
            "order_id", "created_at", "posexplode(items) AS (offset, item)"
        )
        .selectExpr(
            "order_id",
            "offset + 1 AS line_number",
            "item.product_id",
            "item.unit_price",
            "created_at AS moment",
        )
        .where("product_id IS NOT NULL AND unit_price IS NOT NULL")
    )
    lines_and_prices = union_by_name(
        [
            lines,
            _select_price_events(product_events).withColumnRenamed(
                "valid_from", "moment"
            ),
        ]
    )
    timelines = Timelines.of(
        lines_and_prices,
        ["product_id"],
        ["moment", "order_id", "line_number"],
        drop_repeats=True,
    )
    with_catalog_price = timelines.previous(catalog_price="price").rows
    return with_catalog_price.where(
        "order_id IS NOT NULL AND NOT (unit_price <=> catalog_price)"
    ).select(
        "order_id",
        "line_number",
        "product_id",
        "unit_price",
        "catalog_price",
        *named(
            finding=first_matching_label(
                {
                    "underpriced": "unit_price < catalog_price",
                    "overpriced": "unit_price > catalog_price",
                },
                "no_price",
            ),
            difference=cast_to_money_total("unit_price - catalog_price"),
        ),
    )


def price_elasticity(placed_orders: DataFrame, product_events: DataFrame) -> DataFrame:
    """Estimate each product's price elasticity at the means, using a least-squares fit of daily units on price.

    Each day from the first order to the last is one observation at the price in effect at the start of that day,
    provided the price is positive. Days without sales count as zero units; they are counted per price rather than
    generated as rows.
    """

    def ceil_to_epoch_day(timestamp: str) -> str:
        return f"(unix_micros({timestamp}) + pmod(-unix_micros({timestamp}), {to_micros(DAY)})) DIV {to_micros(DAY)}"

    order_days = placed_orders.selectExpr(
        f"{ceil_to_epoch_day(floor_timestamp('created_at', DAY))} AS day"
    )
    first_day, last_day = order_days.selectExpr(
        "coalesce(min(day), 0)", "coalesce(max(day), -1)"
    ).first()
    daily_sales = (
        explode_order_lines(placed_orders, "created_at")
        .where(IS_SALE)
        .groupBy("product_id", *named(moment=floor_timestamp("created_at", DAY)))
        .agg(*named(units="sum(quantity)"))
    )
    sales_and_prices = union_by_name(
        [
            daily_sales,
            _select_price_events(product_events).withColumnRenamed(
                "valid_from", "moment"
            ),
        ]
    )
    timelines = Timelines.of(
        materialize(sales_and_prices), ["product_id"], ["moment", "units"]
    )
    with_price_intervals = (
        timelines.previous(held="price")
        .following(valid_to="if(units IS NULL, moment, NULL)")
        .rows
    )
    days_at_price = f"least({ceil_to_epoch_day('valid_to')}, {last_day + 1}) - greatest({ceil_to_epoch_day('moment')}, {first_day})"
    per_price = (
        with_price_intervals.groupBy(
            "product_id", *named(level="coalesce(price, held)")
        )
        .agg(
            *named(
                days=f"sum(if(units IS NULL, greatest({days_at_price}, 0), 0))",
                units="coalesce(sum(units), 0)",
            )
        )
        .where("level > 0 AND days > 0")
    )
    # Subtract the minimum price as an exact decimal before casting, so small changes to a large price keep precision.
    product_window = "OVER (PARTITION BY product_id)"
    centred = per_price.selectExpr(
        "*", f"double(level - min(level) {product_window}) AS above"
    ).selectExpr(
        "*",
        f"above - sum(above * days) {product_window} / sum(days) {product_window} AS deviation",
    )
    mean_price = divide_or_null("sum(double(level) * days)", "sum(days)")
    slope = divide_or_null(
        "sum(deviation * units)", "sum(deviation * deviation * days)"
    )
    return centred.groupBy("product_id").agg(
        *named(
            observed_days="sum(days)",
            total_units="sum(units)",
            mean_price=mean_price,
            elasticity=divide_or_null(
                f"{slope} * {mean_price} * sum(days)", "sum(units)"
            ),
        )
    )


def _select_price_events(product_events: DataFrame) -> DataFrame:
    price_events = product_events.where(
        "event_timestamp IS NOT NULL AND price IS NOT NULL"
    )
    return price_events.selectExpr(
        "product_id", "event_timestamp AS valid_from", "price"
    )
