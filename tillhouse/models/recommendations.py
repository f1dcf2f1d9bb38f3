"""Product recommendations from a two-stage model: a customer picks a product group, then a product within it.

Each category is a group (the ``shelf`` column). Customer-category affinity and a product's share of its category are
both estimated from views and purchases. A global group contains all products and acts as a prior for customers with
little history. A product's score is the sum, over its two groups, of its share times the customer's affinity.

Within a category, scores decrease with popularity rank, and a product in a category the customer never interacted
with scores no higher than those ranked above it globally. Candidates can therefore be limited to the top ranks of the
customer's own groups, extended by the number of products already purchased. The result is exact and needs no cross
join of customers and products.

Scoring a few ranks per group gives a threshold that enough unpurchased products meet to fill a customer's list.
Candidates are scored as they are joined, and those below the threshold are pruned.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import named
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.keyed import first_per_key, join_by_key, lookup_by_keys
from tillhouse.operators.orders import IS_SALE
from tillhouse.operators.ranking import top_n_per_key
from tillhouse.operators.timelines import Timelines
from tillhouse.sources.scratch import materialize

# Weights are relative to a viewed product, which counts as 1. Every customer gets the same prior for the global group.
_PURCHASE_WEIGHT = 3
_GLOBAL_PRIOR_WEIGHT = 10

_RANKS_PER_BLOCK = 1000

# Most customers' candidates fall within these ranks. This only selects the join used for a rank, never the result.
_HEAD_RANKS = 100

# A null ``shelf`` denotes the global group.
_EXPLODE_SHELVES = (
    "explode(if(category IS NULL, array(category), array(category, NULL))) AS shelf"
)


def recommend_products(
    placed_orders: DataFrame, behaviour: DataFrame, cutoff: date, top_n: int = 10
) -> DataFrame:
    """For each customer who bought before the cutoff, return the top products that others had bought and they had not."""
    orders = placed_orders.where(
        f"customer_id IS NOT NULL AND created_at < {timestamp_literal(cutoff)}"
    )
    purchases = materialize(
        orders.selectExpr("customer_id", "inline(items)")
        .where(IS_SALE)
        .select("customer_id", "product_id")
        .distinct()
    )
    view_events = behaviour.where(
        f"event_type = 'View' AND product_id IS NOT NULL AND event_time < {timestamp_literal(cutoff)}"
    )
    views = materialize(
        view_events.select("customer_id", "product_id", "category").distinct()
    )
    interactions = union_by_name(
        [
            views.selectExpr("*", "1 AS interest"),
            purchases.selectExpr(
                "*", f"{_PURCHASE_WEIGHT} AS interest", "true AS is_owned"
            ),
        ]
    )

    category_counts = (
        views.where("category IS NOT NULL").groupBy("product_id", "category").count()
    )
    categories = first_per_key(
        category_counts, ["product_id"], "count DESC, category"
    ).drop("count")
    products = interactions.groupBy("product_id").agg(
        *named(popularity="sum(interest)", buyers="count(is_owned)")
    )
    products = materialize(
        products.where("buyers > 0").join(categories, "product_id", "left")
    )

    affinities = materialize(_compute_affinities(interactions, products))
    ranks = materialize(_rank_by_popularity(products))
    head_ranks = materialize(ranks.where(f"place <= {_HEAD_RANKS}"))
    affinities = materialize(
        join_by_key(
            affinities,
            _compute_score_thresholds(affinities, head_ranks, ranks, top_n),
            ["customer_id"],
        )
    )
    candidates = _score_candidates(
        _compute_candidate_ranges(affinities, top_n), head_ranks, ranks
    ).where("bar IS NULL OR score >= bar")

    # A product can be a candidate in both of its groups. The category row has the full score, so take the maximum.
    pairs = union_by_name(
        [candidates, purchases.selectExpr("*", "true AS is_owned")]
    ).groupBy("customer_id", "product_id")
    unpurchased = pairs.agg(*named(score="max(score)", owned="count(is_owned)")).where(
        "owned = 0"
    )
    recommendations = top_n_per_key(
        unpurchased, ["customer_id"], "score DESC, product_id", top_n
    )
    return recommendations.select("customer_id", "position", "product_id", "score")


def _rank_by_popularity(products: DataFrame) -> DataFrame:
    """Return each product's popularity rank (``place``) and ``share`` per group, and its global ``shop_share``."""
    exploded = products.selectExpr("product_id", "popularity", _EXPLODE_SHELVES)
    totals = exploded.groupBy("shelf").agg(*named(shelf_popularity="sum(popularity)"))
    ranked = (
        Timelines.of(exploded, ["shelf"], ["-popularity", "product_id"])
        .numbered("place")
        .rows
    )
    ranked = ranked.withColumn(
        "shop_popularity", products.agg(F.sum("popularity")).scalar()
    )
    return join_by_key(ranked, totals, ["shelf"]).select(
        "shelf",
        "place",
        "product_id",
        *named(
            share="popularity / shelf_popularity",
            shop_share="popularity / shop_popularity",
        ),
    )


def _compute_affinities(interactions: DataFrame, products: DataFrame) -> DataFrame:
    """Return each buyer's affinity (``taste``) and purchased product count (``owned``) per group they interacted with."""
    categories = products.select("product_id", "category")
    categorized = join_by_key(
        interactions.drop("category"), categories, ["product_id"], "inner"
    )
    # Views do not affect the affinity for the global group.
    categorized = categorized.selectExpr("*", _EXPLODE_SHELVES).where(
        "shelf IS NOT NULL OR is_owned"
    )
    affinities = categorized.groupBy("customer_id", "shelf").agg(
        *named(
            taste=f"if(shelf IS NULL, {_GLOBAL_PRIOR_WEIGHT}, sum(interest))",
            owned="count(is_owned)",
        )
    )
    return lookup_by_keys(affinities, interactions.where("is_owned"), "customer_id")


def _compute_score_thresholds(
    affinities: DataFrame, head_ranks: DataFrame, ranks: DataFrame, top_n: int
) -> DataFrame:
    """Return a score threshold (``bar``) per buyer that at least ``top_n`` unpurchased products meet.

    Those products come either from a single group or each from a different category. The top ``owned + n`` ranks of a
    group contain at least n unpurchased products, none of which scores lower than the last of those ranks.
    """
    within_group = _score_candidates(
        affinities.selectExpr("*", f"owned + {top_n} AS place"), head_ranks, ranks
    )
    category_bounds = _score_candidates(
        affinities.where("shelf IS NOT NULL").selectExpr("*", "owned + 1 AS place"),
        head_ranks,
        ranks,
    )
    across_groups = top_n_per_key(
        category_bounds, ["customer_id"], "score DESC, shelf", top_n
    ).where(f"position = {top_n}")
    return (
        union_by_name([within_group, across_groups])
        .groupBy("customer_id")
        .agg(*named(bar="max(score)"))
    )


def _compute_candidate_ranges(affinities: DataFrame, top_n: int) -> DataFrame:
    """Return one row for each rank in each group that could hold one of a buyer's top products."""
    # A reseller may have bought most of the catalog, so generate ranks in blocks to avoid building one huge array.
    blocks = affinities.selectExpr(
        "*",
        f"explode(sequence(1L, owned + {top_n}, {_RANKS_PER_BLOCK})) AS first_place",
    )
    return blocks.selectExpr(
        *affinities.columns,
        f"explode(sequence(first_place, least(first_place + {_RANKS_PER_BLOCK - 1}, owned + {top_n}))) AS place",
    )


def _score_candidates(
    candidate_ranks: DataFrame, head_ranks: DataFrame, ranks: DataFrame
) -> DataFrame:
    """Join each candidate rank to its product and compute the ``score`` from that group and the global group.

    ``head_ranks`` does not grow with the catalog, so Spark can still broadcast it when ``ranks`` is too large to
    broadcast. Only candidates beyond the head ranks are shuffled.
    """
    candidates = union_by_name(
        [
            join_by_key(
                candidate_ranks.where(f"place <= {_HEAD_RANKS}"),
                head_ranks,
                ["shelf", "place"],
                "inner",
            ),
            join_by_key(
                candidate_ranks.where(f"place > {_HEAD_RANKS}"),
                ranks,
                ["shelf", "place"],
                "inner",
            ),
        ]
    )
    return candidates.selectExpr(
        "*",
        f"taste * share + if(shelf IS NULL, 0, {_GLOBAL_PRIOR_WEIGHT} * shop_share) AS score",
    )
