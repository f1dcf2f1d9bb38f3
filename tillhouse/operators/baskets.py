"""Market basket analysis with exact product co-occurrence counts for baskets of any size.

Only retail baskets, which have a bounded size, are exploded into pairs, so the work is linear in the number of lines.
Bulk baskets are counted exactly without being exploded into pairs:

* Products that appear in exactly the same bulk baskets form an equivalence class (a ``family``), which is counted
  once for all its members. A wholesale list that is ordered repeatedly is a single family.
* Families are numbered and partitioned into blocks. Each task counts co-occurrences between two blocks in a
  fixed-size matrix and emits only each family's top matches. Bulk pairs are not materialized as rows before that.
* Products in a family have equal bulk counts and ties are broken by id, so only its lowest ids can rank in a top N.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.functions.columns import named
from tillhouse.functions.money import divide_or_null
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.keyed import join_by_key
from tillhouse.operators.ranking import top_n_per_key
from tillhouse.operators.timelines import Timelines
from tillhouse.sources.scratch import materialize

MAX_RETAIL_BASKET_SIZE = 200

# Number of families per block, as a multiple of the maximum retail basket size.
_BLOCK_FACTOR = 5
_PAIR_KEYS = ("product_id", "other_product_id")
_HAS_MIN_SUPPORT = "together >= 2"
_RANK_ORDER = "together DESC, other_product_id"


def find_frequent_pairs(
    placed_orders: DataFrame, top_n: int = 5, retail_size: int = MAX_RETAIL_BASKET_SIZE
) -> DataFrame:
    """Return each product's top co-purchased products (at least two shared orders), with confidence and lift."""
    sold_product_ids = "filter(items, item -> item.product_id IS NOT NULL AND item.quantity > 0).product_id"
    order_products = placed_orders.selectExpr(
        "order_id", f"sort_array(array_distinct({sold_product_ids})) AS products"
    )
    baskets = materialize(
        order_products.distinct().selectExpr("*", "array_size(products) AS size")
    )
    basket_count, max_basket_size = baskets.selectExpr(
        "count_if(size > 0)", "coalesce(max(size), 0)"
    ).first()

    pairs = _count_retail_pairs(baskets.where(f"size BETWEEN 2 AND {retail_size}"))
    if max_basket_size > retail_size:
        bulk_baskets = baskets.where(f"size > {retail_size}")
        candidates = _add_bulk_pair_counts(
            materialize(pairs), bulk_baskets, top_n, _BLOCK_FACTOR * retail_size
        )
    else:
        candidates = _symmetrize_pairs(pairs.where(_HAS_MIN_SUPPORT))
    top_pairs = top_n_per_key(candidates, ["product_id"], _RANK_ORDER, top_n)

    support = (
        baskets.selectExpr("explode(products) AS product_id")
        .groupBy("product_id")
        .count()
    )
    top_pairs = top_pairs.join(support.toDF("product_id", "own_baskets"), "product_id")
    top_pairs = join_by_key(
        top_pairs,
        support.toDF("other_product_id", "other_baskets"),
        ["other_product_id"],
    )
    confidence = divide_or_null("together", "own_baskets")
    return top_pairs.select(
        "product_id",
        "position",
        "other_product_id",
        *named(
            orders_together="together",
            confidence=confidence,
            lift=divide_or_null(
                confidence, divide_or_null("other_baskets", f"{basket_count}L")
            ),
        ),
    )


def _count_retail_pairs(baskets: DataFrame) -> DataFrame:
    """Count the baskets that contain each product pair. The lower id comes first in each pair."""
    exploded = baskets.selectExpr(
        "products", "size", "posexplode(products) AS (offset, product_id)"
    )
    pairs = exploded.selectExpr(
        "product_id", "explode(slice(products, offset + 2, size)) AS other_product_id"
    )
    return pairs.groupBy(*_PAIR_KEYS).agg(*named(together="count(*)"))


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    left, right = _PAIR_KEYS
    return pairs.selectExpr(
        f"stack(2, {left}, {right}, {right}, {left}) AS ({left}, {right})", "together"
    )


def _add_bulk_pair_counts(
    retail_pairs: DataFrame, bulk_baskets: DataFrame, top_n: int, block_size: int
) -> DataFrame:
    """Return the candidate pairs for each product's top N, counted over both retail and bulk baskets."""
    lines = bulk_baskets.selectExpr("order_id", "explode(products) AS product_id")
    families = _group_by_basket_fingerprint(lines)
    memberships = join_by_key(lines, families, ["product_id"]).select(
        "order_id", "family"
    )

    retail = join_by_key(
        retail_pairs.withColumnRenamed("together", "in_retail"),
        families,
        ["product_id"],
    )
    retail = join_by_key(
        retail, families.toDF("other_product_id", "other_family"), ["other_product_id"]
    )
    required_pairs = retail.select("family", "other_family").dropna()
    bulk_counts = materialize(
        _count_shared_baskets(memberships, required_pairs, top_n + 1, block_size)
    )
    retail_totals = join_by_key(retail, bulk_counts, ["family", "other_family"]).select(
        *_PAIR_KEYS, *named(together="in_retail + coalesce(together, 0)")
    )

    # Keep one extra candidate, because a product can appear among its own family's top matches.
    lowest_ids = top_n_per_key(
        families, ["family"], "product_id", top_n + 1
    ).selectExpr("family AS other_family", "product_id AS other_product_id")
    family_matches = join_by_key(
        bulk_counts.where(_HAS_MIN_SUPPORT), lowest_ids, ["other_family"], "inner"
    )
    top_matches = top_n_per_key(family_matches, ["family"], _RANK_ORDER, top_n + 1)
    bulk_only = join_by_key(families, top_matches, ["family"], "inner").where(
        "product_id != other_product_id"
    )

    candidates = union_by_name(
        [_symmetrize_pairs(retail_totals.where(_HAS_MIN_SUPPORT)), bulk_only]
    )
    return candidates.groupBy(*_PAIR_KEYS).agg(*named(together="max(together)"))


def _group_by_basket_fingerprint(lines: DataFrame) -> DataFrame:
    """Assign each product a ``family`` by a 128-bit fingerprint of its baskets, numbered in order of lowest product id."""
    fingerprint = "struct(bit_xor(xxhash64(1, order_id)) AS high, bit_xor(xxhash64(2, order_id)) AS low)"
    products = materialize(
        lines.groupBy("product_id").agg(*named(fingerprint=fingerprint))
    )
    representatives = products.groupBy("fingerprint").agg(
        *named(founder="min(product_id)")
    )
    numbered = Timelines.of(representatives, [], ["founder"]).numbered("family").rows
    return materialize(
        join_by_key(products, numbered, ["fingerprint"]).select("product_id", "family")
    )


def _count_shared_baskets(
    memberships: DataFrame, required_pairs: DataFrame, top_n: int, block_size: int
) -> DataFrame:
    """Count shared bulk baskets for each family's ``top_n`` matches in every block, and for all ``required_pairs``."""

    def count_tile(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((block_size, block_size), np.int64)
        output_mask = np.zeros((block_size, block_size), bool)
        for record in (row for batch in batches for row in batch.to_pylist()):
            cells = np.ix_(record["members"], record["others"])
            counts[cells] += record["baskets"]
            if record["is_asked"]:
                output_mask[cells] = True
        rows = np.flatnonzero(counts.max(axis=1) > 1)
        output_mask[
            rows[:, None], np.argsort(-counts[rows], axis=1, kind="stable")[:, :top_n]
        ] = True
        rows, columns = np.nonzero(output_mask)
        yield pa.record_batch(
            {
                "family": key[0].as_py() * block_size + rows,
                "other_family": key[1].as_py() * block_size + columns,
                "together": counts[rows, columns],
            }
        )

    basket_blocks = materialize(
        memberships.groupBy("order_id", *named(block=f"family DIV {block_size}")).agg(
            *named(members=f"sort_array(collect_set(family % {block_size}))")
        )
    )
    block_pairs = basket_blocks.join(
        basket_blocks.toDF("order_id", "other_block", "others"), "order_id"
    )
    required_cells = required_pairs.select(
        *named(
            block=f"family DIV {block_size}",
            members=f"array(family % {block_size})",
            other_block=f"other_family DIV {block_size}",
            others=f"array(other_family % {block_size})",
        )
    )
    tiles = (
        union_by_name([block_pairs, required_cells])
        .groupBy("block", "other_block", "members", "others")
        .agg(*named(baskets="count(order_id)", is_asked="any(order_id IS NULL)"))
    )
    schema = "family bigint, other_family bigint, together bigint"
    return tiles.groupBy("block", "other_block").applyInArrow(count_tile, schema)
