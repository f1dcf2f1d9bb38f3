"""Join helpers that handle skewed keys and avoid shuffling document text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tillhouse.functions.columns import named
from tillhouse.sources.scratch import materialize

BITMAP_FILTER_BITS = 1 << 24


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str = "doc_id",
    having: str = "true",
    **aggregates: str,
) -> DataFrame:
    """Add group aggregates, such as ``lowest="min(doc_id)"``, to each row and keep the groups that satisfy ``having``.

    Aggregates must be ``min``, ``max`` or ``sum`` calls, and keys must be non-null. A plain window function would send
    a whole group to one task, so groups are salted by ``spread_by`` and only the per-salt partial aggregates are merged.
    """
    salt = named(salt=f"pmod(xxhash64({spread_by}), {get_shuffle_partitions(df)})")
    salted = df.select("*", *salt).repartition(*keys, "salt")
    partial_aggs = salted.groupBy(*keys, "salt").agg(*named(**aggregates))
    group_aggs = partial_aggs.select(
        *keys,
        "salt",
        *named(
            **{
                name: f"{expr.partition('(')[0]}({name}) OVER (PARTITION BY {', '.join(keys)})"
                for name, expr in aggregates.items()
            }
        ),
    )
    return salted.join(group_aggs.where(having), [*keys, "salt"]).drop("salt")


class BitmapFilter:
    """A fixed-size, single-hash Bloom filter for pre-filtering rows by key during a scan.

    It has no false negatives, but the false positive rate grows as it fills, so it can only be used to skip work, not
    as an exact membership test. The broadcast table has at most ``num_bits / 64`` rows.
    """

    def __init__(self, keys_df: DataFrame, num_bits: int = BITMAP_FILTER_BITS):
        self._bit = f"pmod(xxhash64({', '.join(keys_df.columns)}), {num_bits})"
        by_word = keys_df.groupBy(*named(sieve_word=f"{self._bit} DIV 64"))
        self._words = materialize(
            by_word.agg(
                *named(sieve_bits=f"bit_or(shiftleft(1L, int({self._bit} % 64)))")
            )
        )

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean ``flag_col`` that is false only when the row's key is definitely not in the set."""
        probed = df.join(
            broadcast(self._words), F.expr(f"sieve_word = {self._bit} DIV 64"), "left"
        )
        is_set = f"coalesce(getbit(sieve_bits, int({self._bit} % 64)) = 1, false)"
        return probed.withColumn(flag_col, F.expr(is_set)).drop(
            "sieve_word", "sieve_bits"
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches."""
        marked = self.mark(df, "sieved")
        return marked.where("sieved").drop("sieved"), marked.where("NOT sieved").drop(
            "sieved"
        )


def left_join_by_doc_id(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join materialized results on ``doc_id``. Documents ruled out by a bitmap filter skip the shuffle."""
    candidates, unmatched = BitmapFilter(results.select("doc_id")).split(docs)
    return candidates.join(results, "doc_id", "left").unionByName(
        unmatched, allowMissingColumns=True
    )
