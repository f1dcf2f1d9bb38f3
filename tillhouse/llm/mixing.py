"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents are shuffled, laid end to end once per epoch, and cut into blocks of equally many words. The
sources share a line in proportion to their targets. Slot ``n`` of the mix goes to the source on which the ``n``-th van
der Corput point falls, and a source's ``k``-th slot gets its ``k``-th block. Any stretch of the mix is therefore within
a few blocks of the target proportions, and the whole of it meets every target to the word.

Only SQL runs, on ids and sizes. Results depend on the seed but not on how the input is partitioned. A null source is a
source like any other. A null or empty text has size 0 and is never taken. Every row counts towards its source. Ids may
be null or repeated: only rows with the same id, source and text are copies of each other. Ties in the shuffle go to the
smaller id, and a long text simply spans many blocks. Other columns play no part whatever their names, and an empty
table gives no rows.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.functions.columns import named, quoted
from tillhouse.llm.corpus import (
    WORD_PATTERN,
    select_text_columns,
    select_with_original_row,
)
from tillhouse.sources.scratch import materialize

# A source is shuffled and numbered in this many independent piles, so that no task has to sort all of it.
NUM_BUCKETS = 1024

_IDENTITY_EXPR = "struct(doc_id, origin, text_hash) AS identity"
_ORIGIN_AND_HASH_EXPRS = (
    "struct(CAST(source AS string) AS source) AS origin",
    "xxhash64(CAST(text AS string)) AS text_hash",
)


class MixPlan(NamedTuple):
    """A planned mix. ``origin``, in its tables, is the source inside a struct, so that a null source joins too."""

    sizes: DataFrame
    piles: DataFrame
    draws: DataFrame
    schedule: DataFrame
    block_words: int

    def pieces(self) -> DataFrame:
        """The mix itself: at ``offset`` of ``slot`` lie ``length`` words of a document, from word ``start`` on.

        Slots give the order of the blocks; their numbers have gaps.
        """
        return self._spans().selectExpr(
            "slot",
            f"low % {self.block_words} AS offset",
            "origin.source",
            "doc_id",
            "epoch",
            "low - position AS start",
            "high - low AS length",
        )

    def usage(self) -> DataFrame:
        """For each document: its ``size``, its source's size and ``target``, and the words ``taken``, with repeats.

        Copies of a row are added up.
        """
        offered = self.sizes.join(self.piles, ["origin", "pile"]).selectExpr(
            _IDENTITY_EXPR,
            "size",
            "source_size",
            "target",
            "0L AS length",
        )
        used = self._spans().selectExpr(_IDENTITY_EXPR, "high - low AS length")
        totals = named(
            size="sum(size)",
            source_size="max(source_size)",
            target="max(target)",
            taken="sum(length)",
        )
        by_document = (
            offered.unionByName(used, allowMissingColumns=True)
            .groupBy("identity")
            .agg(*totals)
        )
        return by_document.select(
            "identity.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "identity.origin.source",
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """The unchanged rows of the planned ``docs`` in the order of the mix, once for each epoch that takes them.

        The one document of a source in which its target ends stays whole if at least half of it is taken.
        """
        starts = self.draws.where("2 * taken >= size").selectExpr(
            _IDENTITY_EXPR,
            "origin",
            "position",
            f"position DIV {self.block_words} AS block",
        )
        originals = (
            select_with_original_row(docs, *_ORIGIN_AND_HASH_EXPRS)
            .selectExpr(_IDENTITY_EXPR, "original")
            .dropDuplicates(["identity"])
        )
        placed = starts.join(self.schedule, ["origin", "block"]).join(
            originals, "identity"
        )
        return placed.orderBy("slot", "position").select("original.*")

    def _spans(self) -> DataFrame:
        """The draws cut at the ends of blocks: the source's words from ``low`` to ``high``, and their ``slot``."""
        words = self.block_words
        blocks = f"explode(sequence(position DIV {words}, (position + taken - 1) DIV {words})) AS block"
        spans = self.draws.selectExpr("*", blocks).select(
            "*",
            *named(
                low=f"greatest(position, block * {words})",
                high=f"least(position + taken, (block + 1) * {words})",
            ),
        )
        return spans.join(self.schedule, ["origin", "block"])


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | str,
    *,
    volume: float = 1.0,
    max_epochs: float = 4.0,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Share ``volume`` times the words of the documents among their ``source`` values by weight.

    ``weights`` maps sources to weights, 0 for those it omits, or is an expression of ``source`` and ``source_size``,
    such as ``pow(source_size, 0.3)``. No source gives more than ``max_epochs`` times its size. What it cannot give goes
    to the others by weight, and the mix is smaller only if all are exhausted.
    """
    if volume < 0 or max_epochs < 0 or block_words < 1:
        raise ValueError(
            "volume and max_epochs cannot be negative, and a block needs at least one word"
        )
    sizes = materialize(
        select_text_columns(docs, *_ORIGIN_AND_HASH_EXPRS).select(
            "doc_id",
            "origin",
            "text_hash",
            *named(
                size=f"bigint(regexp_count(text, {WORD_PATTERN}))",
                pile=_hash_bucket_expr(f"{seed}, coalesce(doc_id, text_hash)"),
            ),
        )
    )
    piles = sizes.groupBy("origin", "pile").agg(*named(pile_size="sum(size)"))
    sources = materialize(
        _add_block_quotas(
            _compute_source_targets(sizes, weights, volume, max_epochs), block_words
        )
    )
    piles = materialize(
        piles.join(sources.select("origin", "source_size", "target", "quota"), "origin")
    )
    return MixPlan(
        sizes,
        piles,
        _sample_documents(sizes, piles, seed),
        _schedule_blocks(sources),
        block_words,
    )


def _hash_bucket_expr(values: str) -> str:
    return f"pmod(xxhash64({values}), {NUM_BUCKETS})"


def _exclusive_cumsum_expr(value: str, order: str, partition: str = "") -> str:
    within = f"PARTITION BY {partition}" if partition else ""
    return f"(sum({value}) OVER ({within} ORDER BY {order} ROWS UNBOUNDED PRECEDING) - {value})"


def _weight_expr(weights: Mapping[str | None, float] | str) -> str:
    if isinstance(weights, str):
        return weights
    branches = "".join(
        f"WHEN source <=> {'NULL' if source is None else quoted(source)} THEN {float(weight)}D "
        for source, weight in weights.items()
    )
    return f"CASE {branches}END" if branches else "0"


def _compute_source_targets(
    sizes: DataFrame,
    weights: Mapping[str | None, float] | str,
    volume: float,
    epochs: float,
) -> DataFrame:
    """One row per source. Its target is the lesser of its capacity and its weight times a level common to all.

    Sources run dry in the order of capacity per weight. Supposing that all before a given one are dry gives a level
    that is never too high, and right for the first that is not dry; so the true level is the greatest of them.
    """
    sources = (
        sizes.groupBy("origin")
        .agg(*named(source_size="sum(size)"))
        .select("*", "origin.source")
    )
    sources = sources.select(
        "*",
        *named(
            weight=f"greatest(double({_weight_expr(weights)}), 0D)",
            capacity=f"source_size * {float(epochs)}D",
            budget=f"sum(source_size) OVER () * {float(volume)}D",
        ),
    )
    order = "try_divide(capacity, weight) NULLS LAST, source"
    weight_left = f"sum(weight) OVER () - {_exclusive_cumsum_expr('weight', order)}"
    level = f"if(weight > 0, try_divide(budget - {_exclusive_cumsum_expr('capacity', order)}, {weight_left}), 0D)"
    levels = sources.select("*", *named(level=level))
    return levels.select(
        "*", *named(target="least(capacity, weight * max(level) OVER ())")
    )


def _add_block_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    quotas = targets.select(
        "*", *named(quota="least(bigint(round(target)), floor(capacity))")
    )
    blocks = quotas.select(
        "*", *named(blocks=f"(quota + {block_words - 1}) DIV {block_words}")
    )
    return blocks.select(
        "*", *named(first_point=_exclusive_cumsum_expr("blocks", "source"))
    )


def _sample_documents(sizes: DataFrame, piles: DataFrame, seed: int) -> DataFrame:
    """Each use of a document: its ``position`` among its source's words, and how many of its own are ``taken``."""
    epochs = piles.where("quota > 0").selectExpr(
        "*", "explode(sequence(0, (quota - 1) DIV source_size)) AS epoch"
    )
    earlier_piles = _exclusive_cumsum_expr(
        "pile_size", f"xxhash64({seed}, epoch, pile), pile", "origin, epoch"
    )
    epochs = epochs.select(
        "*", *named(pile_position=f"epoch * source_size + {earlier_piles}")
    )
    uses = sizes.where("size > 0").join(
        epochs.where("pile_position < quota"), ["origin", "pile"]
    )
    earlier_docs = _exclusive_cumsum_expr(
        "size",
        f"xxhash64({seed}, epoch, doc_id), doc_id, text_hash",
        "origin, pile, epoch",
    )
    uses = uses.select("*", *named(position=f"pile_position + {earlier_docs}")).where(
        "position < quota"
    )
    taken = named(taken="least(size, quota - position)")
    return uses.select(
        "doc_id", "origin", "text_hash", "epoch", "size", "position", *taken
    )


def _schedule_blocks(sources: DataFrame) -> DataFrame:
    """The ``slot`` of each ``block`` of each source.

    Scaled by ``2 ** bits``, the first ``2 ** bits`` van der Corput points are the slot numbers with their bits
    reversed, and hit every whole number once. A source that spans as many numbers as it has blocks thus gets exactly
    that many slots. Points beyond the last source are skipped.
    """
    blocks = sources.selectExpr("coalesce(sum(blocks), 0)").first()[0]
    bits = max(blocks - 1, 1).bit_length()
    width = max((1 << bits) // NUM_BUCKETS, 1)
    point = " | ".join(
        f"shiftleft(shiftright(id, {bit}) & 1, {bits - 1 - bit})" for bit in range(bits)
    )
    points = sources.sparkSession.range(1 << bits).selectExpr(
        "id AS slot", f"{point} AS point"
    )
    cells = sources.where("blocks > 0").selectExpr(
        "origin",
        "first_point",
        "blocks",
        f"explode(sequence(first_point DIV {width}, (first_point + blocks - 1) DIV {width})) AS cell",
    )
    hits = points.selectExpr("*", f"point DIV {width} AS cell").join(cells, "cell")
    hits = hits.where("point >= first_point AND point < first_point + blocks")
    slots = hits.selectExpr("origin", "slot", f"slot DIV {width} AS stretch")
    stretches = slots.groupBy("origin", "stretch").agg(*named(slots="count(*)"))
    stretches = stretches.select(
        "origin",
        "stretch",
        *named(earlier=_exclusive_cumsum_expr("slots", "stretch", "origin")),
    )
    block = f"earlier + {_exclusive_cumsum_expr('1', 'slot', 'origin, stretch')}"
    return slots.join(stretches, ["origin", "stretch"]).select(
        "origin", "slot", *named(block=block)
    )
