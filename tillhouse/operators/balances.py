"""Running stock balances from which a removal is refused if it would overdraw them.

A refusal changes the balance that every later entry sees, so no window function can decide them. Each product's sorted
entries are folded by SQL's ``aggregate`` instead, all products side by side. A hot product is cut into slices first,
which bounds every list, and the balance with which each slice opens is found by folding the slices in parallel from
guesses.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, expr

from tillhouse.functions.columns import named, named_without_pushdown
from tillhouse.operators.timelines import SLICE_COLUMN, Timelines, get_slice_rows
from tillhouse.sources.readers import create_local_dataframe
from tillhouse.sources.scratch import materialize

IS_REJECTED = "(change < 0 AND available + change < 0)"
BALANCE_AFTER = f"available + if({IS_REJECTED}, 0, change)"

# A wrong guess costs a further job, so slices here are this many times larger than those of a window.
_SLICE_FACTOR = 5
_CHUNK_ROWS = 64


def with_balances(entries: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add the balance ``available`` before each entry's ``change``. Each ``product_id`` starts from its ``opening``."""
    entries = materialize(entries)
    size = _SLICE_FACTOR * get_slice_rows(entries.sparkSession)
    timelines = Timelines.of(entries, ["product_id"], order, rows_per_slice=size)
    if not timelines.has_hot_keys:
        return _compute_running_balances(entries, ["product_id"], order)
    hot = materialize(
        timelines.sliced.where(f"{SLICE_COLUMN} IS NOT NULL").sortWithinPartitions(
            SLICE_COLUMN
        )
    )
    opened = _with_opening_balances(
        timelines.sliced, _resolve_opening_balances(hot, order), "left"
    )
    return _compute_running_balances(opened, ["product_id", SLICE_COLUMN], order).drop(
        SLICE_COLUMN
    )


def _compute_running_balances(
    entries: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``available``. Appending to a list copies it, so balances are listed per chunk and then within each chunk."""

    def after(balance: str) -> str:
        return f"if(entry.change < 0 AND {balance} + entry.change < 0, {balance}, {balance} + entry.change)"

    def listed(items: str, item: str, first: str, following: str) -> str:
        balances = f"aggregate({items}, array({first}), (seen, {item}) -> array_append(seen, {following}))"
        return f"inline(arrays_zip({items}, slice({balances}, 1, size({items}))))"

    fields = ", ".join(dict.fromkeys([*order, *entries.columns]))
    lists = entries.groupBy(*group, "opening").agg(
        *named(in_turn=f"sort_array(collect_list(struct({fields})))")
    )
    chunked = lists.select(
        "opening",
        named_without_pushdown(
            chunks=f"transform(sequence(1, size(in_turn), {_CHUNK_ROWS}), start -> slice(in_turn, start, {_CHUNK_ROWS}))"
        ),
    )
    latest = "element_at(seen, -1)"
    chunk_end = f"aggregate(chunk, {latest}, (balance, entry) -> {after('balance')})"
    opened = chunked.selectExpr(
        f"{listed('chunks', 'chunk', 'opening', chunk_end)} AS (chunk, chunk_opening)"
    )
    steps = opened.selectExpr(
        f"{listed('chunk', 'entry', 'chunk_opening', after(latest))} AS (entry, available)"
    )
    return steps.select("entry.*", "available")


def _with_opening_balances(
    sliced: DataFrame, openings: list[tuple[str, int, int]], how: str
) -> DataFrame:
    """Give slices their own opening stock. The list has one entry per slice, and ``Timelines`` bounds those."""
    table = create_local_dataframe(
        sliced.sparkSession,
        openings,
        f"product_id string, {SLICE_COLUMN} int, slice_opening bigint",
    )
    opened = sliced.join(broadcast(table), ["product_id", SLICE_COLUMN], how)
    return opened.withColumn("opening", expr("coalesce(slice_opening, opening)")).drop(
        "slice_opening"
    )


@dataclass
class _HotProductState:
    """A product's slices in order: the opening stock of ``settled`` ones, and ``guesses`` for the rest."""

    guesses: dict[int, int]
    lookahead: int
    settled: dict[int, int] = field(default_factory=dict)

    def next_trial(self) -> list[tuple[int, int]]:
        return list(self.guesses.items())[: self.lookahead]

    def learn(self, outcomes: dict[int, Row]) -> None:
        """Settle slices for as long as their trial decided as their true opening would, and guess anew."""
        trial = self.next_trial()
        stock, is_exact, progress = trial[0][1], True, 0
        for number, guess in trial:
            outcome, error = outcomes[number], stock - guess
            holds = (outcome.spare is None or -error <= outcome.spare) and (
                outcome.shortfall is None or error < outcome.shortfall
            )
            is_exact = is_exact and holds
            if is_exact:
                self.settled[number] = stock
                del self.guesses[number]
                progress += 1
            else:
                self.guesses[number] = stock
            # Where decisions would differ, refusals tend to absorb the error, so the trial's end is the best guess.
            stock = (stock if holds else guess) + outcome.net
        for number in list(self.guesses)[len(trial) - progress :]:
            self.guesses[number] = stock
        self.lookahead = max(2 * progress, self.lookahead // 2, 8)


def _resolve_opening_balances(
    hot: DataFrame, order: Sequence[str]
) -> list[tuple[str, int, int]]:
    """The exact opening stock of every slice of the hot products.

    A trial reports how far its guess may be off without changing any decision. The first unsettled slice always
    starts from the truth, so each job settles at least one. The look-ahead shrinks while guesses keep failing,
    which keeps the total work linear.
    """
    layout = hot.groupBy("product_id", "opening").agg(
        *named(slices=f"sort_array(collect_set({SLICE_COLUMN}))")
    )
    products = {
        row.product_id: _HotProductState(
            dict.fromkeys(row.slices, row.opening), lookahead=4 * len(row.slices)
        )
        for row in layout.collect()
    }
    while trials := [
        (key, *trial)
        for key, product in products.items()
        for trial in product.next_trial()
    ]:
        numbers = [number for _, number, _ in trials]
        tried = _with_opening_balances(
            hot.where(f"{SLICE_COLUMN} BETWEEN {min(numbers)} AND {max(numbers)}"),
            trials,
            "inner",
        )
        summaries = (
            _compute_running_balances(tried, ["product_id", SLICE_COLUMN], order)
            .groupBy("product_id", SLICE_COLUMN)
            .agg(
                *named(
                    net=f"sum(if({IS_REJECTED}, 0, change))",
                    spare=f"min(available + change) FILTER (WHERE change < 0 AND NOT {IS_REJECTED})",
                    shortfall=f"min(-(available + change)) FILTER (WHERE {IS_REJECTED})",
                )
            )
        )
        outcomes: dict[str, dict[int, Row]] = {}
        for row in summaries.collect():
            outcomes.setdefault(row.product_id, {})[row[SLICE_COLUMN]] = row
        for key, outcome in outcomes.items():
            products[key].learn(outcome)
    return [
        (key, *entry)
        for key, product in products.items()
        for entry in product.settled.items()
    ]
