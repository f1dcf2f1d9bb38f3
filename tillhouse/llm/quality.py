"""Rule-based quality filtering, with each document's failed rules stored as a bitmask.

Text metrics are computed once, and each failed rule sets one bit. Policies are masks over those bits, so applying a
different policy or running a rule ablation reads only the rule results and never rescans the text. All metrics and
rules are row-level SQL expressions, so evaluating them requires no shuffle.

Each row is evaluated independently, regardless of its id. A null or empty text has no words and fails
``too_few_words``. A metric exactly at its threshold passes. Texts are never truncated, other columns are ignored
regardless of their names, and empty input produces empty output.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.functions.columns import named, named_without_pushdown, quoted
from tillhouse.llm.corpus import (
    WORD_PATTERN,
    select_text_columns,
    select_with_original_row,
)


class QualityRule(NamedTuple):
    """A SQL failure condition on the text metrics. Stored results depend on ``bit``, so its meaning must not change."""

    bit: int
    name: str
    fails_if: str


# Most thresholds follow the Gopher (Rae et al., 2021) and FineWeb (Penedo et al., 2024) filters.
RULES = (
    QualityRule(0, "too_few_words", "n_words < 50"),
    QualityRule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    QualityRule(
        2, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"
    ),
    QualityRule(3, "many_symbols", "100 * n_symbols > 10 * n_words"),
    QualityRule(4, "mostly_capitals", "100 * n_capitals > 50 * n_letters"),
    QualityRule(5, "few_letters", "100 * n_letters < 60 * word_chars"),
    QualityRule(6, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    QualityRule(7, "repeated_line_text", "100 * dup_line_chars > 20 * n_chars"),
    QualityRule(8, "bullet_list", "100 * n_bullet_lines > 90 * n_lines"),
    QualityRule(9, "cut_off_lines", "100 * n_ellipsis_lines > 30 * n_lines"),
    QualityRule(10, "unfinished_lines", "100 * n_finished_lines < 12 * n_lines"),
)


class QualityPolicy(NamedTuple):
    """Rejects a document that fails any ``hard`` rule, or more than ``tolerance`` of the ``soft`` ones."""

    version: str
    hard: tuple[str, ...]
    soft: tuple[str, ...] = ()
    tolerance: int = 0


BASE_POLICY = QualityPolicy("base-1", hard=("too_few_words", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    "standard-1",
    hard=(*BASE_POLICY.hard, "many_symbols", "mostly_capitals", "few_letters"),
    soft=(
        "odd_word_length",
        "repeated_lines",
        "repeated_line_text",
        "bullet_list",
        "cut_off_lines",
        "unfinished_lines",
    ),
    tolerance=1,
)
STRICT_POLICY = QualityPolicy(
    "strict-1", hard=(*STANDARD_POLICY.hard, *STANDARD_POLICY.soft)
)


def evaluate_rules(docs: DataFrame, rules: Sequence[QualityRule] = RULES) -> DataFrame:
    """Return ``doc_id``, the text metrics and the ``failed_bits`` bitmask of failed rules for each row."""
    return _add_failed_bits(select_text_columns(docs), rules).drop("text")


def apply_policy(
    rule_results: DataFrame,
    policy: QualityPolicy = STANDARD_POLICY,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Add the ``kept`` flag and ``policy`` version to the rule results, replacing any existing values."""
    return rule_results.drop("kept", "policy").select(
        "*",
        *named(
            kept=build_accept_condition(policy, rules), policy=quoted(policy.version)
        ),
    )


def drop_rejected(
    docs: DataFrame,
    policy: QualityPolicy = STANDARD_POLICY,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return the original rows that pass the policy."""
    return (
        _add_failed_bits(select_with_original_row(docs), rules)
        .where(build_accept_condition(policy, rules))
        .select("original.*")
    )


def build_accept_condition(
    policy: QualityPolicy,
    rules: Sequence[QualityRule] = RULES,
    bits_expr: str = "failed_bits",
) -> str:
    """Build a SQL predicate on the failure bitmask that is true when a document passes the policy."""
    hard_mask = _build_bitmask(policy.hard, rules)
    soft_mask = _build_bitmask(policy.soft, rules)
    return f"(({bits_expr} & {hard_mask}L) = 0 AND bit_count({bits_expr} & {soft_mask}L) <= {policy.tolerance})"


def compute_rule_ablations(
    rule_results: DataFrame,
    policy: QualityPolicy = STANDARD_POLICY,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """For each rule with failures, count the failing documents and the documents and words recovered by removing it.

    ``implied_rules`` lists the other rules that all of those failing documents also fail.
    """
    rules_array = "array({})".format(
        ", ".join(
            f"named_struct('rule', {quoted(rule.name)}, 'mask', {1 << rule.bit}L)"
            for rule in rules
        )
    )
    failures = (
        _count_failure_patterns(rule_results)
        .selectExpr("*", f"inline({rules_array})")
        .where("(failed_bits & mask) != 0")
    )
    is_recovered = f"NOT {build_accept_condition(policy, rules)} AND {build_accept_condition(policy, rules, '(failed_bits & ~mask)')}"
    by_rule = failures.groupBy("rule").agg(
        *named(
            failed_docs="sum(docs)",
            regained_docs=f"sum(if({is_recovered}, docs, 0))",
            regained_words=f"sum(if({is_recovered}, words, 0))",
            implied="bit_and(failed_bits & ~mask)",
        )
    )
    implied_rules = f"filter({rules_array}, other -> (implied & other.mask) != 0).rule"
    return by_rule.select("*", *named(implied_rules=implied_rules)).drop("implied")


def compare_policies(
    rule_results: DataFrame,
    old_policy: QualityPolicy,
    new_policy: QualityPolicy,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Count documents and words by their outcome under the old (``kept_before``) and new (``kept_after``) policy."""
    outcome_cols = named(
        kept_before=build_accept_condition(old_policy, rules),
        kept_after=build_accept_condition(new_policy, rules),
    )
    return (
        _count_failure_patterns(rule_results)
        .groupBy(*outcome_cols)
        .agg(*named(docs="sum(docs)", words="sum(words)"))
    )


def _count_failure_patterns(rule_results: DataFrame) -> DataFrame:
    return rule_results.groupBy("failed_bits").agg(
        *named(docs="count(*)", words="sum(n_words)")
    )


def _build_bitmask(rule_names: Iterable[str], rules: Sequence[QualityRule]) -> int:
    bit_by_name = {rule.name: rule.bit for rule in rules}
    return sum(1 << bit_by_name[name] for name in set(rule_names))


def _add_failed_bits(texts: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    if len({rule.bit for rule in rules} & set(range(63))) != len(rules):
        raise ValueError("each rule needs a bit of its own, from 0 to 62")
    tokenized = texts.select(
        "*",
        *named(
            words=f"regexp_extract_all(text, {WORD_PATTERN}, 0)",
            lines=rf"filter(split(text, '\n'), line -> line RLIKE {WORD_PATTERN})",
        ),
    )
    metrics = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "length(text) - length(regexp_replace(text, r'[#*$%&|<>]+', ''))",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_repeated_trigram_words("words"),
        "n_chars": "length(text)",
        "n_letters": r"length(regexp_replace(concat_ws('', words), r'[^\p{L}\p{M}]+', ''))",
        "n_capitals": r"length(text) - length(regexp_replace(text, r'\p{Lu}+', ''))",
        "n_lines": "size(lines)",
        "dup_line_chars": "length(concat_ws('', lines)) - length(concat_ws('', array_distinct(lines)))",
        "n_bullet_lines": r"size(filter(lines, line -> left(ltrim(line), 1) IN ('-', '*', '•')))",
        "n_ellipsis_lines": _count_lines_ending_in("...", "…"),
        "n_finished_lines": _count_lines_ending_in(".", "!", "?", '"', "”", "»", "。"),
    }
    bigint_metrics = {name: f"CAST({expr} AS bigint)" for name, expr in metrics.items()}
    bits_expr = " | ".join(
        ["0L", *(f"if({rule.fails_if}, {1 << rule.bit}L, 0L)" for rule in rules)]
    )
    return tokenized.select(
        *texts.columns, named_without_pushdown(**bigint_metrics)
    ).select("*", *named(failed_bits=bits_expr))


def _count_lines_ending_in(*suffixes: str) -> str:
    has_suffix = " OR ".join(f"endswith(line, {quoted(suffix)})" for suffix in suffixes)
    return rf"size(filter(transform(lines, line -> rtrim(replace(line, '\r'))), line -> {has_suffix}))"


def _count_repeated_trigram_words(words_col: str) -> str:
    """Build a SQL expression that counts the words covered by any trigram occurring more than once in the text.

    Sorting integers is much cheaper than sorting strings, so each trigram is first packed into a bigint with its hash
    in the high bits and its position in the low bits. Only trigrams with duplicate hashes are sorted and compared as text.
    """

    def trigram_at(index: str) -> str:
        return (
            f"{words_col}[{index}], {words_col}[{index} + 1], {words_col}[{index} + 2]"
        )

    packed_hashes = f"transform(sequence(0, size({words_col}) - 3), at -> shiftleft(xxhash64({trigram_at('at')}), 32) + at)"
    candidate_positions = f"transform({_filter_duplicate_items(packed_hashes, 'shiftright({}, 32)')}, tag -> int(tag & {(1 << 32) - 1}))"
    trigrams = f"transform({candidate_positions}, at -> named_struct('phrase', concat_ws(' ', {trigram_at('at')}), 'at', at))"
    covered_positions = f"flatten(transform({_filter_duplicate_items(trigrams, '{}.phrase')}, found -> sequence(found.at, found.at + 2)))"
    return f"if(size({words_col}) < 4, 0, size(array_distinct({covered_positions})))"


def _filter_duplicate_items(array_expr: str, key_template: str) -> str:
    """Build a SQL expression that keeps the array elements whose key occurs more than once.

    ``key_template`` is a format string for an element's key. The outer lambda ensures the array is sorted only once.
    """
    current_key, prev_key, next_key = map(
        key_template.format,
        ("item", "get(ordered, place - 1)", "get(ordered, place + 1)"),
    )
    duplicates_expr = f"filter(ordered, (item, place) -> {current_key} = {prev_key} OR {current_key} = {next_key})"
    return (
        f"transform(array(sort_array({array_expr})), ordered -> {duplicates_expr})[0]"
    )
