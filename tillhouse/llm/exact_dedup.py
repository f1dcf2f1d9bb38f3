"""Exact deduplication by progressive refinement.

Documents are grouped by length, then by prefix hash if their length is not unique, and finally by the SHA-256 of the
full text if both match. Each stage passes its duplicate keys to the next as a bitmap filter, so the other documents are
neither fully hashed nor shuffled. All counts are partially aggregated before the shuffle.

Null text is treated as empty, and empty texts are duplicates of each other. Repeated rows count as duplicates. Null ids
sort first. Texts are compared in full regardless of length, other columns are ignored regardless of their names, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame

from tillhouse.functions.columns import first_matching_label, named
from tillhouse.llm.corpus import select_text_columns, select_with_original_row
from tillhouse.llm.skew import BITMAP_FILTER_BITS, BitmapFilter, with_group_totals
from tillhouse.sources.scratch import materialize

PREFIX_CHARS = 128

_DIGEST_EXPR = "unhex(sha2(content, 256))"


def find_exact_duplicates(
    docs: DataFrame,
    *,
    normalised: str = "text",
    with_sha256: bool = False,
    prefix_chars: int = PREFIX_CHARS,
    sieve_bits: int = BITMAP_FILTER_BITS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id`` (the largest id with the same text), ``group_size`` and ``kept``.

    Texts are compared by the SQL expression ``normalised``, such as ``lower(text)``. ``settled_by`` is the stage that
    resolved the row: ``length``, ``prefix`` or ``content``. Every row whose id equals ``keep_id`` is marked as kept.
    ``with_sha256`` adds a ``text_sha256`` column; rows resolved early are then hashed too, but still not shuffled.
    """
    flagged = _flag_duplicate_candidates(
        select_text_columns(docs), normalised, prefix_chars, sieve_bits
    )
    hashed = materialize(
        flagged.select(
            "doc_id",
            *named(
                digest=(
                    _DIGEST_EXPR
                    if with_sha256
                    else f"if(shares_prefix, {_DIGEST_EXPR}, NULL)"
                ),
                settled_by=first_matching_label(
                    {"content": "shares_prefix", "prefix": "shares_length"}, "length"
                ),
            ),
        )
    )
    candidates = hashed.where("settled_by = 'content'")
    unique = hashed.where("settled_by != 'content'")
    resolved = with_group_totals(
        candidates, ["digest"], keep_id="max(doc_id)", group_size="sum(1L)"
    ).unionByName(unique.select("*", *named(keep_id="doc_id", group_size="1L")))
    digest_exprs = ["lower(hex(digest)) AS text_sha256"] if with_sha256 else []
    return resolved.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        *digest_exprs,
        "settled_by",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    normalised: str = "text",
    prefix_chars: int = PREFIX_CHARS,
    sieve_bits: int = BITMAP_FILTER_BITS,
) -> DataFrame:
    """Return the original row with the largest id for each distinct text, breaking ties arbitrarily."""
    flagged = _flag_duplicate_candidates(
        select_with_original_row(docs), normalised, prefix_chars, sieve_bits
    )
    by_digest = flagged.where("shares_prefix").groupBy(*named(digest=_DIGEST_EXPR))
    deduplicated = by_digest.agg(*named(original="max_by(original, struct(doc_id))"))
    return (
        flagged.where("NOT shares_prefix")
        .select("original.*")
        .union(deduplicated.select("original.*"))
    )


def _flag_duplicate_candidates(
    texts: DataFrame, normalised: str, prefix_chars: int, sieve_bits: int
) -> DataFrame:
    """Add the normalised ``content`` and the flags of the first two stages, ``shares_length`` and ``shares_prefix``."""
    with_content = texts.select("*", *named(content=f"coalesce({normalised}, '')"))
    with_keys = with_content.select(
        "*",
        *named(
            length="octet_length(content)",
            prefix_hash=f"xxhash64(left(content, {prefix_chars}))",
        ),
    )
    blocking_keys = materialize(with_keys.select("length", "prefix_hash"))
    length_filter = BitmapFilter(
        _find_duplicate_keys(blocking_keys, "length"), sieve_bits
    )
    length_matches, _ = length_filter.split(blocking_keys)
    prefix_filter = BitmapFilter(
        _find_duplicate_keys(length_matches, "length", "prefix_hash"), sieve_bits
    )
    return prefix_filter.mark(
        length_filter.mark(with_keys, "shares_length"), "shares_prefix"
    )


def _find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).count().where("count > 1").select(*keys)
