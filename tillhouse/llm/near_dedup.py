"""Near-duplicate detection with MinHash LSH: banding, signature and exact verification, and connected components.

Candidate pairs are never materialized as rows. LSH buckets with the same minimum document id are merged into a *bucket
group* (the ``crowd`` column), and each group is split into *blocks* of bounded size. A task compares one or two blocks
at a time, called a *tile*. It skips pairs that are already connected and emits fewer edges than it has input documents.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each block is processed as a tile, which resolves every single-block group. In larger groups, a sample of documents
   is also replicated to a parent block, which connects large clusters of near-duplicates in linear time.
3. In larger groups that still have multiple components, documents that provably match no other are pruned. Tiles then
   cover all remaining pairs except those within the group's largest component, so bucket sizes are never capped.

Texts that are null or have no words match nothing. Rows with a null id also match nothing; they are kept and have a
null component. Rows that share an id are treated as duplicates: each is reported, and they are kept or dropped
together. The similarity threshold is inclusive. Texts are never truncated, other columns are ignored regardless of
their names, and empty input produces empty output.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.functions.columns import named
from tillhouse.llm.batches import find_run_starts, slices
from tillhouse.llm.corpus import select_text_columns, select_with_original_row
from tillhouse.llm.minhash import MinHash, compute_set_fingerprints
from tillhouse.llm.skew import BitmapFilter, left_join_by_doc_id, with_group_totals
from tillhouse.llm.stars import find_connected_components
from tillhouse.sources.scratch import materialize

BLOCK_DOCS = 128

# Long documents count as several documents when sizing blocks.
_DOC_WEIGHT_EXPR = "(1 + n_shingles DIV 8192)"
_BLOCK_ID_EXPR = "pmod(xxhash64(crowd, doc_id), blocks)"
# Number of child blocks per parent. Each child replicates 1 / _FAN_IN of its documents to the parent.
_FAN_IN = 8
# A bucket group's shingles are counted in hash ranges of about _RANGE_SHINGLES * block_docs shingles each.
_RANGE_SHINGLES = 1024


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), *, block_docs: int = BLOCK_DOCS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the minimum id in the document's connected component. ``block_docs`` is the mean number of
    documents in a full block.
    """
    if (
        not 0 < minhash.percent <= 100
        or min(minhash.shingle_words, minhash.bands, minhash.band_rows, block_docs) < 1
    ):
        raise ValueError("percent must be from 1 to 100, and all sizes positive")
    texts = select_text_columns(docs)
    signatures = materialize(_compute_signatures(texts, minhash))
    bucket_groups = materialize(_build_lsh_buckets(signatures, minhash, block_docs))
    candidates, _ = BitmapFilter(bucket_groups.select("doc_id")).split(texts)
    components = find_connected_components(
        _find_verified_edges(_build_block_tiles(bucket_groups), candidates, minhash)
    )
    unresolved = materialize(_find_unresolved_members(bucket_groups, components))
    if not unresolved.isEmpty():
        tiles = _build_cross_component_tiles(
            materialize(
                _prune_dissimilar_members(unresolved, candidates, minhash, block_docs)
            ),
            block_docs,
        )
        components = find_connected_components(
            components.toDF("a", "b").union(
                _find_verified_edges(tiles, candidates, minhash)
            )
        )
    labelled = _add_component(signatures.drop("signature"), components)
    grouped = with_group_totals(
        labelled, ["fingerprint"], lowest="min(component)"
    ).select(
        "doc_id",
        "n_shingles",
        *named(component_id="if(n_shingles = 0 OR doc_id IS NULL, doc_id, lowest)"),
    )
    return grouped.selectExpr("*", "doc_id <=> component_id AS kept")


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), *, block_docs: int = BLOCK_DOCS
) -> DataFrame:
    """Remove near-duplicates, returning the original rows with the minimum id in each component."""
    duplicates = materialize(
        find_near_duplicates(docs, minhash, block_docs=block_docs).where("NOT kept")
    )
    return (
        left_join_by_doc_id(
            select_with_original_row(docs), duplicates.select("doc_id", "kept")
        )
        .where("kept IS NULL")
        .select("original.*")
    )


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def hash_batches(batches):
        for batch in slices(batches):
            shingles, offsets = minhash.shingle_sets(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "fingerprint": [
                        row.tobytes()
                        for row in compute_set_fingerprints(shingles, offsets)
                    ],
                    "signature": [
                        row.tobytes() for row in minhash.signatures(shingles, offsets)
                    ],
                }
            )

    return texts.mapInArrow(
        hash_batches,
        "doc_id bigint, n_shingles bigint, fingerprint binary, signature binary",
    )


def _build_lsh_buckets(
    signatures: DataFrame, minhash: MinHash, block_docs: int
) -> DataFrame:
    """Return documents that share an LSH bucket, once per bucket group (``crowd``), with its number of ``blocks``."""
    by_shingle_set = signatures.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(
        "fingerprint", "n_shingles", "signature"
    )
    representatives = materialize(
        by_shingle_set.agg(*named(doc_id="min(doc_id)")).drop("fingerprint")
    )
    bands = representatives.selectExpr(
        "*", f"explode(sequence(0, {minhash.bands - 1})) AS band"
    )
    bucket_expr = f"xxhash64(band, substring(signature, band * {minhash.band_rows} + 1, {minhash.band_rows}))"
    buckets = bands.select("doc_id", *named(bucket=bucket_expr))
    collisions = with_group_totals(
        buckets,
        ["bucket"],
        having="crowd < last",
        crowd="min(doc_id)",
        last="max(doc_id)",
    )
    members = materialize(
        collisions.select("crowd", "doc_id").distinct().join(representatives, "doc_id")
    )
    with_sizes = with_group_totals(members, ["crowd"], room=f"sum({_DOC_WEIGHT_EXPR})")
    return with_sizes.select(
        *members.columns, *named(blocks=f"ceil(room / {block_docs})")
    )


def _build_block_tiles(bucket_groups: DataFrame) -> DataFrame:
    with_blocks = bucket_groups.select("*", *named(block=_BLOCK_ID_EXPR))
    replicate_to_parent = f"block > 0 AND pmod(xxhash64(doc_id, block), {_FAN_IN}) = 0"
    target_blocks_expr = f"explode(if({replicate_to_parent}, array(block, block DIV {_FAN_IN}), array(block))) AS visited"
    return with_blocks.selectExpr("*", target_blocks_expr).selectExpr(
        "*", "xxhash64(crowd, visited) AS tile", "doc_id AS component"
    )


def _add_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF("doc_id", "centre"), "doc_id", "left")
    return joined.select(*df.columns, *named(component="coalesce(centre, doc_id)"))


def _find_unresolved_members(
    bucket_groups: DataFrame, components: DataFrame
) -> DataFrame:
    """Return members of bucket groups with multiple blocks and components, adding the group's total ``shingles``."""
    return with_group_totals(
        _add_component(bucket_groups.where("blocks > 1"), components),
        ["crowd"],
        having="low < high",
        low="min(component)",
        high="max(component)",
        shingles="sum(n_shingles)",
    ).drop("low", "high")


def _prune_dissimilar_members(
    members: DataFrame, texts: DataFrame, minhash: MinHash, block_docs: int
) -> DataFrame:
    """Drop members with too many unique shingles to match any other document in their bucket group.

    This avoids pairwise comparison of the many documents that only share a passage. Each block emits its distinct
    shingles, with the document id for those found in only one document, and the lists are grouped by hash range.
    """

    def list_block_shingles(batches):
        for block in _iter_tiles(batches):
            shingles, offsets = _compute_shingle_sets(block, minhash)
            distinct_shingles, first_indices, doc_counts = np.unique(
                shingles, return_index=True, return_counts=True
            )
            owner_ids = np.repeat(
                [member["doc_id"] for member in block], np.diff(offsets)
            )[first_indices]
            range_ids = ((distinct_shingles >> 32) * block[0]["parts"] >> 32).astype(
                np.int64
            )
            range_offsets = np.append(
                find_run_starts(range_ids), len(range_ids)
            ).astype(np.int32)
            yield pa.record_batch(
                {
                    "crowd": pa.repeat(block[0]["crowd"], len(range_offsets) - 1),
                    "part": range_ids[range_offsets[:-1]],
                    "shingles": pa.ListArray.from_arrays(
                        range_offsets, distinct_shingles.view(np.int64)
                    ),
                    "owners": pa.ListArray.from_arrays(
                        range_offsets, pa.array(owner_ids, mask=doc_counts > 1)
                    ),
                }
            )

    def count_unique_shingles(table: pa.Table) -> pa.Table:
        _, first_indices, block_counts = np.unique(
            pc.list_flatten(table["shingles"]), return_index=True, return_counts=True
        )
        doc_ids, counts = (
            pc.list_flatten(table["owners"])
            .take(first_indices[block_counts == 1])
            .drop_null()
            .value_counts()
            .flatten()
        )
        return pa.table(
            {
                "crowd": pa.repeat(table["crowd"][0], len(counts)),
                "doc_id": doc_ids,
                "own": counts,
            }
        )

    with_tiles = members.select(
        "crowd",
        "doc_id",
        *named(
            tile=f"xxhash64(crowd, {_BLOCK_ID_EXPR})",
            parts=f"ceil(shingles / {_RANGE_SHINGLES * block_docs})",
        ),
    )
    schema = "crowd bigint, part bigint, shingles array<bigint>, owners array<bigint>"
    shingle_lists = _partition_by_tile(_join_text(with_tiles, texts)).mapInArrow(
        list_block_shingles, schema
    )
    partial_counts = shingle_lists.groupBy("crowd", "part").applyInArrow(
        count_unique_shingles, "crowd bigint, doc_id bigint, own bigint"
    )
    unique_counts = partial_counts.groupBy("crowd", "doc_id").agg(
        *named(own="sum(own)")
    )
    can_match = (
        f"100 * (n_shingles - coalesce(own, 0)) >= {minhash.percent} * n_shingles"
    )
    return (
        members.join(unique_counts, ["crowd", "doc_id"], "left")
        .where(can_match)
        .drop("own", "blocks", "shingles")
    )


def _build_cross_component_tiles(members: DataFrame, block_docs: int) -> DataFrame:
    """Build tiles that pair each member outside its group's largest component (``core``) with every other member."""
    with_sizes = materialize(
        with_group_totals(
            members, ["crowd", "component"], part=f"sum({_DOC_WEIGHT_EXPR})"
        )
    )
    with_sizes = with_group_totals(
        with_sizes,
        ["crowd"],
        having="room > core.part",
        room=f"sum({_DOC_WEIGHT_EXPR})",
        core="max(struct(part, component))",
    )
    with_block_counts = with_sizes.select(
        "*",
        *named(
            in_core="component = core.component",
            outer_blocks=f"ceil((room - core.part) / {block_docs})",
            core_blocks=f"ceil(core.part / {block_docs})",
        ),
    )
    with_block_pairs = with_block_counts.selectExpr(
        "*",
        "if(in_core, outer_blocks + pmod(xxhash64(doc_id), core_blocks), pmod(xxhash64(doc_id), outer_blocks)) AS own",
        "explode(sequence(0, outer_blocks + if(in_core, 0, core_blocks) - 1)) AS other",
    )
    return with_block_pairs.selectExpr(
        "*", "xxhash64(crowd, least(own, other), greatest(own, other)) AS tile"
    )


def _find_verified_edges(
    tiles: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return verified edges between components. Text is joined only for documents that pass the signature check."""
    min_matches = minhash.least_agreement()

    def verify_signatures(batches):
        passed = (
            tile[i]
            for tile in _iter_tiles(batches)
            for i in np.flatnonzero(
                _count_signature_matches(tile).max(1) >= min_matches
            )
        )
        return map(pa.RecordBatch.from_pylist, map(list, batched(passed, 10_000)))

    def verify_shingle_sets(batches):
        edges = (
            edge
            for tile in _iter_tiles(batches)
            for edge in _find_spanning_edges(tile, minhash, min_matches)
        )
        return map(pa.RecordBatch.from_pylist, map(list, batched(edges, 10_000)))

    members = tiles.select("tile", "doc_id", "component", "signature")
    schema = "tile bigint, doc_id bigint, component bigint, signature binary"
    candidates = _partition_by_tile(members).mapInArrow(verify_signatures, schema)
    return _partition_by_tile(_join_text(candidates, texts)).mapInArrow(
        verify_shingle_sets, "a bigint, b bigint"
    )


def _join_text(members: DataFrame, texts: DataFrame) -> DataFrame:
    return members.join(
        texts.selectExpr("doc_id", "CAST(text AS binary) AS text"), "doc_id"
    )


def _compute_shingle_sets(
    tile: list[dict], minhash: MinHash
) -> tuple[np.ndarray, np.ndarray]:
    return minhash.shingle_sets(
        pa.array([member["text"] for member in tile]).view(pa.string())
    )


def _partition_by_tile(members: DataFrame) -> DataFrame:
    return members.repartition("tile").sortWithinPartitions("tile", "doc_id")


def _iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[list[dict]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    return (list(members) for _, members in groupby(rows, itemgetter("tile")))


def _count_signature_matches(tile: list[dict]) -> np.ndarray:
    """Return the number of matching signature positions for each pair of members, or -1 if already connected."""
    signatures = np.frombuffer(
        b"".join(member["signature"] for member in tile), np.uint8
    ).reshape(len(tile), -1)
    components = np.array([member["component"] for member in tile])
    match_counts = np.array(
        [(signatures == signature).sum(1, dtype=np.int32) for signature in signatures]
    )
    return np.where(components[:, None] == components, -1, match_counts)


def _find_spanning_edges(
    tile: list[dict], minhash: MinHash, min_matches: int
) -> list[dict]:
    """Return an edge from each component in the tile to the lowest component id reachable through similar members."""
    shingles, offsets = _compute_shingle_sets(tile, minhash)
    shingle_sets = np.split(shingles, offsets[1:-1])
    has_shingles = np.diff(offsets) > 0
    initial_labels = np.array([member["component"] for member in tile])
    labels = initial_labels.copy()
    for i, match_counts in enumerate(
        np.where(
            has_shingles[:, None] & has_shingles, _count_signature_matches(tile), -1
        )
    ):
        candidates = np.flatnonzero(match_counts[:i] >= min_matches)
        for j in candidates[
            np.argsort(-match_counts[candidates], kind="stable")
        ].tolist():
            if labels[i] != labels[j] and minhash.are_similar(
                shingle_sets[i], shingle_sets[j]
            ):
                low, high = sorted((labels[i], labels[j]))
                labels[labels == high] = low
    return [
        {"a": a, "b": b}
        for a, b in sorted(set(zip(initial_labels.tolist(), labels.tolist())))
        if a != b
    ]
