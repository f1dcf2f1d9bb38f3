"""Integration tests for the corpus pipeline stages."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpora import (
    add_conflicting_columns,
    documents,
    replace_random_words,
    make_edge_case_texts,
    generate_text,
)
from tillhouse.sources.scratch import materialize


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [
        (doc_id, generate_text(doc_id, 100), ["a", "b", None][doc_id % 3])
        for doc_id in range(60)
    ]
    low_quality_rows = [
        (100 + i, text, "a") for i, text in enumerate(make_edge_case_texts()[:10])
    ]
    exact_duplicate = (200, clean_rows[0][1], "a")
    near_duplicate = (201, replace_random_words(clean_rows[1][1], 1, 1), "b")
    docs, id_counts = (
        add_conflicting_columns(
            documents(
                spark,
                [
                    *clean_rows,
                    *low_quality_rows,
                    exact_duplicate,
                    near_duplicate,
                    clean_rows[2],
                ],
            )
        ),
        {},
    )
    input_columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
        id_counts[name] = Counter(row.doc_id for row in docs.collect())
        assert docs.columns == input_columns
    assert id_counts["quality_rules"] == Counter([*range(60), 200, 201, 2])
    assert id_counts["exact_dedup"] == Counter([*range(1, 60), 200, 201])
    assert id_counts["near_dedup"] == Counter([*range(1, 60), 200])
    assert (
        set(id_counts["source_mixing"]) < set(id_counts["near_dedup"])
        and max(id_counts["source_mixing"].values()) == 2
    )
    assert Counter(row.source for row in docs.collect()) == {"a": 40, "b": 17, None: 33}
    pieces = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert (
        Counter(piece.doc_id for piece in pieces if piece.start == 0)
        == id_counts["source_mixing"]
    )


def test_output_is_empty_when_all_documents_are_rejected(spark, tmp_path):
    documents(spark, [(1, None), (None, "short")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
