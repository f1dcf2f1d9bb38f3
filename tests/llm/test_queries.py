"""End-to-end query tests: parity with reference SQL where available, plus edge-case and empty inputs."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_rows_equal
from tests.llm.corpora import SAMPLE_DIR, run_duckdb_query, make_edge_case_texts
from tillhouse.llm import queries, queries_sql

QUERY_SQL_PAIRS = [
    (queries.exact_copies, queries_sql.EXACT_DUPLICATES),
    (queries.quality_verdicts, queries_sql.QUALITY_MEASUREMENTS),
    (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
]
# Synthetic URLs used only for testing.
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "HTTP://WWW.Example.NET/en/A?x=/de/#y",
    "http://example.net",
    "http://ÉX.net/É",
    "x?y://org/fr/a://b",
    "http://notexample.net/en/",
    "http://planet/",
    "http://a.net:80/",
    "://",
    "a://b\n.org/fr/\n",
]


def write_corpus(data_dir, **tables):
    for table in ("documents", "pages", "labels"):
        schema = pq.read_schema(f"{SAMPLE_DIR}/{table}.parquet")
        pq.write_table(
            pa.Table.from_pylist(tables.get(table, []), schema),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[
            {"doc_id": i - 3, "text": text, "lang": ["en", None, "fr"][i % 3]}
            for i, text in enumerate(make_edge_case_texts())
        ],
        pages=[
            {"page_id": page_id, "url": url}
            for page_id, url in enumerate(EDGE_CASE_URLS)
        ],
        labels=[
            {"doc_id": doc_id, "toxic": [0, 1, None][doc_id % 3]}
            for doc_id in range(-3, 40)
        ],
    )


@pytest.mark.parametrize(
    "query, sql", QUERY_SQL_PAIRS, ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS]
)
def test_query_matches_reference_sql(spark, odd_corpus, query, sql):
    for data_dir in (SAMPLE_DIR, odd_corpus):
        expected = run_duckdb_query(sql, data_dir)
        assert_rows_equal(
            query(spark, data_dir).select(*expected.schema.names), expected
        )


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.document_languages])
def test_classifier_scores_all_edge_case_documents(spark, odd_corpus, query):
    scores = [row.score for row in query(spark, odd_corpus).collect()]
    assert len(scores) == len(make_edge_case_texts()) and all(
        0 <= score <= 1 for score in scores
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.page_texts,
        queries.source_mix,
        queries.near_copies,
        queries.packed_documents,
        queries.toxicity_scores,
        queries.document_languages,
        *(query for query, _ in QUERY_SQL_PAIRS),
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
