"""Check corpus queries that have a SQL equivalent against DuckDB. The edge-case rows are synthetic."""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clerkwork.llm import queries, queries_sql
from tests.support.compare import assert_matches_sql, run_sql

SQL_BY_QUERY = {
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
    queries.near_duplicate_classes: queries_sql.NEAR_DUPLICATE_CLASSES,
    queries.embedding_components: queries_sql.EMBEDDING_COMPONENTS,
}

# Only adjacent texts or vectors in each chain meet the similarity threshold.
TEXT_CHAIN = [
    " ".join(f"w{number}" for number in range(start, start + 100))
    for start in range(0, 50, 10)
]
VECTOR_CHAIN = [[math.cos(step / 3), math.sin(step / 3)] for step in range(5)]
INVALID_VECTORS = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 0.0]]
EDGE_CASE_COLUMNS = {
    "pages": {
        "page_id": [1, 2, None, 3, 4, 5, 6, 7, 7],
        "url": [None, "", *["https://a.test/"] * 7],
        "html": [*["é" * 500] * 3, *["e" * 999] * 2, None, "", *["e" * 1000] * 2],
    },
    "documents": {
        "doc_id": [5, 4, 3, 2, 1, None, 6, 6, 7, 8, 9, 10],
        "text": [
            *TEXT_CHAIN,
            "Two\u00a0WORDS",
            "two words",
            "two words",
            None,
            None,
            "",
            " ",
        ],
    },
    "embeddings": {
        "vec_id": [5, 4, 3, 2, 1, None, *range(6, 20)],
        "embedding": [*VECTOR_CHAIN, *[[1.0, 0.0]] * 3, *INVALID_VECTORS * 2],
        "label": [*[1] * 6, 2, None, *[1] * 12],
    },
}


@pytest.fixture(scope="module")
def odd_dir(sample_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    for name, columns in EDGE_CASE_COLUMNS.items():
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(
            pa.table(columns, pa.schema(map(schema.field, columns))),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        query(spark, data_dir), data_dir, SQL_BY_QUERY[query], EDGE_CASE_COLUMNS
    )


def test_edge_case_data_covers_revisits_and_transitive_matches(odd_dir):
    pages, texts, vectors = (
        run_sql(odd_dir, statement, EDGE_CASE_COLUMNS)[1]
        for statement in SQL_BY_QUERY.values()
    )
    assert {(page[0], page[4]) for page in pages if page[3] == "revisit"} == {
        (1, 2),
        (None, 2),
    }
    assert (5, 1, 1) in texts and (4, 3, 1, False) in vectors
