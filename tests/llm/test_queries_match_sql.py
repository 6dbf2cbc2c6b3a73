import math

import duckdb
import pytest

from ebbwatch.llm import queries, queries_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, SCHEMAS, write_tables

SQL_BY_QUERY = {
    queries.embedding_near_duplicates: queries_sql.EMBEDDING_COMPONENTS,
    queries.warc_round_trip: queries_sql.ARCHIVE_RECORDS,
}


@pytest.fixture
def odd_corpus_dir(tmp_path):
    chain = [
        [math.cos(0.4 * step), math.sin(0.4 * step)] for step in (3, 0, 2, 1, 1, 9)
    ]
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, 0.0, 0.0],
        *chain,
    ]
    pages = [(page_id, None, html) for page_id, html in enumerate(EDGE_CASE_TEXTS * 2)]
    return write_tables(tmp_path, embeddings=list(enumerate(vectors)), pages=pages)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_corpus_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(SQL_BY_QUERY[query])
        result_df = query(spark, data_dir)
        assert result_df.columns == expected.columns
        assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())
