"""Check corpus queries against their reference SQL on sample and edge-case data."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from routeloom.llm import queries, queries_sql
from tests.comparing import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, EDGE_CASE_VECTORS, generate_words

SQL_BY_QUERY = {
    queries.importance_sample: queries_sql.IMPORTANCE_SAMPLE,
    queries.fill_in_middle_round_trip: queries_sql.FILL_IN_MIDDLE_DIGESTS,
    queries.highest_inner_products: queries_sql.HIGHEST_INNER_PRODUCTS,
}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    texts = [
        *EDGE_CASE_TEXTS,
        "a <M>\nb",
        *[generate_words(n % 30, 10 + n, "abC\né") for n in range(60)],
    ]
    vectors = [
        *EDGE_CASE_VECTORS,
        [1.0] * 3,
        *np.random.default_rng(0).integers(-2, 3, (60, 8)).tolist(),
    ]
    tables = {
        "documents": {"doc_id": range(-5, len(texts) - 5), "text": texts},
        "benchmark": {"text": texts[:20]},
        "embeddings": {
            "vec_id": range(-100, 25 * len(vectors) - 100, 25),
            "embedding": vectors,
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "embeddings"):
        connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
    result = query(spark, data_dir).toArrow()
    expected = connection.sql(SQL_BY_QUERY[query])
    actual = connection.from_arrow(result)
    assert (actual.columns, actual.types) == (expected.columns, expected.types)
    assert_same_rows(actual.fetchall(), expected.fetchall())
