"""Tests that queries with reference SQL match a brute-force pairwise comparison in DuckDB."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import get_sample_data_dir
from tillhouse.catalogue import get_reference_sql
from tillhouse.llm import queries


def assert_matches_reference_sql(spark, query, data_dir, table_name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        expected = connection.sql(get_reference_sql(query))
        result_df = query(spark, data_dir)
        rows = sorted(result_df.collect())
        assert (result_df.columns, rows) == (
            expected.columns,
            sorted(expected.fetchall()),
        )
    assert not all(row.kept for row in rows)


def test_near_duplicate_documents(spark):
    assert_matches_reference_sql(
        spark,
        queries.near_duplicate_documents,
        get_sample_data_dir("sf0.01"),
        "documents",
    )


def test_near_duplicate_embeddings(spark, tmp_path):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(200, 64))[rng.integers(200, size=600)] + rng.normal(
        scale=0.1, size=(600, 64)
    )
    columns = {
        "vec_id": range(600),
        "embedding": list(vectors.astype(np.float32)),
        "label": rng.integers(2, size=600),
    }
    pq.write_table(pa.table(columns), tmp_path / "embeddings.parquet")
    assert_matches_reference_sql(
        spark, queries.near_duplicate_embeddings, str(tmp_path), "embeddings"
    )
