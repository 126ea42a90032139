"""Tests for the built-in corpus queries on the sample tables."""

import duckdb
import pytest

from fleetjolt.llm import queries
from tests.comparing import assert_same_rows
from tests.llm.test_simhash import brute_force


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_vectors,
        queries.benchmark_contamination,
        queries.repeated_passages,
        queries.filter_interactions,
        queries.minhash_groups,
        queries.infilling_examples,
    ],
)
def test_query_matches_reference_sql(spark, samples, query):
    data_dir = samples / "sf0.01"
    result_df = query(spark, str(data_dir))
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "benchmark", "labels"):
            connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
        expected = connection.sql(queries.get_reference_sql(query.__name__))
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())


def test_simhash_groups_match_brute_force(spark, samples):
    data_dir = str(samples / "sf0.001")
    rows = (
        queries.table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in brute_force(rows)
    ]
    assert_same_rows(queries.simhash_groups(spark, data_dir).collect(), expected)
