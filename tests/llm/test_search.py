"""Test top-k vector search against brute-force scoring of all pairs."""

import duckdb
import numpy as np
import pytest

from ringsieve.llm.search import (
    NEAREST_VECTORS_SQL,
    ImpactIndex,
    nearest_vectors,
    top_inner_products,
)
from tests.llm.corpus import load_sample_rows
from tests.support import configured


def test_nearest_vectors_matches_reference_sql(spark, sample_dir, corpus):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in load_sample_rows(sample_dir, "embeddings")
    ]
    invalid_rows = [
        (1000 + 50 * n, [value] + [9.0] * 63)
        for n, value in enumerate([None, np.nan, np.inf, -np.inf])
    ]
    duplicate_rows = [(vec_id, rows[0][1]) for vec_id in range(2000, 2200)]
    input_dir = corpus(
        embeddings=[
            *rows,
            *invalid_rows,
            *duplicate_rows,
            (3000, None),
            (3050, [0.0] * 64),
            (None, rows[0][1]),
        ]
    )
    connection = duckdb.connect()
    connection.read_parquet(f"{input_dir}/embeddings.parquet").create_view("embeddings")
    result_df = nearest_vectors(spark, input_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted(map(tuple, result_df.collect())) == sorted(
        connection.sql(NEAREST_VECTORS_SQL).fetchall()
    )


def test_merging_shards_and_blocks_is_exact_with_tied_scores(spark):
    matrix = np.random.default_rng(1).integers(-2, 3, (150, 4))
    vectors_df = spark.createDataFrame(
        list(enumerate(matrix.tolist())), "vec_id long, vector array<long>"
    )
    scores = matrix @ matrix.T
    expected = [
        (query_id, rank, neighbor_id, scores[query_id, neighbor_id])
        for query_id in range(150)
        for rank, neighbor_id in enumerate(
            [n for n in np.argsort(-scores[query_id], kind="stable") if n != query_id][
                :3
            ],
            1,
        )
    ]
    for batch_size in ("7", "10000"):
        with configured(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
        ):
            actual = top_inner_products(
                vectors_df, vectors_df, 3, shard_rows=20, block_rows=40
            ).collect()
        assert sorted(map(tuple, actual)) == expected


@pytest.mark.parametrize("spread", [1, 30, 5000])
def test_impact_index_is_exact_with_early_termination(spread):
    matrix = (
        np.random.default_rng(spread).normal(0, spread, (3000, 16)).astype(np.int64)
    )
    index = ImpactIndex(matrix)
    for query in matrix[:100]:
        rows, scores = index.search(query, 5)
        assert (
            rows.tolist() == np.argsort(-(matrix @ query), kind="stable")[:5].tolist()
        )
        assert scores.tolist() == (matrix[rows] @ query).tolist()
    assert index.postings_read < 0.6 * 100 * index.sizes.sum()


def test_handles_fewer_than_k_candidates_ragged_vectors_and_duplicates(spark):
    rows = [(1, [2, 1], 0), (2, [3], 0), (2, [3], 0), (2, [1], 0), (3, [], 0)]
    vectors_df = spark.createDataFrame(rows, "vec_id int, vector array<int>, shard int")
    assert sorted(
        map(
            tuple, top_inner_products(vectors_df, vectors_df, 5, shard_rows=1).collect()
        )
    ) == [
        (1, 1, 2, 6),
        (1, 2, 3, 0),
        (2, 1, 1, 6),
        (2, 2, 3, 0),
        (3, 1, 1, 0),
        (3, 2, 2, 0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_no_rows_when_queries_or_candidates_are_missing(spark, corpus, rows):
    assert nearest_vectors(spark, corpus(embeddings=rows)).collect() == []


def test_vector_with_outlier_component_is_scored_correctly(spark, corpus):
    rows = [(0, [1e9, 1.0]), (1, [1.0, 0.5]), (50, [0.0, 2.0]), (51, [-1.0, 1.0])]
    actual = (
        nearest_vectors(spark, corpus(embeddings=rows))
        .orderBy("query_id", "rank")
        .collect()
    )
    expected = [(1, 1e9 + 0.5), (50, 2), (51, 1 - 1e9), (0, 2), (51, 2), (1, 1)]
    assert [(row.vec_id, row.score / 256**2) for row in actual] == expected
