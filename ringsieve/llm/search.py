"""Exact top-k search by inner product over an impact-ordered index, read score-at-a-time (Anh and Moffat, 2006).

The vectors are dealt into shards of bounded size. One task indexes a shard once and streams the queries past it in
blocks, and Spark merges the shards' answers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringsieve.session import spool

COMPONENT_SCALE = 256
QUERY_STRIDE = 50
NUM_NEIGHBORS = 5

IMPACT_LEVELS = 32
# How often a query tries to prove its result, and the share of a shard that is cheaper to rescore than to read on.
PROOF_ATTEMPTS = 8
RESCORE_FRACTION = 0.25

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def nearest_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the five embeddings with the highest inner product for every embedding whose id is divisible by 50.

    Components are scaled to the integers ``floor(256 * x)``, so that scores and ties are exact. Embeddings that are
    null or hold a null or non-finite component take no part. Returns ``query_id``, ``rank``, ``vec_id``, ``score``.
    """
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")

    vectors = embeddings.filter(
        F.forall("embedding", lambda x: F.abs(x) < math.inf)
    ).select(
        "vec_id",
        F.transform(
            "embedding", lambda x: F.floor(x.cast("double") * COMPONENT_SCALE)
        ).alias("vector"),
    )
    neighbors = top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors, NUM_NEIGHBORS
    )

    if output_dir is None:
        return neighbors
    neighbors.write.parquet(output_dir)
    return spark.read.parquet(output_dir)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_rows: int = 8192,
    block_rows: int = 512,
) -> DataFrame:
    """For each query, the ``k`` vectors of another id with the highest inner product; all, if there are fewer.

    Both tables have ``vec_id`` and an integer array ``vector``. Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``; ties go to the smaller id. Rows with a null id, vector or component take no part. Rows that
    share an id count once, with their greatest vector. Shorter vectors are padded with zeros, other columns are
    ignored, and an empty table gives no rows. Components may be large; only a leading score that does not fit in
    64 bits raises ``OverflowError``.
    """

    def usable(table: DataFrame) -> DataFrame:
        return spool(
            table.filter(
                F.col("vec_id").isNotNull()
                & F.forall("vector", lambda x: x.isNotNull())
            )
            .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
            .agg(F.max("vector").alias("vector"))
        )

    def answer(
        block: pa.RecordBatch, ids: np.ndarray, index: ImpactIndex
    ) -> pa.RecordBatch:
        found, width = [], index.vectors.shape[1]
        for query_id, query in zip(
            block["vec_id"].to_pylist(), _to_padded_matrix(block["vector"], width)
        ):
            rows, scores = index.search(query[:width], k + 1)
            found += [
                (query_id, vec_id, score)
                for vec_id, score in zip(ids[rows], scores)
                if vec_id != query_id
            ]
        return pa.record_batch(
            list(np.array(found, np.int64).reshape(-1, 3).T),
            ["query_id", "vec_id", "score"],
        )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in groupby(_split_batches_by_shard(batches), itemgetter(0)):
            members, index = [], None
            for _, part in parts:
                if index is None:
                    members.append(part.filter(pc.invert(part["is_query"])))
                asking = part.filter(part["is_query"])
                if not asking.num_rows or not members[0].num_rows:
                    continue
                if index is None:
                    shard = pa.Table.from_batches(members).sort_by("vec_id")
                    ids = shard["vec_id"].to_numpy()
                    index = ImpactIndex(_to_padded_matrix(shard["vector"]))
                for start in range(0, asking.num_rows, block_rows):
                    yield answer(asking.slice(start, block_rows), ids, index)

    queries = usable(queries)
    vectors = usable(vectors)
    shards = max(math.ceil(vectors.count() / shard_rows), 1)
    dealt = vectors.withColumns(
        {"is_query": F.lit(False), "shard": F.pmod(F.hash("vec_id"), F.lit(shards))}
    )
    asked = queries.select(
        "*", F.lit(True), F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    )
    # A shard is few bytes and much work, so adaptive execution must not merge the partitions.
    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        dealt.union(asked)
        .repartition(max(partitions, shards), "shard")
        .sortWithinPartitions("shard", "is_query")
        .mapInArrow(search_shards, "query_id long, vec_id long, score long")
        .select(
            "query_id", F.row_number().over(best_first).alias("rank"), "vec_id", "score"
        )
        .filter(F.col("rank") <= k)
    )


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Batches that are sorted by ``shard``, cut wherever it changes."""
    for batch in batches:
        for shard, start, rows in zip(
            *np.unique(batch["shard"].to_numpy(), return_index=True, return_counts=True)
        ):
            yield shard, batch.slice(start, rows)


class ImpactIndex:
    """An inverted index of integer vectors with one segment of postings per dimension and quantised impact."""

    def __init__(self, vectors: np.ndarray, levels: int = IMPACT_LEVELS) -> None:
        self.vectors = vectors
        self.postings_read = 0
        self.extents = np.abs(vectors.astype(float)).max(axis=0)
        step = max(math.ceil(np.abs(vectors).max(initial=0) / levels), 1)
        quantised = np.rint(vectors / step).astype(np.int64)
        self.rounding = np.abs(vectors - quantised * step).max(axis=0)

        rows, dimensions = np.nonzero(quantised)
        segment_of = (
            dimensions * (2 * levels + 1) + quantised[rows, dimensions] + levels
        )
        segments, self.sizes = np.unique(segment_of, return_counts=True)
        self.dimensions = segments // (2 * levels + 1)
        self.impacts = (segments % (2 * levels + 1) - levels) * step
        self.postings = pa.ListArray.from_arrays(
            np.append(0, self.sizes.cumsum()), rows[np.argsort(segment_of)]
        )

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` rows with the highest inner product and their exact scores; ties go to the earlier row.

        Segments are read by descending size of their contribution. A row can still gain, in each dimension, the
        best unread contribution and the rounding error. Once that cannot lift most rows to the exact scores of the
        ``k`` leaders, they are proven to be out; reading stops, and the possible members are rescored exactly.
        """
        k = min(k, len(self.vectors))
        if np.abs(query.astype(float)) @ self.extents >= 2**60:
            # The same steps in Python's unbounded integers, since sums on the way could pass 64 bits.
            query = query.astype(object)
        unread = query[self.dimensions] * self.impacts
        rounding = np.abs(query) @ self.rounding
        totals = np.zeros(len(self.vectors), query.dtype)
        for segments in np.array_split(np.argsort(-np.abs(unread)), PROOF_ATTEMPTS):
            rows = self.postings.take(segments).values.to_numpy()
            np.add.at(totals, rows, np.repeat(unread[segments], self.sizes[segments]))
            self.postings_read += len(rows)
            unread[segments] = 0

            best_unread = np.zeros_like(query)
            np.maximum.at(best_unread, self.dimensions, unread)
            score_to_reach = (
                self.vectors[np.argpartition(totals, -k)[-k:]] @ query
            ).min()
            possible = np.flatnonzero(
                totals >= score_to_reach - best_unread.sum() - rounding
            )
            if len(possible) <= max(k, RESCORE_FRACTION * len(totals)):
                break

        scores = self.vectors[possible] @ query
        best = np.argsort(-scores, kind="stable")[:k]
        return possible[best], scores[best]


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_width: int = 1
) -> np.ndarray:
    """The vectors as the rows of a matrix with ``min_width`` columns or more."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
