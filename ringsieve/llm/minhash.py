"""Detect near-duplicate documents by the Jaccard similarity of their word shingles.

1. Each text's MinHash samples are reduced to one key per LSH band and an *odd sketch* (Mitzenmacher, Pagh and
   Pham, 2014): a bitmap in which each sample flips one bit. Equal samples cancel in the XOR of two sketches, so the
   bits encode only the few that differ, which gives precise estimates at high similarity.
2. Documents with identical shingle sets collapse into one node. Nodes that share a band are compared by sketch.
3. Texts are fetched only for the resulting candidate clusters, and every link is verified on the full shingle sets.

There are no false positives. The band and sketch filters each miss a pair exactly at the threshold with a probability
below ``FALSE_NEGATIVE_PROBABILITY``.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from ringsieve.llm.linking import STRIP_WEIGHT, link_within_groups
from ringsieve.operators.joins import broadcast_if_small, lookup
from ringsieve.session import StepTables, spool

NUM_MINHASH_SAMPLES = 512
SKETCH_BITS = 1024
FALSE_NEGATIVE_PROBABILITY = 1e-8

_SHINGLE_BATCH_SIZE = 256
_SHINGLES_PER_WEIGHT = 1024
_SIGNATURE_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "bands": pa.list_(pa.int64()),
        "sketch": pa.binary(),
    }
)

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def shingle_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group the documents that are linked by a Jaccard similarity of at least 85% on three-word shingles.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group) and ``kept``.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    groups = group_similar_documents(
        documents, MinHashSimilarity(shingle_words=3, threshold=Fraction(85, 100))
    )
    if output_dir is None:
        return groups
    groups.write.parquet(output_dir)
    return spark.read.parquet(output_dir)


@dataclass(frozen=True)
class MinHashSimilarity:
    """Near-duplicate detection settings, with the signatures and pair predicates derived from them."""

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    seed: int = 42

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0.5 <= self.threshold <= 1:
            raise ValueError(
                "a shingle has at least one word, and odd sketches serve thresholds from 0.5 to 1"
            )

    @cached_property
    def band_samples(self) -> int:
        """The largest band width that misses a pair at the threshold with at most ``FALSE_NEGATIVE_PROBABILITY``."""
        widths = range(1, NUM_MINHASH_SAMPLES + 1)
        return max(
            r
            for r in widths
            if (1 - float(self.threshold) ** r) ** (NUM_MINHASH_SAMPLES // r)
            <= FALSE_NEGATIVE_PROBABILITY
        )

    @cached_property
    def most_odd_bits(self) -> int:
        """The maximum Hamming distance between the sketches of a candidate pair.

        A pair at the threshold exceeds it with at most ``FALSE_NEGATIVE_PROBABILITY``. The number of differing
        samples is binomial, and each of them flips two bits at random.
        """
        match_prob = float(self.threshold)
        set_bit_fraction = np.arange(SKETCH_BITS + 1) / SKETCH_BITS
        conditional_pmf = np.eye(1, SKETCH_BITS + 1)[0]
        marginal_pmf = np.zeros(SKETCH_BITS + 1)
        for n_differing in range(NUM_MINHASH_SAMPLES + 1):
            probability = (
                math.comb(NUM_MINHASH_SAMPLES, n_differing)
                * (1 - match_prob) ** n_differing
                * match_prob ** (NUM_MINHASH_SAMPLES - n_differing)
            )
            marginal_pmf += probability * conditional_pmf
            for _ in range(2):
                conditional_pmf = np.roll(
                    conditional_pmf * (1 - set_bit_fraction), 1
                ) + np.roll(conditional_pmf * set_bit_fraction, -1)
        return int(
            np.searchsorted(marginal_pmf.cumsum(), 1 - FALSE_NEGATIVE_PROBABILITY)
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Three odd hash multipliers per sample: for its permutation, its band key and its bit in the sketch."""
        return np.random.default_rng(self.seed).integers(
            0, 2**64, (3, NUM_MINHASH_SAMPLES), np.uint64
        ) | np.uint64(1)

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the word shingles of a text. A text with fewer than ``shingle_words`` words yields one shingle.

        Only A-Z are lower-cased and only ASCII whitespace separates words.
        """
        words = text.lower().split()
        return set(
            map(
                b" ".join,
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(self.shingle_words, len(words)))
                    )
                ),
            )
        )

    def sign(self, text: bytes) -> dict:
        """Return the size and 128-bit ``digest`` of a text's shingle set, its LSH ``bands`` and its odd ``sketch``."""
        hashes = np.sort(
            np.fromiter(map(xxh3_64_intdigest, self.shingles(text)), "<u8")
        )
        if not len(hashes):
            return {"n_shingles": 0}
        permutations, band_multipliers, bit_multipliers = self._multipliers
        odd_hashes = hashes.astype(np.uint32) | 1
        permutations = permutations.astype(np.uint32)
        samples = np.full(NUM_MINHASH_SAMPLES, 2**32 - 1, np.uint32)
        for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
            np.minimum(
                samples,
                (
                    odd_hashes[start : start + _SHINGLE_BATCH_SIZE, None] * permutations
                ).min(axis=0),
                out=samples,
            )

        n_banded_samples = NUM_MINHASH_SAMPLES - NUM_MINHASH_SAMPLES % self.band_samples
        bit_positions = ((samples * bit_multipliers >> 32) * SKETCH_BITS >> 32).view(
            np.int64
        )
        return {
            "n_shingles": len(hashes),
            "digest": xxh3_128_digest(hashes),
            "bands": (samples * band_multipliers)[:n_banded_samples]
            .reshape(-1, self.band_samples)
            .sum(axis=1)
            .view(np.int64),
            "sketch": np.packbits(
                np.bincount(bit_positions, minlength=SKETCH_BITS) & 1
            ).tobytes(),
        }

    def by_sketches(self, rows: pa.Table) -> PairPredicate:
        """Return a predicate that uses ``sketch`` to select the pairs of ``rows`` that may meet the threshold."""
        sketches = np.frombuffer(
            b"".join(rows["sketch"].to_pylist()), np.uint64
        ).reshape(len(rows), -1)
        return (
            lambda a, b: np.bitwise_count(sketches[a] ^ sketches[b]).sum(axis=1)
            <= self.most_odd_bits
        )

    def by_full_sets(self, rows: pa.Table) -> PairPredicate:
        """Return a predicate that checks the exact Jaccard similarity of the pairs that pass :meth:`by_sketches`.

        Each shingle set is encoded as a bitmap over its tile's shingles.
        """
        may_be_similar = self.by_sketches(rows)
        shingle_ids_by_tile = defaultdict(dict)
        numerator, denominator = self.threshold.as_integer_ratio()

        @cache
        def build_bitmap(row: int) -> int:
            shingle_ids = shingle_ids_by_tile[rows["tile"][row].as_py()]
            bit_positions = [
                shingle_ids.setdefault(shingle, len(shingle_ids))
                for shingle in self.shingles(rows["text"][row].as_py())
            ]
            return int.from_bytes(
                np.packbits(np.bincount(bit_positions), bitorder="little"), "little"
            )

        def are_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_match = may_be_similar(left, right)
            pairs = zip(
                map(build_bitmap, left[is_match].tolist()),
                map(build_bitmap, right[is_match].tolist()),
            )
            verified = [
                (a & b).bit_count() * denominator >= (a | b).bit_count() * numerator
                for a, b in pairs
            ]
            is_match[np.flatnonzero(is_match)] = verified
            return is_match

        return are_similar


def group_similar_documents(
    documents: DataFrame,
    similarity: MinHashSimilarity = MinHashSimilarity(),
    strip_weight: int = STRIP_WEIGHT,
) -> DataFrame:
    """Cluster near-duplicate documents, replacing ``text`` with ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest ``doc_id`` in the connected component. Every row is returned, and ``kept`` is true
    where its id equals the ``component_id``, so duplicate rows get the same result. Non-null ids take precedence over
    null ones; a group with only null ids has a null ``component_id`` and is kept.

    Null texts and texts without words have no shingles and match nothing. Long texts are not truncated. The threshold
    is inclusive. Other columns pass through unless they have one of the new names. Empty input returns no rows.
    """

    @F.arrow_udf(
        "struct<n_shingles long, digest binary, bands array<long>, sketch binary>"
    )
    def compute_signatures(texts: pa.Array) -> pa.Array:
        return pa.array(
            [similarity.sign(text.as_py() or b"") for text in texts], _SIGNATURE_TYPE
        )

    text = F.col("text").cast("binary")
    doc_key = F.struct("doc_id", F.xxhash64("text").alias("version")).alias("origin")
    passthrough = F.struct(
        documents.drop("text", "n_shingles", "component_id", "kept").columns
    ).alias("row")
    with_signatures = documents.select(
        passthrough, doc_key, compute_signatures(text).alias("signature")
    )
    rows = spool(
        with_signatures.select(
            "row",
            "origin",
            "signature.*",
            F.monotonically_increasing_id().alias("node"),
        )
    )
    distinct_sets = spool(
        rows.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("node").alias("node"), F.min("row.doc_id").alias("first_id"))
    )

    with StepTables(documents.sparkSession) as steps:
        bands = rows.join(distinct_sets, "node", "left_semi").select(
            "node", F.explode("bands").alias("group")
        )
        buckets = (
            bands.groupBy("group")
            .agg(F.count("*").alias("size"))
            .filter(F.col("size") > 1)
        )
        memberships = steps.write(lookup(bands, buckets, "group", "inner"))
        centralities = memberships.groupBy("node").agg(
            F.sum("size").alias("centrality")
        )
        nodes = steps.write(
            rows.select("node", "origin", "n_shingles", "sketch").join(
                centralities, "node"
            )
        )

        weighted_memberships = memberships.join(
            nodes.select("node", "centrality", F.lit(1).alias("weight")), "node"
        )
        clusters = link_within_groups(
            weighted_memberships,
            nodes.select("node", "sketch"),
            similarity.by_sketches,
            strip_weight,
        )
        candidates = steps.write(
            nodes.join(clusters.toDF("node", "cluster"), "node"), replacing=nodes
        )

        candidate_keys = broadcast_if_small(candidates.select("origin", "node"))
        texts = (
            documents.select(doc_key, text.alias("text"))
            .join(candidate_keys, "origin")
            .dropDuplicates(["node"])
        )
        features = steps.write(
            texts.join(candidates, "node").select("node", "sketch", "text")
        )
        groups = steps.write(
            _build_verification_groups(candidates, memberships, strip_weight),
            replacing=memberships,
        )
        components = link_within_groups(
            groups, features, similarity.by_full_sets, strip_weight
        )

    set_components = distinct_sets.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    component_ids = set_components.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_by_digest = lookup(
        set_components, component_ids, "component", "inner"
    ).select("digest", "component_id")
    return (
        lookup(rows, component_by_digest, "digest", spread_by="node")
        .select(
            "row.*",
            "n_shingles",
            F.coalesce("component_id", "row.doc_id").alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_similar_documents(
    documents: DataFrame, similarity: MinHashSimilarity = MinHashSimilarity()
) -> DataFrame:
    """Return the rows that :func:`group_similar_documents` keeps, with all original columns regardless of name.

    Null texts and texts without words are all kept, and duplicate rows are kept or dropped together. Empty input
    returns no rows. If the keys to drop are small enough to broadcast, the texts are filtered without a shuffle.
    """
    doc_key = F.struct("doc_id", F.xxhash64("text").alias("version")).alias("identity")
    groups = group_similar_documents(
        documents.select("doc_id", "text", doc_key), similarity
    )
    duplicate_keys = spool(groups.filter(~F.col("kept")).select("identity").distinct())
    rows = documents.select(doc_key, F.struct("*").alias("row"))
    return rows.join(
        broadcast_if_small(duplicate_keys), "identity", "left_anti"
    ).select("row.*")


def _build_verification_groups(
    candidates: DataFrame, memberships: DataFrame, strip_weight: int
) -> DataFrame:
    """Group candidates by cluster for exact verification, so that a text is shuffled once instead of once per band.

    A large, sparse cluster, such as a long chain of gradually diverging copies, has more pairs than all its LSH
    buckets combined, so it is grouped by bucket instead.
    """
    size = F.count("*")
    cluster_sparsity = candidates.groupBy("cluster").agg(
        ((size > strip_weight) & (size > F.avg("centrality"))).alias("sprawls")
    )
    weight = F.ceil(F.col("n_shingles") / _SHINGLES_PER_WEIGHT).alias("weight")
    members = lookup(
        candidates.select("cluster", "node", "centrality", weight),
        cluster_sparsity,
        "cluster",
        "inner",
    )
    dense_members = members.filter(~F.col("sprawls")).withColumn(
        "group", F.col("cluster")
    )
    sparse_members = members.filter("sprawls").join(
        memberships.select("node", "group"), "node"
    )
    return dense_members.unionByName(sparse_members).select(
        "group", "node", "centrality", "weight"
    )
