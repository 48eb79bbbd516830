"""Test shingle near-duplicate detection against brute force, and the error rates of LSH bands and odd sketches."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ringsieve.llm.linking import link_within_groups
from ringsieve.llm.minhash import (
    NUM_MINHASH_SAMPLES,
    SKETCH_BITS,
    MinHashSimilarity,
    drop_similar_documents,
    group_similar_documents,
    shingle_duplicates,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, load_sample_rows
from tests.support import make_df, reference_components, group_by_label


def brute_force_near_duplicates(texts, shingle_size, threshold):
    shingle_sets = []
    for text in texts:
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, 1))
                if words
            }
        )
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if not a.isdisjoint(b) and Fraction(len(a & b), len(a | b)) >= threshold
    ]
    labels = {
        doc_id: min(component)
        for component in reference_components(edges, range(len(texts)))
        for doc_id in component
    }
    return [
        (doc_id, len(shingles), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def test_shingle_duplicates_matches_brute_force_on_sample(spark, sample_dir, corpus):
    texts = [row["text"] for row in load_sample_rows(sample_dir)] + EDGE_CASE_TEXTS * 2
    rows = shingle_duplicates(spark, corpus(documents=enumerate(texts))).collect()
    assert sorted(map(tuple, rows)) == brute_force_near_duplicates(
        texts, 3, Fraction(85, 100)
    )


def test_tiling_preserves_edges_in_near_threshold_cluster_and_chain(spark):
    rng = random.Random(1)
    base_words = [f"w{i}" for i in range(120)]
    cluster = [
        " ".join(
            f"typo{rng.randrange(3)}" if position in edits else word
            for position, word in enumerate(base_words)
        )
        for edits in (
            rng.sample(range(5, 60, 6), rng.randint(1, 5)) for _ in range(150)
        )
    ]
    chain = [
        " ".join(f"c{word}" for word in range(start, start + 94))
        for start in range(0, 2500, 10)
        if start != 900
    ]
    texts = rng.sample(cluster + chain, len(cluster + chain))
    documents_df = make_df(spark, enumerate(texts), "doc_id long, text string")

    rows = sorted(
        map(tuple, group_similar_documents(documents_df, strip_weight=8).collect())
    )

    assert rows == brute_force_near_duplicates(texts, 5, Fraction(4, 5))
    assert {1, 90, 159} <= set(Counter(row[2] for row in rows).values())


def test_star_cluster_is_linked_without_all_pairs_comparison(spark):
    rows_received = spark.sparkContext.accumulator(0)

    def make_matcher(rows):
        rows_received.add(len(rows))
        node_ids = rows["node"].to_numpy()
        return lambda left, right: (node_ids[left] == 77) | (node_ids[right] == 77)

    nodes_df = spark.range(2000).toDF("node")
    memberships_df = nodes_df.withColumns(
        {
            "group": F.lit(0),
            "weight": F.lit(1),
            "centrality": -F.abs(F.col("node") - 77),
        }
    )
    assert group_by_label(
        link_within_groups(
            memberships_df, nodes_df, make_matcher, strip_weight=20
        ).collect()
    ) == {frozenset(range(2000))}
    assert rows_received.value == 2000 + 99


def test_handles_threshold_boundary_null_ids_duplicates_and_column_collisions(spark):
    def make_text(count, start=0):
        return " ".join(f"W{i}" for i in range(start, start + count))

    cases = [
        # 17 of 20 shared shingles exactly meets the threshold; 16 of 19 falls below it.
        (7, make_text(22), 20, 3, False),
        (3, make_text(19).lower().replace(" ", "\t\n"), 17, 3, True),
        (4, make_text(21, 100), 19, 4, True),
        (5, make_text(18, 100), 16, 5, True),
        (5, make_text(18, 100), 16, 5, True),
        (5, make_text(22), 20, 3, False),
        (None, make_text(22), 20, 3, False),
        (None, "two words", 1, None, True),
        (8, "É", 1, 8, True),
        (9, "é", 1, 9, True),
        (10, None, 0, 10, True),
        (11, " ", 0, 11, True),
        (12, make_text(200_000, 500), 199_998, 12, True),
        (13, make_text(190_000, 500), 189_998, 12, False),
    ]
    rows = [("n", *case[:2], "r", "k") for case in cases]
    documents_df = make_df(
        spark, rows, "node string, doc_id long, text string, row string, kept string"
    )
    result_df = group_similar_documents(
        documents_df, MinHashSimilarity(3, Fraction(85, 100))
    )
    assert result_df.columns == [
        "node",
        "doc_id",
        "row",
        "n_shingles",
        "component_id",
        "kept",
    ]
    assert Counter(map(tuple, result_df.collect())) == Counter(
        ("n", case[0], "r", *case[2:]) for case in cases
    )


def test_deduplication_keeps_first_document_per_group_and_preserves_columns(spark):
    base_text = " ".join(f"w{i}" for i in range(100))
    retained_rows = [
        (2, base_text),
        (2, base_text),
        (7, "other words"),
        (8, None),
        (9, None),
        (10, ""),
        (None, "unnamed"),
    ]
    dropped_rows = [
        (5, f"{base_text} end"),
        (5, f"{base_text} end"),
        (7, base_text.upper()),
        (None, base_text),
    ]
    rows = [(*row, "i", "r", "k") for row in retained_rows + dropped_rows]
    documents_df = make_df(
        spark,
        rows,
        "doc_id long, text string, identity string, row string, kept string",
    )
    result_df = drop_similar_documents(documents_df)
    assert result_df.columns == documents_df.columns
    assert Counter(map(tuple, result_df.collect())) == Counter(
        rows[: len(retained_rows)]
    )


def test_empty_input_returns_empty_result(spark, corpus):
    assert shingle_duplicates(spark, corpus()).collect() == []
    assert (
        drop_similar_documents(make_df(spark, [], "doc_id long, text string")).collect()
        == []
    )


@pytest.mark.parametrize(("shared", "passing"), [(190, 1.0), (170, 1.0), (120, 0.0)])
def test_odd_sketches_estimate_jaccard_and_lsh_bands_find_similar_pairs(
    shared, passing
):
    similarity = MinHashSimilarity(1, Fraction(85, 100))
    num_pairs = 300
    num_unique = (200 - shared) // 2
    texts = [
        " ".join(
            f"{pair}-{word}" for word in range(start, start + shared + num_unique)
        ).encode()
        for start in (0, num_unique)
        for pair in range(num_pairs)
    ]
    signatures = list(map(similarity.sign, texts))
    sketches = np.array(
        [np.frombuffer(signature["sketch"], np.uint8) for signature in signatures]
    )
    hamming_distances = np.bitwise_count(
        sketches[:num_pairs] ^ sketches[num_pairs:]
    ).sum(axis=1)
    estimates = 1 + SKETCH_BITS / (4 * NUM_MINHASH_SAMPLES) * np.log1p(
        -2.0 * hamming_distances / SKETCH_BITS
    )

    assert estimates.mean() == pytest.approx(shared / 200, abs=0.006)
    assert estimates.std() < 0.25 * (1 - shared / 200)
    is_match = similarity.by_sketches(pa.Table.from_pylist(signatures))(
        np.arange(num_pairs), np.arange(num_pairs) + num_pairs
    )
    assert is_match.mean() == passing
    assert all(
        (a["bands"] == b["bands"]).any()
        for a, b in zip(signatures, signatures[num_pairs:])
    ) == bool(passing)
