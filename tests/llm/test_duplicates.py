"""Tests for exact and near-duplicate detection, verified against SQL and brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ringsieve.llm.duplicates import (
    EXACT_DUPLICATES_SQL,
    _refine_duplicate_candidates,
    drop_simhash_duplicates,
    exact_duplicates,
    golay_keys,
    golay_syndromes,
    group_exact_duplicates,
    link_fingerprints,
    near_duplicates,
    build_golay_correction_table,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, load_sample_rows


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = Counter(
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(n for h, n in hashes.items() if h >> bit & 1) > len(shingles)
    )


def label_components(nodes, edges):
    component_of = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in component_of[left]:
            merged = component_of[left] | component_of[right]
            component_of.update(dict.fromkeys(merged, merged))
    return component_of


def find_hamming_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_exact_duplicates_match_sql_and_brute_force(spark, sample_dir, corpus):
    same_prefix = ["p" * 500 + suffix for suffix in ("a", "b", "a", "A", "a ")]
    texts = (
        [row["text"] for row in load_sample_rows(sample_dir)]
        + EDGE_CASE_TEXTS * 2
        + same_prefix
        + ["hot"] * 600
    )
    id_edge_cases = [
        (9000, "hot"),
        (9000, "hot"),
        (9000, "same id"),
        (None, "hot"),
        (None, "no id"),
        (None, "no id"),
    ]
    data_dir = corpus(documents=[*enumerate(texts), *id_edge_cases])
    conn = duckdb.connect()
    conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    result = exact_duplicates(spark, data_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
        "string",
    ]
    assert Counter(map(tuple, result.collect())) == Counter(
        conn.sql(EXACT_DUPLICATES_SQL).fetchall()
    )

    documents = [*enumerate(texts), *id_edge_cases]
    expected = []
    for doc_id, text in documents:
        duplicate_ids = [
            other_id
            for other_id, other_text in documents
            if (other_text or "") == (text or "")
        ]
        expected.append(
            (
                doc_id,
                max(
                    (dup_id for dup_id in duplicate_ids if dup_id is not None),
                    default=None,
                ),
                len(duplicate_ids),
            )
        )
    assert Counter(row[:3] for row in result.collect()) == Counter(expected)


def test_exact_duplicates_handle_saturated_filter_and_column_name_collisions(spark):
    rows = [(i, f"text {i % 150}", "a", "b", "c") for i in range(200)]
    documents = spark.createDataFrame(
        rows, "doc_id long, text string, digest string, row string, kept string"
    )
    groups = group_exact_duplicates(documents, prefix_bytes=2, filter_words=1)
    assert groups.columns == [
        "doc_id",
        "digest",
        "row",
        "keep_id",
        "group_size",
        "kept",
    ]
    assert sorted(row.doc_id for row in groups.collect() if row.kept) == list(
        range(50, 200)
    )


def test_near_duplicates_match_brute_force_connected_components(
    spark, sample_dir, corpus
):
    texts = (
        [row["text"] for row in load_sample_rows(sample_dir)]
        + EDGE_CASE_TEXTS
        + ["One TWO", "one\ttwo", "a b c d e"]
    )
    documents = [
        *enumerate(texts),
        (0, texts[0]),
        (None, texts[5]),
        (None, "only without an id"),
    ]
    fingerprints = [reference_simhash(text) for _, text in documents]
    component_of = label_components(
        fingerprints, find_hamming_pairs(set(fingerprints), 4)
    )
    assert any(len(members) > 1 for members in component_of.values())
    first_id = {}
    for (doc_id, _), simhash in zip(documents, fingerprints):
        first_id.setdefault(component_of[simhash], doc_id)
    expected = [
        (doc_id, f"{simhash:016x}", first_id[component_of[simhash]])
        for (doc_id, _), simhash in zip(documents, fingerprints)
    ]
    assert Counter(
        map(tuple, near_duplicates(spark, corpus(documents=documents)).collect())
    ) == Counter(expected)


def test_golay_corrections_decode_to_codewords_within_four_bits():
    corrections = build_golay_correction_table()
    assert (golay_syndromes(corrections) == np.arange(2048)[:, None]).all()
    assert Counter(len(set(row)) for row in corrections.tolist()) == {1: 277, 6: 1771}


@pytest.mark.parametrize("errors", [1, 2, 3, 4])
def test_fingerprints_within_four_bits_always_share_a_key(errors):
    rng = np.random.default_rng(errors)
    corrections = build_golay_correction_table()
    fingerprints = rng.integers(-(2**63), 2**63, 20_000)
    flip_masks = np.bitwise_or.reduce(
        1 << rng.random((len(fingerprints), 64)).argsort(axis=1)[:, :errors], axis=1
    )
    left, right = (
        indices << 40 | keys
        for indices, keys in (
            golay_keys(x, corrections)
            for x in (fingerprints, fingerprints ^ flip_masks)
        )
    )
    assert len(np.unique(np.intersect1d(left, right, assume_unique=True) >> 40)) == len(
        fingerprints
    )


@pytest.mark.parametrize(("distance", "strip_rows"), [(4, 1024), (4, 16), (2, 16)])
def test_dense_cluster_is_linked_exactly_with_and_without_tiling(
    spark, distance, strip_rows
):
    rng = random.Random(4)
    centre = rng.getrandbits(64)
    fingerprints = {
        (centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 6))))
        - 2**63
        for _ in range(500)
    }
    edges = link_fingerprints(
        spark.createDataFrame([(v,) for v in fingerprints], "bits long"),
        distance,
        strip_rows,
    ).collect()
    assert label_components(fingerprints, edges) == label_components(
        fingerprints, find_hamming_pairs(fingerprints, distance)
    )


def test_drop_simhash_duplicates_keeps_one_row_per_group_with_all_columns(spark):
    rows = [
        (3, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (None, "a b"),
        (2, "other"),
        (None, "lone"),
        (7, None),
        (8, ""),
    ]
    documents = spark.createDataFrame(
        [(*row, "x", "y") for row in rows],
        "doc_id long, text string, identity string, row string",
    )
    expected = [(2, "A  b"), (2, "other"), (None, "lone"), (7, None)]
    assert Counter(map(tuple, drop_simhash_duplicates(documents).collect())) == Counter(
        (*row, "x", "y") for row in expected
    )
    with pytest.raises(ValueError, match="0 to 4 bits"):
        drop_simhash_duplicates(documents, max_distance=5)


def test_empty_input_returns_empty_results(spark, corpus):
    assert (
        exact_duplicates(spark, corpus()).collect()
        == near_duplicates(spark, corpus()).collect()
        == []
    )


def test_text_with_unique_length_is_pruned_from_later_stages(spark):
    rows = [
        (i, text, True)
        for i, text in enumerate(["same", "same", "also", "of its own length"])
    ]
    texts = spark.createDataFrame(rows, "row int, content string, survives boolean")
    by_length = _refine_duplicate_candidates(
        texts, F.xxhash64(F.length("content")), 1 << 20
    )
    by_prefix = _refine_duplicate_candidates(
        by_length, F.xxhash64(F.substring("content", 1, 2)), 1 << 20
    )
    by_constant = _refine_duplicate_candidates(
        by_length, F.xxhash64(F.substring("content", 1, 0)), 1 << 20
    )
    candidates = [
        {row.row for row in stage.collect() if row.survives}
        for stage in (by_length, by_prefix, by_constant)
    ]
    assert candidates == [{0, 1, 2}, {0, 1}, {0, 1, 2}]
