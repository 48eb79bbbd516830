"""Tests for line deduplication, verified against a brute-force comparison of each line with all earlier lines."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ringsieve.llm.lines import (
    _build_prefix_index,
    _build_rarity_masks,
    deduplicated_lines,
    remove_repeated_lines,
)
from ringsieve.session import spool
from tests.llm.corpus import EDGE_CASE_TEXTS, load_sample_rows


def brute_force_line_duplicates(texts, threshold):
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    seen_by_size, results = defaultdict(list), []
    for doc_id, text in enumerate(texts):
        lines = [] if text is None else text.split("\n")
        kept_lines = []
        for line in lines:
            words = set(line.encode().split())
            sizes = (
                range(
                    len(words) * numerator // denominator,
                    len(words) * denominator // numerator + 1,
                )
                if words
                else ()
            )
            candidates = (other for size in sizes for other in seen_by_size[size])
            if not any(
                len(words & other) * denominator >= len(words | other) * numerator
                for other in candidates
            ):
                kept_lines.append(line)
            seen_by_size[len(words)].append(words)
        results.append(
            (
                doc_id,
                None if text is None else "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return results


def make_mutated_texts(seed):
    """Generate texts with 2 to 60 variants of each base line (1 to 700 words), near the similarity thresholds."""
    rng, lines = random.Random(seed), []
    for size in [1, 2, 3, 4, 5, 9, 10, 20, 40, 63, 66, 99, 103, 200, 700]:
        for num_variants in (2, 5, 60):
            base = [f"w{word}" for word in rng.sample(range(8 * size), size)]
            for _ in range(num_variants):
                mutation_rate = rng.uniform(0, 0.2)
                words = [word for word in base if rng.random() > mutation_rate]
                words += [
                    f"w{rng.randrange(5000)}"
                    for _ in base
                    if rng.random() < mutation_rate
                ]
                lines.append(rng.choice([" ", "\t", "  "]).join(words + words[:2]))
    rng.shuffle(lines)
    return ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]


def make_log_lines(count, field_counts, cardinality):
    """Generate templated log lines with low-cardinality fields."""
    rng = random.Random(count)
    return [
        " ".join(
            f"f{field}={rng.randrange(cardinality)}"
            for field in range(rng.choice(field_counts))
        )
        for _ in range(count)
    ]


def test_deduplicated_lines_match_brute_force_on_sample(spark, sample_dir, corpus):
    texts = [
        row["text"] for row in load_sample_rows(Path(sample_dir).with_name("sf0.001"))
    ] + EDGE_CASE_TEXTS * 2
    rows = deduplicated_lines(spark, corpus(documents=enumerate(texts))).collect()
    assert sorted(map(tuple, rows)) == brute_force_line_duplicates(texts, 0.8)


@pytest.mark.parametrize(
    ("threshold", "plan"),
    [
        (0.8, {}),
        (0.8, {"crowd_lines": 3, "rarity_bits": 3, "broadcast_lines": 0}),
        (0.65, {"crowd_lines": 10_000}),
        (1.0, {"crowd_lines": 0}),
    ],
)
def test_all_plans_match_brute_force_near_threshold(spark, threshold, plan):
    texts = make_mutated_texts(len(plan))
    documents = spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    )
    assert sorted(
        map(tuple, remove_repeated_lines(documents, threshold, **plan).collect())
    ) == brute_force_line_duplicates(texts, threshold)


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_common_word_pair_keys_find_all_matches(spark, threshold):
    texts = make_log_lines(900, range(1, 19), 3) + [
        " ".join(map(str, range(size))) for size in (32, 40, 51, 41, 33, 26)
    ]
    texts += make_mutated_texts(9)
    documents = spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    )
    result = remove_repeated_lines(documents, threshold, crowd_lines=0)
    assert sorted(map(tuple, result.collect())) == brute_force_line_duplicates(
        texts, threshold
    )


def test_word_pair_keys_reduce_comparisons_for_templated_lines(spark):
    lines = spark.createDataFrame(
        enumerate(make_log_lines(5000, [8], 10)), "doc_id long, line string"
    )
    lines = lines.withColumns({"version": F.lit(0), "line_no": F.lit(0)})

    def count_comparisons(hot_key_threshold):
        prefix_index = _build_prefix_index(
            lines,
            spool(_build_rarity_masks(lines, 16, hot_key_threshold)),
            16,
            Fraction(4, 5),
        )
        return sum(
            count**2 for _, count in prefix_index.groupBy("word").count().collect()
        )

    assert (
        count_comparisons(hot_key_threshold=16)
        < count_comparisons(hot_key_threshold=5000) / 5
    )


def test_handles_threshold_boundaries_duplicate_or_null_ids_and_column_name_collisions(
    spark,
):
    cases = [
        (1, "a b c d\n\n \np q r", "a b c d\n\n \np q r", 4, 0),
        # Jaccard similarity 4/5 meets the threshold but 3/4 does not. Removed lines can still match later ones.
        (2, "e d c b a\n\np q r s\na b c d e f", "\np q r s", 4, 2),
        (3, "A B C D\nA B C D", "A B C D", 2, 1),
        (3, "A B C D\nA B C D", "A B C D", 2, 1),
        (3, "own\nlines", "own\nlines", 2, 0),
        (4, "a b c d", "", 1, 1),
        (None, "a b c d", "a b c d", 1, 0),
        (5, None, None, 0, 0),
    ]
    schema = "marked string, doc_id long, text string, version string, row string, n_lines string"
    result = remove_repeated_lines(
        spark.createDataFrame(
            [("m", *case[:2], "v", "r", "n") for case in cases], schema
        )
    )
    assert result.columns == [
        "marked",
        "doc_id",
        "text",
        "version",
        "row",
        "n_lines",
        "n_removed",
    ]
    expected = [
        ("m", doc_id, text, "v", "r", *counts) for doc_id, _, text, *counts in cases
    ]
    assert Counter(map(tuple, result.collect())) == Counter(expected)


def test_splits_words_on_ascii_whitespace_only(spark, corpus):
    texts = [
        separator.join(["", "a", "b", "", "c", ""])
        for separator in " \t\v\f\r\u00a0\u3000"
    ]
    rows = (
        deduplicated_lines(spark, corpus(documents=enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_removed for row in rows] == [0, 1, 1, 1, 1, 0, 0]


def test_prefix_index_uses_rarest_word_without_projecting_masks(spark, capsys):
    texts = spark.createDataFrame(
        enumerate(
            [
                "rare",
                "common usual rare",
                "usual",
                "usual common",
                "common common common",
            ]
        ),
        "doc_id long, text string",
    )
    lines = texts.withColumns(
        {"version": F.lit(0), "line_no": F.lit(0), "line": F.col("text")}
    )
    prefix_index = _build_prefix_index(
        lines, spool(_build_rarity_masks(lines, 10)), 10, Fraction(4, 5)
    )
    keys = [row.word for row in prefix_index.orderBy("doc_id").collect()]
    assert keys[0] == keys[1] < keys[2] == keys[3] < keys[4]
    prefix_index.explain()
    assert "AS masks" not in capsys.readouterr().out


def test_empty_input_returns_empty_result(spark, corpus):
    assert deduplicated_lines(spark, corpus()).collect() == []
