"""Test collocation mining against brute-force phrase counts and the reference SQL."""

import random
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from ringsieve.llm.phrases import (
    TOP_COLLOCATIONS_SQL,
    _encode_shard,
    _mine_shards,
    _decompress_ints,
    count_frequent_phrases,
    rank_collocations,
    score_collocations,
    top_collocations,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, load_sample_rows
from tests.support import make_df

COUNTS_SCHEMA = "lang string, phrase string, count long, lang_words long"


def reference_phrase_counts(rows, min_count, max_words):
    counts, word_totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            word_totals[lang] += len(words)
            for n in range(1, max_words + 1):
                counts.update(
                    (lang, " ".join(words[i : i + n]))
                    for i in range(len(words) - n + 1)
                )
    return sorted(
        (lang, phrase, count, word_totals[lang])
        for (lang, phrase), count in counts.items()
        if count >= min_count
    )


def make_skewed_texts():
    rng = random.Random(5)
    words = ["the", "The", "of", "É", "é", "x\xa0y", *(f"w{n}" for n in range(25))]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    separators = [" "] * 40 + ["\t", "  ", " \t", *".,;:!?\n\v\f\r"]
    texts = [
        "".join(w + rng.choice(separators) for w in rng.choices(words, weights, k=60))
        for _ in range(150)
    ]
    return [
        (rng.choice(["en", "en", "en", "fr", "und", None, ""]), text)
        for text in texts + EDGE_CASE_TEXTS[:-1] + ["..."]
    ]


def test_top_collocations_matches_reference_sql(spark, sample_dir, corpus):
    documents = [
        (row["doc_id"], row["text"], row["lang"])
        for row in load_sample_rows(sample_dir)
    ]
    input_dir = corpus(
        documents=documents + [(None, text, None) for text in EDGE_CASE_TEXTS] * 10
    )
    sql = f"WITH documents AS (FROM '{input_dir}/documents.parquet') FROM ({TOP_COLLOCATIONS_SQL}) ORDER BY lang, rank"
    result_df = top_collocations(spark, input_dir)
    expected = duckdb.sql(sql)
    assert result_df.dtypes == [
        (name, "string" if name in ("lang", "phrase") else "bigint")
        for name in expected.columns
    ]
    assert sorted(map(tuple, result_df.collect())) == expected.fetchall() != []


@pytest.mark.parametrize(
    ("partitions", "min_count", "max_words", "plan"),
    [
        (1, 10, 3, {}),
        (3, 12, 4, {"bucket_phrases": 500}),
        (2, 3, 2, {"shard_bytes": 900}),
        (2, 300, 1, {}),
    ],
    ids=["full local support", "lowered support", "support of one", "wide counts"],
)
def test_counts_are_exact_regardless_of_sharding(
    spark, partitions, min_count, max_words, plan
):
    rows = make_skewed_texts()
    colliding_df = make_df(
        spark,
        [(*row, "s", "w") for row in rows],
        "lang string, text string, shard string, words string",
    )
    counts_df = count_frequent_phrases(
        colliding_df.repartition(partitions), min_count, max_words, **plan
    )
    assert (
        sorted(map(tuple, counts_df.collect()))
        == reference_phrase_counts(rows, min_count, max_words)
        != []
    )


def test_shard_emits_only_phrases_meeting_local_support_threshold():
    (shard,) = _encode_shard("en", bytearray(b"\na b. a b. a b. a c. d e"))

    def mine_counts(lang_words):
        row = shard.to_pylist()[0] | {
            "shard": 0,
            "lang_words": lang_words,
            "buckets": 1,
        }
        (batch,) = _mine_shards(
            [pa.RecordBatch.from_pylist([row])], min_count=10, max_words=2
        )
        return sorted(_decompress_ints(batch["counts"][0].as_py()))

    assert mine_counts(10) == []
    assert mine_counts(25) == [4]
    assert mine_counts(40) == [3, 3, 4]
    assert mine_counts(100) == [1, 1, 1, 1, 1, 3, 3, 4]


def test_scores_splits_nested_phrases_and_ties_match_hand_computed_values(spark):
    large_count = 3 * 10**15
    counts = {
        # Both splits of "a b c" floor to 416, so the first is used even though the second has a lower exact score.
        "a": 12_000,
        "b": 30,
        "c": 11_440,
        "a b": 21,
        "b c": 20,
        "a b c": 10,
        # The products overflow 64 bits, and a double would round the quotient up to 1,000,000.
        "big": large_count + 1,
        "data": large_count,
        "big data": large_count,
        "z": 10,
        "é": 10,
        "😀": 10,
        "￮": 10,
        "z é": 10,
        "😀 z": 10,
        "￮ z": 10,
    }
    rows = [("en", phrase, count, 7) for phrase, count in counts.items()]
    ranked_df = rank_collocations(
        score_collocations(make_df(spark, rows, COUNTS_SCHEMA)), limit=6
    )
    assert [tuple(row)[1:] for row in ranked_df.orderBy("rank").collect()] == [
        (1, "z é", 10, 10, 10, 7, 1_000_000),
        (2, "￮ z", 10, 10, 10, 7, 1_000_000),
        (3, "😀 z", 10, 10, 10, 7, 1_000_000),
        (4, "big data", large_count, large_count + 1, large_count, 7, 999_999),
        (5, "a b", 21, 12_000, 30, 7, 1225),
        (6, "a b c", 10, 12_000, 20, 7, 416),
    ]
    assert (
        rank_collocations(
            score_collocations(make_df(spark, rows, COUNTS_SCHEMA)), limit=2
        ).count()
        == 2
    )


def test_empty_input_returns_empty_result(spark, corpus):
    assert top_collocations(spark, corpus()).collect() == []
