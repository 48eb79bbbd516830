"""Test encoding, decoding and incremental token counting against whole-text output of tiktoken."""

import hashlib
import random
import struct
import sys

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ringsieve.llm.tokens import (
    SPLIT_PATTERN,
    PreTokenEncoder,
    TokenTree,
    apply_edits,
    build_token_trees,
    decode_ids,
    encode_texts,
    make_pre_tokenizer,
    token_counts,
    token_round_trip,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, load_sample_rows

TRICKY_TEXT = st.text("ab lls't'r e12 \n\t.,é日😀 \x1ć", max_size=60)
EDIT_TYPE = "array<struct<start: int, end: int, replacement: string>>"


@pytest.fixture(scope="module")
def encode(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def pack_token_ids(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def test_token_ids_match_tiktoken_and_round_trip(spark, sample_dir, corpus, encode):
    texts = [row["text"] for row in load_sample_rows(sample_dir)] + EDGE_CASE_TEXTS
    documents = [*enumerate(texts), (None, "no id"), (0, texts[0])]
    rows = token_round_trip(spark, corpus(documents=documents)).collect()
    assert len(rows) == len(documents)
    for row, (doc_id, text) in zip(rows, documents):
        token_ids = encode(text or "")
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(token_ids), (text or "").encode())
        ]
        assert tuple(row) == (doc_id, len(token_ids), *digests)


@pytest.mark.parametrize("seed", range(20))
def test_rank_queue_handles_merges_that_create_lower_rank_pairs(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(60)
    )
    ranks = {bytes([byte]): byte for byte in range(256)} | dict(
        zip(tokens, rng.sample(range(256, 70_000), len(tokens)))
    )
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    encoder = PreTokenEncoder(ranks)
    for length in [1, 2, 3, 7, 50, 3000]:
        text = "".join(rng.choices("ab", k=length))
        assert encoder[text] == pack_token_ids(reference_encoding.encode_ordinary(text))
    assert not any(encoder.bitmap) and not any(encoder.buckets)


def test_pre_tokenization_and_merges_match_tiktoken_on_arbitrary_text(ranks, encode):
    encoder = PreTokenEncoder(ranks)

    @settings(max_examples=500, deadline=None, database=None)
    @given(TRICKY_TEXT)
    def assert_matches_tiktoken(text):
        assert b"".join(
            encoder[pre_token] for pre_token in regex.findall(SPLIT_PATTERN, text)
        ) == pack_token_ids(encode(text))

    assert_matches_tiktoken()


def test_pre_tokenizer_matches_tiktoken_for_every_code_point():
    # With these ranks, the IDs show whether a character shares a pre-token with the preceding letter, digit or symbol.
    pairs = [bytes([first, second]) for first in b"a1!" for second in range(256)]
    ranks = {
        token: rank
        for rank, token in enumerate([bytes([byte]) for byte in range(256)] + pairs)
    }
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    nul_split_encoding = tiktoken.Encoding(
        "test", pat_str="[^\0]+", mergeable_ranks=ranks, special_tokens={}
    )
    characters = map(chr, [*range(1, 0xD800), *range(0xE000, sys.maxunicode + 1)])
    text = "".join(
        f"a{character} 1{character} !{character} " for character in characters
    )
    ids_match = nul_split_encoding.encode_ordinary(
        "\0".join(make_pre_tokenizer(SPLIT_PATTERN)(text))
    ) == reference_encoding.encode_ordinary(text)
    assert ids_match


def test_counts_tokens_for_recent_unicode_letters_and_long_whitespace_runs(
    spark, corpus, encode, ranks
):
    documents = [(1, "\U000323b0's " * 200), (2, " " * 1_200_000 + "x")]
    expected = [
        len(encode(documents[0][1])),
        len(PreTokenEncoder(ranks)[" " * 1_199_999]) // 4 + len(encode(" x")),
    ]
    for job in (token_round_trip, token_counts):
        assert [
            row.n_tokens for row in job(spark, corpus(documents=documents)).collect()
        ] == expected


def test_preserves_extra_columns_and_overwrites_colliding_columns(spark, ranks, encode):
    input_df = spark.createDataFrame(
        [(1, "héllo", 2, "web")], "ids int, text string, decoded int, source string"
    )
    row = decode_ids(encode_texts(input_df, ranks), ranks).first()
    assert row.asDict() == {
        "source": "web",
        "ids": pack_token_ids(encode("héllo")),
        "decoded": "héllo".encode(),
    }


def test_null_ids_decode_to_empty_bytes_and_unknown_ids_to_null(spark, ranks):
    ids_df = spark.createDataFrame(
        [(None,), (pack_token_ids([ranks[b"a"], 4_000_000_000]),)], "ids binary"
    )
    assert [row.decoded for row in decode_ids(ids_df, ranks).collect()] == [b"", None]


@settings(max_examples=1500, deadline=None, database=None)
@given(
    TRICKY_TEXT,
    st.lists(
        st.tuples(st.integers(0, 60), st.integers(0, 12), TRICKY_TEXT), max_size=6
    ),
    st.integers(1, 9),
)
def test_token_tree_count_matches_full_reencoding_after_each_edit(
    encode, text, edits, leaf_chars
):
    tree = TokenTree(text, encode, leaf_chars)
    for start, length, replacement in [(0, 0, ""), *edits]:
        tree.replace(start, start + length, replacement)
        text = text[:start] + replacement + text[start + length :]
        assert (tree.text, tree.char_sums[1], tree.token_sums[1]) == (
            text,
            len(text),
            len(encode(text)),
        )


def test_persisted_trees_support_repeated_edits_with_incremental_reencoding(
    spark, ranks, encode, tmp_path
):
    text = "many short words follow " * 20_000
    documents_df = spark.createDataFrame(
        [(text, "clash", [(100_001, 100_003, "XY z")])],
        f"text string, n_tokens string, edits {EDIT_TYPE}",
    )
    build_token_trees(documents_df, ranks).write.parquet(str(tmp_path / "trees"))
    row = apply_edits(
        apply_edits(spark.read.parquet(str(tmp_path / "trees")), ranks), ranks
    ).first()
    assert row.text == text[:100_001] + "XY z z" + text[100_003:]
    assert row.n_tokens == len(encode(row.text)) and row.reencoded_chars < 600


def test_apply_edits_handles_nulls_and_invalid_ranges(spark, ranks, encode):
    cases = [
        ("one two", None, "one two"),
        ("one two", [None, (None, 2, "x"), (3, 7, None)], "one"),
        ("one two", [(-5, 99, ""), (4, 1, "anew")], "anew"),
        (None, [(0, 0, "from nothing")], "from nothing"),
        (None, [], ""),
    ]
    documents_df = spark.createDataFrame(
        cases, f"text string, edits {EDIT_TYPE}, wanted string"
    )
    for row in apply_edits(build_token_trees(documents_df, ranks), ranks).collect():
        assert (row.text, row.n_tokens) == (row.wanted, len(encode(row.wanted)))


def test_counts_tokens_before_and_after_redaction(spark, corpus, encode):
    # The credentials are fake test data.
    text_with_secrets = (
        "start password=hunter2hunter2 " + "middle " * 500 + "AKIA" + "Q7" * 9 + " end"
    )
    redacted = "start password=[REDACTED] " + "middle " * 500 + "[REDACTED] end"
    documents = [(None, text_with_secrets), *enumerate(EDGE_CASE_TEXTS), (0, None)]
    redacted_row, *clean_rows = token_counts(
        spark, corpus(documents=documents)
    ).collect()
    assert (
        tuple(redacted_row)[1:4]
        == (len(encode(text_with_secrets)), 2, len(encode(redacted)))
        and redacted_row.reencoded_chars < 800
    )
    expected_counts = [
        (doc_id, len(encode(text or ""))) for doc_id, text in documents[1:]
    ]
    assert clean_rows == [
        (doc_id, count, 0, count, 0) for doc_id, count in expected_counts
    ]


def test_further_edits_are_applied_after_redactions(spark, corpus, encode):
    # The password is fake test data.
    documents = [
        (1, "the password=hunter2hunter2 leaked"),
        (2, "the clean text"),
        (3, "password=hunter2hunter2"),
    ]
    edit = F.struct(
        F.lit(0).alias("start"),
        F.lit(3).alias("end"),
        F.lit("one more").alias("replacement"),
    )
    counts_df = token_counts(
        spark,
        corpus(documents=documents),
        further_edits=F.when(F.col("doc_id") < 3, F.array(edit)),
    )
    expected = [
        (2, "one more password=[REDACTED] leaked"),
        (1, "one more clean text"),
        (1, "password=[REDACTED]"),
    ]
    assert counts_df.select("n_edits", "n_tokens_edited").collect() == [
        (n, len(encode(text))) for n, text in expected
    ]


def test_empty_input_returns_empty_result(spark, corpus):
    assert (
        token_round_trip(spark, corpus()).collect()
        == token_counts(spark, corpus()).collect()
        == []
    )
