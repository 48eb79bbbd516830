"""Test the secret scanner against a pure Python reference. All credentials in this file are fake test data."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ringsieve.llm.secret_scan import (
    CHARACTER_CLASSES,
    find_secrets,
    max_window_entropy,
    redact,
    secret_findings,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, load_sample_rows

# Maps each finding kind to (regex, capture group to check, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
RANDOM_KEY = "q7Zp2Lx9Vb4Nm1Kc8Rt5Hy3W"


def find_pattern_spans(text):
    matches = [
        (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
        for order, (kind, (pattern, group, min_length)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def apply(spark, expression, *texts):
    return [
        row[0]
        for row in spark.createDataFrame([(t,) for t in texts], "text string")
        .select(expression)
        .collect()
    ]


def test_pattern_findings_match_python_reference(spark, sample_dir, corpus):
    rng = random.Random(5)
    fragments = [
        "token",
        "Api_Key",
        "paſſwd",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "AKIA",
        "ABCD1234",
        "0123456789ab",
        "f",
        "x.y",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)] + [
        row["text"] for row in load_sample_rows(sample_dir)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token = abcdefgh",
        "secret=12345 secret=123456",
        "😀 " + "passwd:abcdef " * 3000,
    ]
    texts += [f"AKIA{'A' * 15} AKIA{'A' * 16} {'f' * 23} {'f' * 24}"]
    documents = [*enumerate(texts), (None, texts[-1]), (0, texts[0])]
    rows = secret_findings(spark, corpus(documents=documents)).collect()
    assert len(rows) == len(documents)
    for row, (doc_id, text) in zip(rows, documents):
        spans = find_pattern_spans(text)
        counts = [sum(span.startswith(kind) for span in spans) for kind in PATTERNS]
        assert tuple(row)[:5] == (
            doc_id,
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert [
            span for span in row.spans.split(",") if span.split(":")[0] in PATTERNS
        ] == spans


def test_assignment_span_includes_name_but_redaction_preserves_it(spark, corpus):
    text = f"😀 Token = '{'a' * 24}' secret=short"
    (row,) = secret_findings(spark, corpus(documents=[(1, text)])).collect()
    assert row.spans == "assign:2:35,hex:11:35"
    assert row.base_sha256 == hashlib.sha256(b"assign:2:35,hex:11:35").hexdigest()
    assert apply(spark, redact(F.col("text"), find_secrets(F.col("text"))), text) == [
        "😀 Token = '[REDACTED]' secret=short"
    ]


@pytest.mark.parametrize(
    "character_class", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_incremental_entropy_matches_per_window_recomputation(spark, character_class):
    rng = random.Random(2)
    alphabet = character_class.alphabet
    texts = [
        "".join(rng.choices(alphabet[-rng.randint(1, 66) :], k=rng.randint(20, 200)))
        for _ in range(40)
    ]

    def entropy(window):
        return -sum(
            count / 20 * math.log2(count / 20) for count in Counter(window).values()
        )

    expected = [
        max(entropy(text[start : start + 20]) for start in range(len(text) - 19))
        for text in texts
    ]
    assert apply(
        spark, max_window_entropy(F.col("text"), alphabet), *texts, "A" * 19
    ) == pytest.approx([*expected, None])


def test_detects_high_entropy_strings_by_character_class_within_low_entropy_text(spark):
    texts = [
        f"é {RANDOM_KEY}.",
        "z" * 500 + RANDOM_KEY + "z" * 500,
        "zz9F3A07C1E5B8D2640AF93zz",
        "x1" * 30,
    ]
    assert apply(spark, find_secrets(F.col("text")), *texts) == [
        [("entropy_base64", 2, 26)],
        [("entropy_base64", 0, 1024)],
        [("entropy_base64", 0, 25), ("entropy_hex", 2, 23), ("entropy_base36", 2, 23)],
        [],
    ]


@pytest.mark.parametrize(
    "letters",
    [
        "ABCDEF",
        string.ascii_uppercase,
        string.ascii_lowercase,
        string.ascii_letters,
        string.ascii_letters + "+/",
    ],
    ids=["hex", "upper case", "lower case", "mixed case", "base64"],
)
def test_full_redaction_of_random_keys_meets_minimum_recall(spark, letters):
    # About 3% of the shortest mixed-case keys contain no digit and are misclassified as words.
    min_recall_by_length = {20: 0.95, 24: 0.97, 32: 0.99, 40: 0.99}
    rng, keys_per_length = random.Random(7), 1000
    keys = [
        "".join(rng.choices(letters + string.digits, k=length))
        for length in min_recall_by_length
        for _ in range(keys_per_length)
    ]
    redacted = apply(spark, redact(F.col("text"), find_secrets(F.col("text"))), *keys)
    detected_by_length = Counter(
        len(key) for key, text in zip(keys, redacted) if text == "[REDACTED]"
    )
    for length, min_recall in min_recall_by_length.items():
        assert detected_by_length[length] / keys_per_length >= min_recall


def test_allow_list_suppresses_only_entropy_findings(spark):
    allowed_texts = [
        "9f3a07c1-e5b8-4d26-b0af-93c7e1d5284a",
        f"sha256-{RANDOM_KEY}",
        f"EXAMPLE{RANDOM_KEY}",
        "TheQuickBrownFoxJumpsOver",
    ]
    assert all(apply(spark, find_secrets(F.col("text"), allow_list=()), *allowed_texts))
    assert apply(
        spark, find_secrets(F.col("text")), *allowed_texts, "token=example"
    ) == [[]] * 4 + [[("assign", 6, 13)]]


def test_allow_listed_substring_does_not_suppress_adjacent_key(spark):
    expected_by_template = {
        "https://host.com/api/webhooks/991/{}": "https://host.com/api/webhooks/991/[REDACTED]",
        "https://shop.org/reset/password/{}": "https://shop.org/reset/password/[REDACTED]",
        "😀 prod_api_key_{}": "😀 prod_api_key_[REDACTED]",
        "{0}/and/then/also/{0}": "[REDACTED]and/then/also/[REDACTED]",
        "example_{}": "example[REDACTED]",
        "sha256-abc_{}": "sha256-abc[REDACTED]",
        "very-long-slug-" * 5000 + "{}": "very-long-slug-" * 5000 + "[REDACTED]",
    }
    texts = [template.format(RANDOM_KEY) for template in expected_by_template]
    assert apply(
        spark, redact(F.col("text"), find_secrets(F.col("text"))), *texts
    ) == list(expected_by_template.values())


def test_paths_and_identifiers_without_keys_are_not_flagged(spark):
    paths = [
        "https://host.com/blog/2024/05/why-quick-brown-foxes-jump",
        "https://host.com/api/v2/users/9f3a07c1-e5b8-4d26-b0af-93c7e1d5284a/profile",
        "/usr/lib/python3/TheQuickBrownFoxJumpsOver",
        "VERIFY_X509_PARTIAL_CHAIN",
    ]
    assert all(apply(spark, find_secrets(F.col("text"), allow_list=()), *paths))
    assert apply(spark, find_secrets(F.col("text")), *paths) == [[]] * len(paths)


def test_redaction_merges_overlapping_spans_and_preserves_clean_texts(spark):
    text_with_secrets = f"😀 token={'ab12' * 8}.tail and {RANDOM_KEY}"
    clean_texts = [None, "", "nothing to hide"]
    redacted = apply(
        spark,
        redact(F.col("text"), find_secrets(F.col("text"))),
        text_with_secrets,
        RANDOM_KEY,
        *clean_texts,
    )
    assert redacted == [
        "😀 token=[REDACTED] and [REDACTED]",
        "[REDACTED]",
        *clean_texts,
    ]


def test_query_plan_has_no_python_udf_or_shuffle(spark, corpus, capsys):
    findings_df = secret_findings(spark, corpus())
    findings_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
    assert findings_df.collect() == []


def test_redaction_uses_code_point_offsets_across_blocks_of_long_text(spark):
    rng = random.Random(3)
    text = "".join(rng.choices("ab \né\U0001f600", k=256 * 1200))
    offsets = [0, *sorted(rng.sample(range(1, len(text) - 5000), 19_998)), len(text)]
    spans = list(zip(offsets[::2], offsets[1::2]))
    rows = [(text, spans), (text, spans[1:-1]), (text, [])]
    texts_df = spark.createDataFrame(
        rows, "text string, spans array<struct<start: int, end: int>>"
    )
    for (_, row_spans), (actual,) in zip(
        rows, texts_df.select(redact(F.col("text"), F.col("spans"), "#")).collect()
    ):
        boundaries = [0, *(offset for span in row_spans for offset in span), len(text)]
        assert actual == "#".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
