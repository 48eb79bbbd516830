"""Schemas and test data shared by the corpus job tests."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "toxic": pa.int32(), "quality": pa.int32()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}

# Synthetic edge cases: null, blank, deliberately garbled and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "It's  ÉTÉ, they'll say so\x1c\x85 \n\n 12345 ΟΔΟΣ İstanbul é ́",
    "日本語の文章です。😀👩‍👩‍👧 \x00 ﻿<|endoftext|>",
    "z" * 50_000,
    "many short words follow " * 20_000,
]


def load_sample_rows(sample_dir, table="documents"):
    """Read a sample table as a list of dictionaries."""
    return pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()


def tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)
