"""Turn raw documents into training sequences: filter, deduplicate, redact and pack.

Every stage is a function of ``(spark, docs, sf_dir)`` that consumes the full output of the previous stage. All but
the last preserve the input schema. ``n_chars`` is recomputed whenever a text changes.
Every stage handles texts of any length without truncation and returns empty output for empty input. Extra columns,
regardless of name, pass through all stages but the last, which ignores them.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringsieve.llm.duplicates import (
    MAX_HAMMING_DISTANCE,
    SHINGLE_WORDS,
    drop_simhash_duplicates,
)
from ringsieve.llm.lines import remove_repeated_lines
from ringsieve.llm.packing import TOKENIZER_FILE, tokenize_and_split, pack_pieces
from ringsieve.llm.secret_scan import find_secrets, redact
from ringsieve.llm.toxicity import TOXICITY_THRESHOLD, is_held_out, train_toxicity_model
from ringsieve.session import build_session, new_scratch_path, temporary_spools

# Cap the Arrow batch size: Python workers are reused across stages and retain the memory of their largest batch.
ARROW_BATCH_SIZE_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Null and empty texts contain nothing toxic and are scored like any text without known features.
    A long text gets the score of its most toxic passage. Duplicate rows get the same result.
    """
    spark.conf.set(*ARROW_BATCH_SIZE_CONF)
    labelled_docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    train_labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(
        ~is_held_out(F.col("doc_id"))
    )
    model = train_toxicity_model(labelled_docs, train_labels)
    return docs.filter(model.score(F.col("text")) < TOXICITY_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents left blank as a result.

    Documents with no removed lines are unchanged, including null and empty ones. Of two similar lines, the one
    with the smaller ``doc_id`` is kept. Duplicate rows are treated as one document and get the same result.
    """
    nested_docs = docs.select(
        "doc_id", "text", F.struct(docs.drop("doc_id", "text").columns).alias("rest")
    )
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("rest.n_chars")).otherwise(F.length("text"))
    return (
        remove_repeated_lines(nested_docs)
        .filter(is_unchanged | F.col("text").rlike(r"\S"))
        .withColumn("rest", F.col("rest").withField("n_chars", n_chars))
        .select("doc_id", "text", "rest.*")
        .select(docs.columns)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash, keeping the smallest id in each group.

    Null and empty texts form a single group. Duplicate rows are reduced to one.
    """
    spark.conf.set(*ARROW_BATCH_SIZE_CONF)
    return drop_simhash_duplicates(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every detected secret with a redaction marker.

    All rows are kept, including duplicates. Null texts and texts without secrets are unchanged.
    """
    scanned = docs.select(
        F.struct("*").alias("row"),
        redact(F.col("text"), find_secrets(F.col("text"))).alias("clean"),
    )
    n_chars = F.when(F.col("clean") != F.col("row.text"), F.length("clean")).otherwise(
        F.col("row.n_chars")
    )
    redacted_row = (
        F.col("row").withField("text", F.col("clean")).withField("n_chars", n_chars)
    )
    return scanned.select(redacted_row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return one row per piece. Null texts are treated as empty.

    Each piece has its token ``ids`` and their checksum. Concatenating the ids in ``offset`` order gives the sequence.
    """
    spark.conf.set(*ARROW_BATCH_SIZE_CONF)
    pieces = tokenize_and_split(docs, Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces with their token ids.

    Each stage is written to ``<output_dir>/<stage>`` and read back, by default under ``spark.checkpoint.dir``.
    A stage's intermediate tables are deleted once its output is written. The session config is restored on exit.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    conf_key, _ = ARROW_BATCH_SIZE_CONF
    original_batch_bytes = spark.conf.get(conf_key)
    try:
        for name, stage in STAGES:
            with temporary_spools(spark):
                stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
            docs = spark.read.parquet(f"{output_dir}/{name}")
    finally:
        spark.conf.set(conf_key, original_batch_bytes)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument(
        "input", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder that receives one table per stage")
    arguments = parser.parse_args()
    run_pipeline(build_session("corpus pipeline"), arguments.input, arguments.output)
