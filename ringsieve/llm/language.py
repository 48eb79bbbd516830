"""Language identification with support for multilingual documents.

Each language is modelled as a distribution over hashed character n-grams, counted over all labelled documents. A
document is modelled as a mixture of languages (Lui, Lau and Baldwin, 2014): expectation-maximisation (EM) estimates
the proportions, and a language is added only if it improves the log-likelihood by more than a penalty.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

UNDETERMINED_LANGUAGE = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 18
# Interpolation weight of the background distribution over all languages, so that no n-gram has zero probability.
SMOOTHING = 0.02
# Log-likelihood gain required to add a language: one term scales with the log of the n-gram count, one with the count.
PENALTY_PER_LOG = 4.0
PENALTY_PER_NGRAM = 0.01
TOLERANCE = 1e-3

_PREDICTION_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "languages": pa.list_(pa.string()),
        "proportions": pa.list_(pa.float64()),
    }
)


def document_languages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model with a third of the documents held out, then predict the languages of every document.

    Returns ``doc_id``, ``held_out``, the primary language ``lang_pred``, its proportion ``score``, and all detected
    ``languages`` as a comma-separated string.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")

    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = train_language_model(documents.where(~is_held_out))
    predictions = identify_languages(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.array_join("languages", ",").alias("languages"),
    )

    if output_dir is None:
        return predictions
    predictions.write.parquet(output_dir)
    return spark.read.parquet(output_dir)


@dataclass(frozen=True)
class LanguageModel:
    """N-gram model in which ``likelihoods[bucket, n]`` is the probability of a hash bucket in ``languages[n]``."""

    languages: list[str]
    likelihoods: np.ndarray


def train_language_model(
    documents: DataFrame, max_languages: int = 256
) -> LanguageModel:
    """Train a model from the n-gram counts of each full ``text`` per ``lang``, ignoring rows where either is null.

    The model takes 1 MB per language regardless of corpus size. Raises ``ValueError`` if there are more than
    ``max_languages`` languages.
    """
    labelled = documents.select("lang", "text").dropna()
    distinct_languages = (
        documents.select("lang").dropna().distinct().limit(max_languages + 1).collect()
    )
    if len(distinct_languages) > max_languages:
        raise ValueError(f"the documents name more than {max_languages} languages")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_lang = defaultdict(lambda: np.zeros(1 << BUCKET_BITS, np.int64))
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                np.add.at(counts_by_lang[lang], hash_ngrams(text.as_py()), 1)
        for lang, counts in counts_by_lang.items():
            buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(buckets)),
                    "bucket": buckets,
                    "ngrams": counts[buckets],
                }
            )

    totals = (
        labelled.mapInArrow(count_ngrams, "lang string, bucket long, ngrams long")
        .groupBy("lang", "bucket")
        .agg(F.sum("ngrams").alias("ngrams"))
        .toArrow()
    )
    languages = pc.unique(totals["lang"]).sort()
    probs = np.zeros((1 << BUCKET_BITS, len(languages)))
    probs[
        totals["bucket"].to_numpy(), pc.index_in(totals["lang"], languages).to_numpy()
    ] = totals["ngrams"].to_numpy()
    probs /= probs.sum(axis=0)
    background = (probs.sum(axis=1, keepdims=True) + 1 / len(probs)) / (
        len(languages) + 1
    )
    return LanguageModel(
        languages.to_pylist(),
        ((1 - SMOOTHING) * probs + SMOOTHING * background).astype(np.float32),
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the ``languages`` of each row and their ``proportions``, in descending order of proportion.

    Also returns ``doc_id``, the top language ``lang_pred`` and its proportion ``score``. Null texts, texts without
    letters, and all texts if the model has no languages, get ``und``, 0 and empty lists. Ties are broken by language
    name. Long texts are not truncated. Duplicate rows each get a prediction, other columns are ignored, and empty
    input returns no rows.
    """
    languages = model.languages
    likelihoods = documents.sparkSession.sparkContext.broadcast(model.likelihoods)

    def predict(doc_id: int | None, text: str | None) -> dict[str, object]:
        buckets, counts = np.unique(hash_ngrams(text or ""), return_counts=True)
        if not len(buckets) or not languages:
            return {
                "doc_id": doc_id,
                "lang_pred": UNDETERMINED_LANGUAGE,
                "score": 0.0,
                "languages": [],
                "proportions": [],
            }
        indices, proportions = infer_mixture(
            likelihoods.value.take(buckets, axis=0), counts
        )
        names = [languages[index] for index in indices]
        return {
            "doc_id": doc_id,
            "lang_pred": names[0],
            "score": proportions[0],
            "languages": names,
            "proportions": proportions,
        }

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                predict(doc_id.as_py(), text.as_py())
                for doc_id, text in zip(batch["doc_id"], batch["text"])
            ]
            yield pa.RecordBatch.from_pylist(rows, _PREDICTION_SCHEMA)

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(predict_batches, from_arrow_schema(_PREDICTION_SCHEMA))


def hash_ngrams(text: str) -> np.ndarray:
    """Return the hash buckets of all 2- to 4-grams of the lower-cased letters, with one space around each word."""
    characters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = np.char.isalpha(characters.view("U1"))
    follows_letter = np.concatenate([[True], is_letter[:-1]])
    characters = (characters * is_letter)[is_letter | follows_letter]
    multiplier = np.uint32(2654435761)
    hashes = (characters + np.uint32(1)) * multiplier
    buckets = []
    for length in range(2, MAX_NGRAM_LENGTH + 1):
        hashes = (hashes[:-1] + characters[length - 1 :]) * multiplier
        buckets.append(hashes >> (32 - BUCKET_BITS))
    return np.concatenate(buckets)


def infer_mixture(
    likelihoods: np.ndarray, counts: np.ndarray
) -> tuple[list[int], list[float]]:
    """Return the language indices and proportions of one document, in descending order of proportion.

    ``likelihoods`` has a row per distinct n-gram and a column per language. Greedy forward selection starts from the
    best single language, fits every mixture with one more language, and accepts the best while its gain exceeds the
    penalty. EM needs no iteration limit: every step above the tolerance increases the likelihood, which is bounded.
    """
    by_language = np.ascontiguousarray(likelihoods.T)
    total = int(counts.sum())
    frequencies = (counts / total).astype(np.float32)
    penalty = PENALTY_PER_LOG * math.log(total + 1) / total + PENALTY_PER_NGRAM
    one_hot = np.eye(len(by_language), dtype=np.float32)

    log_likelihoods = np.log(by_language) @ frequencies
    mixture = one_hot[log_likelihoods.argmax()]
    best_log_likelihood = log_likelihoods.max()
    while not mixture.all():
        previous = mixture
        candidates = 0.9 * mixture + 0.1 * one_hot[mixture == 0]
        while np.abs(candidates - previous).max() >= TOLERANCE:
            previous = candidates
            candidates = candidates * (
                (frequencies / (candidates @ by_language)) @ likelihoods
            )
        log_likelihoods = np.log(candidates @ by_language) @ frequencies
        if log_likelihoods.max() - best_log_likelihood <= penalty:
            break
        mixture = candidates[log_likelihoods.argmax()]
        best_log_likelihood = log_likelihoods.max()

    selected = np.argsort(-mixture, kind="stable")[: np.count_nonzero(mixture)]
    return (
        selected.tolist(),
        (mixture[selected].astype(float) / mixture.sum(dtype=float)).round(4).tolist(),
    )
