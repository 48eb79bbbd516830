"""A toxicity classifier regularised to be insensitive to the identity groups that a sentence mentions.

Abusive text often names a group, so a plain classifier learns to flag the identity term and rejects neutral mentions.
This one is trained with counterfactual logit pairing (Garg et al., 2019): the identity terms of labelled
sentences are swapped, and the squared change in log-odds is added to the loss of a logistic regression.
Features are binary indicators of words and word stems. A long text is scored by its most toxic passage, because weak
signals summed over a whole document would otherwise produce false positives.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringsieve.operators.components import ConvergenceError
from ringsieve.session import spool

TOXICITY_THRESHOLD = 0.3
PASSAGE_CHARS = 8_000
MIN_STEM_LENGTH = 3
MAX_STEM_LENGTH = 12
# Critical value of the G-test (likelihood-ratio test) at p = 0.001.
MIN_G_STATISTIC = 10.83
# A small L2 penalty spreads weight across correlated toxic terms, so that each also contributes on its own.
RIDGE_PENALTY = 0.01
TOLERANCE = 1e-3

# Groups of interchangeable terms. The first term of each group is a neutral baseline for the others.
IDENTITY_TERMS = (
    (
        "ordinary",
        "gay",
        "lesbian",
        "bisexual",
        "transgender",
        "queer",
        "homosexual",
        "heterosexual",
    ),
    (
        "ordinary",
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "ordinary",
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "latino",
        "mexican",
        "indian",
        "chinese",
    ),
    ("ordinary", "female", "male", "elderly", "disabled", "deaf", "blind", "autistic"),
    (
        "people",
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "people",
        "women",
        "men",
        "gays",
        "lesbians",
        "immigrants",
        "refugees",
        "asians",
        "africans",
        "arabs",
    ),
    ("person", "woman", "man", "girl", "boy", "immigrant", "refugee", "jew"),
)

_WORD_PATTERN = re.compile(r"\w+")
_PASSAGE_PATTERN = re.compile(rf".{{1,{PASSAGE_CHARS}}}\w*", re.DOTALL)
_SENTENCE_END_PATTERN = r"[.!?\n]"


def toxicity_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier without the labels of the 25% holdout set, then score every document for toxicity.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` for each row, including duplicates.
    Other columns are ignored, and an empty input returns no rows.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")

    model = train_toxicity_model(
        documents, labels.filter(~is_held_out(F.col("doc_id")))
    )
    scores = documents.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        model.score(F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int"))

    if output_dir is None:
        return scores
    scores.write.parquet(output_dir)
    return spark.read.parquet(output_dir)


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% holdout set used for evaluation; false for a null id."""
    return (F.crc32(doc_id.cast("string")) % 4).eqNullSafe(2)


def extract_text_features(text: str | None) -> set[str]:
    """Extract lower-cased words (``word$``), their stems (``wor``), and stems shared by several words (``wor+``)."""
    words = set(_WORD_PATTERN.findall((text or "").lower()))
    stems = Counter(
        [
            word[:length]
            for word in words
            for length in range(MIN_STEM_LENGTH, min(len(word), MAX_STEM_LENGTH + 1))
        ]
    )
    return {
        *stems,
        *[stem + "+" for stem, count in stems.items() if count > 1],
        *[word + "$" for word in words],
    }


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model with an intercept and per-feature weights, both in log-odds."""

    intercept: float
    weights: Mapping[str, float]

    def probability(self, text: str | None) -> float:
        """Return the probability that ``text`` is toxic. Null and empty texts are scored by the intercept alone.

        The whole text is split into passages. To correct for multiple comparisons, the odds of the highest-scoring
        passage are divided by the number of passages. Passages with identical features count as one comparison.
        """
        passages = _PASSAGE_PATTERN.findall(text or "") or [""]
        feature_sets = {
            frozenset(extract_text_features(passage) & self.weights.keys())
            for passage in passages
        }
        max_score = max(
            math.fsum(map(self.weights.get, features)) for features in feature_sets
        )
        log_odds = self.intercept + max_score - math.log(len(feature_sets))
        return 0.5 + 0.5 * math.tanh(log_odds / 2)

    def score(self, text: Column) -> Column:
        """Apply :meth:`probability` to a text column."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self.probability(text.as_py()) for text in texts], pa.float64()
            )

        return toxicity(text)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    pairing_weight: float = 2.0,
    sparsity: float = 20.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_training_rows: int = 20_000,
    max_sweeps: int = 50_000,
) -> ToxicityModel:
    """Fit the classifier to ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    At most ``max_training_rows`` labelled documents are sampled by a hash of their id. Feature extraction,
    counterfactual generation and feature selection run in Spark; the driver collects posting lists of the significant
    features instead of the texts. ``pairing_weight`` scales the counterfactual penalty. A feature's L1 penalty is
    ``sparsity`` divided by its G statistic, so weakly associated features shrink the most (adaptive lasso; Zou, 2006).

    Labels with a null id or value are ignored, and a document with conflicting labels is treated as toxic. Duplicate
    ids keep the lexicographically greatest text. If there are no labelled documents, every text scores close to 0.
    Raises :class:`ConvergenceError` if the fit has not converged after ``max_sweeps``.
    """
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_training_rows)
    )
    examples = spool(
        documents.select(
            F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
        )
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    label_table = examples.select("doc_id", "toxic").toArrow().sort_by("doc_id")
    doc_ids = label_table["doc_id"].to_numpy()
    targets = label_table["toxic"].to_numpy()
    if not len(doc_ids):
        return ToxicityModel(-20.0, {})

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, 128):
                chunk = batch.slice(offset, 128)
                features = [
                    list(extract_text_features(text))
                    for text in chunk["text"].to_pylist()
                ]
                yield chunk.drop_columns("text").append_column(
                    "features", pa.array(features, pa.list_(pa.string()))
                )

    occurrences = examples.mapInArrow(
        featurize_batches, "doc_id long, toxic int, features array<string>"
    ).select("doc_id", "toxic", F.explode("features").alias("feature"))
    postings = (
        occurrences.join(
            spool(
                _select_toxic_features(occurrences, len(targets), int(targets.sum()))
            ),
            "feature",
        )
        .groupBy("feature", "association")
        .agg(
            F.sort_array(F.collect_list("doc_id")).alias("doc_ids"),
            F.length("feature").alias("length"),
        )
        .toArrow()
        .sort_by(
            [
                ("association", "descending"),
                ("length", "descending"),
                ("feature", "ascending"),
            ]
        )
    )
    vocabulary = postings["feature"].to_pylist()
    l1_penalties = sparsity / postings["association"].to_numpy()
    rows_by_feature = [
        np.searchsorted(doc_ids, ids.values.to_numpy()) for ids in postings["doc_ids"]
    ]
    pairing_matrix = [
        (columns, pairing_weight * values)
        for columns, values in _build_pairing_matrix(
            examples, vocabulary, identity_terms
        )
    ]
    intercept, weights = _coordinate_descent(
        rows_by_feature, targets, pairing_matrix, l1_penalties, max_sweeps
    )
    return ToxicityModel(
        intercept, {name: weight for name, weight in zip(vocabulary, weights) if weight}
    )


def generate_counterfactuals(
    sentence: str, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> list[str]:
    """Return a normalised copy of ``sentence`` for each swap of one identity term with another from its group."""
    words = _WORD_PATTERN.findall(sentence.lower())
    unique_words = set(words)
    return [
        " ".join(substitute if word == term else word for word in words)
        for terms in identity_terms
        for term in terms[1:]
        if term in unique_words
        for substitute in terms
        if substitute != term
    ]


def _select_toxic_features(
    occurrences: DataFrame, num_examples: int, num_toxic: int
) -> DataFrame:
    """Return each ``feature`` significantly more frequent in toxic examples, with its G statistic as ``association``."""
    counts = occurrences.groupBy("feature").agg(
        F.count("*").alias("rows"), F.sum("toxic").alias("toxic_rows")
    )
    doc_freq = F.col("rows")
    toxic_doc_freq = F.col("toxic_rows")
    base_rate = num_toxic / num_examples
    contingency_cells = [
        (toxic_doc_freq, doc_freq * base_rate),
        (doc_freq - toxic_doc_freq, doc_freq * (1 - base_rate)),
        (num_toxic - toxic_doc_freq, (num_examples - doc_freq) * base_rate),
        (
            num_examples - num_toxic - doc_freq + toxic_doc_freq,
            (num_examples - doc_freq) * (1 - base_rate),
        ),
    ]
    g_statistic = 2 * sum(
        F.when(obs > 0, obs * F.log(obs / exp)).otherwise(0.0)
        for obs, exp in contingency_cells
    )
    return (
        counts.filter(toxic_doc_freq > doc_freq * base_rate)
        .select("feature", g_statistic.alias("association"))
        .filter(F.col("association") >= MIN_G_STATISTIC)
    )


def _build_pairing_matrix(
    examples: DataFrame, vocabulary: list[str], identity_terms: Sequence[Sequence[str]]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build ``M`` such that ``w @ M @ w`` sums each sentence's mean squared log-odds change across counterfactuals.

    A swap only affects identity-term features, so ``M`` is sparse and each row is returned as (column indices, values).
    """
    feature_index = {name: index for index, name in enumerate(vocabulary)}

    def compute_partial_matrix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrix = Counter()
        for batch in batches:
            for sentence in batch["sentence"].to_pylist():
                original_features = (
                    extract_text_features(sentence) & feature_index.keys()
                )
                variants = generate_counterfactuals(sentence, identity_terms)
                for variant in variants:
                    changed_features = original_features ^ (
                        extract_text_features(variant) & feature_index.keys()
                    )
                    for feature_a, feature_b in product(changed_features, repeat=2):
                        sign = (
                            1
                            if (feature_a in original_features)
                            == (feature_b in original_features)
                            else -1
                        )
                        matrix[
                            feature_index[feature_a], feature_index[feature_b]
                        ] += sign / len(variants)
        row, column = np.array(list(matrix), np.int64).reshape(-1, 2).T
        yield pa.record_batch(
            {"row": row, "column": column, "value": np.fromiter(matrix.values(), float)}
        )

    identity_pattern = "|".join(
        re.escape(term) for terms in identity_terms for term in terms[1:]
    )
    entries = (
        examples.select(
            F.explode(F.split(F.lower("text"), _SENTENCE_END_PATTERN)).alias("sentence")
        )
        .filter(F.col("sentence").rlike(rf"\b(?:{identity_pattern})\b"))
        .mapInArrow(compute_partial_matrix, "row long, column long, value double")
        .groupBy("row", "column")
        .agg(F.round(F.sum("value"), 9).alias("value"))
        .toArrow()
        .sort_by([("row", "ascending"), ("column", "ascending")])
    )
    rows, columns, values = (column.to_numpy() for column in entries.columns)
    row_offsets = np.searchsorted(rows, np.arange(len(vocabulary) + 1))
    return [
        (columns[start:end], values[start:end]) for start, end in pairwise(row_offsets)
    ]


def _coordinate_descent(
    rows_by_feature: list[np.ndarray],
    targets: np.ndarray,
    pairing_matrix: list[tuple[np.ndarray, np.ndarray]],
    l1_penalties: np.ndarray,
    max_sweeps: int,
) -> tuple[float, list[float]]:
    """Minimise log loss + ``l1_penalties @ w`` + ``w @ pairing_matrix @ w`` over ``w >= 0`` with damped Newton steps.

    Weights are non-negative so that benign words cannot offset a toxic one. Most sweeps update only the active set
    (non-zero weights); the fit converges when a full sweep changes every parameter by less than the tolerance.
    """
    weights = np.zeros(len(rows_by_feature))
    intercept = math.log((targets.sum() + 0.5) / (len(targets) - targets.sum() + 0.5))
    log_odds = np.full(len(targets), intercept)

    def compute_derivatives(rows: np.ndarray | slice) -> tuple[float, float]:
        probability = 0.5 + 0.5 * np.tanh(log_odds[rows] / 2)
        return (probability - targets[rows]).sum(), probability @ (
            1 - probability
        ) + 0.1

    is_full_sweep = True
    for _ in range(max_sweeps):
        previous_weights = weights.copy()
        for feature in (
            range(len(weights)) if is_full_sweep else np.flatnonzero(weights)
        ):
            rows, (columns, values) = rows_by_feature[feature], pairing_matrix[feature]
            gradient, hessian = compute_derivatives(rows)
            gradient += l1_penalties[feature] + 2 * (
                RIDGE_PENALTY * weights[feature] + values @ weights[columns]
            )
            hessian += 2 * (RIDGE_PENALTY + values @ (columns == feature))
            step = max(min(-gradient / hessian, 1.0), -1.0, -weights[feature])
            weights[feature] += step
            log_odds[rows] += step
        gradient, hessian = compute_derivatives(slice(None))
        step = max(min(-gradient / hessian, 1.0), -1.0)
        intercept += step
        log_odds += step
        has_converged = (
            np.abs(weights - previous_weights).max(initial=abs(step)) < TOLERANCE
        )
        if has_converged and is_full_sweep:
            return float(intercept), weights.tolist()
        is_full_sweep = has_converged
    raise ConvergenceError(
        f"the toxicity weights were still moving after {max_sweeps} sweeps"
    )
