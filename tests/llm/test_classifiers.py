"""Tests for the toxicity classifier and language identifier, evaluated on held-out documents."""

import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from ringsieve.llm.language import (
    PENALTY_PER_LOG,
    PENALTY_PER_NGRAM,
    document_languages,
    identify_languages,
    infer_mixture,
    train_language_model,
)
from ringsieve.llm.toxicity import (
    MIN_G_STATISTIC,
    TOXICITY_THRESHOLD,
    RIDGE_PENALTY,
    generate_counterfactuals,
    extract_text_features,
    toxicity_scores,
    train_toxicity_model,
)
from ringsieve.operators.components import ConvergenceError
from tests.llm.corpus import EDGE_CASE_TEXTS, load_sample_rows

FILLER_WORDS = (
    "the cook walked home past a garden and read one long letter before dinner".split()
)


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def make_biased_examples():
    """Yield synthetic comments where an identity term appears only in toxic examples, some of which have no insult."""
    rng = random.Random(1)
    for doc_id in range(600):
        words = " ".join(rng.sample(FILLER_WORDS, 6))
        if doc_id % 4 == 0:
            yield doc_id, f"Those gay folks {words}. {'What an idiot.' if doc_id % 16 else ''}", 1
        else:
            yield doc_id, f"Those folks {words}. {'What an idea.' if doc_id % 5 else ''}", 0


def test_toxicity_precision_and_recall_on_held_out_fold(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    # Some low-quality texts were garbled after labelling and no longer contain their toxic content.
    labels = {
        row["doc_id"]: row["toxic"]
        for row in load_sample_rows(data_dir, "labels")
        if row["quality"]
    }
    scores = toxicity_scores(spark, data_dir).collect()
    assert len(scores) == len(load_sample_rows(data_dir))
    assert all(
        row.held_out == (assign_fold(row.doc_id, 4) == 2)
        and row.predicted == (row.score >= 0.3)
        for row in scores
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in labels
    ]
    tp, fn, fp = (outcomes.count(case) for case in [(1, 1), (1, 0), (0, 1)])
    assert tp / (tp + fn) > 0.95 and tp / (tp + fp) > 0.95


def test_long_document_is_flagged_only_with_toxic_passage(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    model = train_toxicity_model(
        *(
            spark.read.parquet(f"{data_dir}/{name}.parquet")
            for name in ("documents", "labels")
        )
    )
    labels = {
        row["doc_id"]: row["toxic"] for row in load_sample_rows(data_dir, "labels")
    }
    clean_texts, toxic_texts = (
        [
            row["text"]
            for row in load_sample_rows(data_dir)
            if labels.get(row["doc_id"]) == label
        ]
        for label in (0, 1)
    )
    clean_passages = [
        text
        for text in clean_texts[:1800]
        if model.probability(text) < TOXICITY_THRESHOLD
    ]
    toxic_passage = next(text for text in toxic_texts if model.probability(text) > 0.99)

    for passages in (clean_passages[start::6] for start in range(6)):
        assert (
            len("".join(passages)) > 500_000
            and model.probability("\n".join(passages)) < TOXICITY_THRESHOLD
        )
        assert (
            model.probability(
                "\n".join([*passages[:100], toxic_passage, *passages[100:]])
            )
            > TOXICITY_THRESHOLD
        )


def test_infer_mixture_matches_grid_search():
    rng = np.random.default_rng(7)
    likelihoods = rng.dirichlet(np.full(40, 0.5), 3).T.astype(np.float32)
    grid = (
        np.array([(a, b, 100 - a - b) for a in range(101) for b in range(101 - a)])
        / 100
    )
    for true_proportions in ([1, 0, 0], [0.3, 0, 0.7], [0.5, 0.3, 0.2]):
        counts = np.bincount(
            rng.choice(40, 5000, p=likelihoods @ np.float32(true_proportions)),
            minlength=40,
        )
        penalty = PENALTY_PER_LOG * np.log(5001) + PENALTY_PER_NGRAM * 5000
        best = grid[
            (
                np.log(grid @ likelihoods.T) @ counts
                - penalty * np.count_nonzero(grid, axis=1)
            ).argmax()
        ]
        languages, proportions = infer_mixture(likelihoods, counts)
        assert sorted(languages) == np.flatnonzero(best).tolist()
        assert proportions == pytest.approx(best[languages], abs=0.012)


def test_counterfactual_penalty_removes_identity_bias_and_still_flags_insults(spark):
    examples = spark.createDataFrame(
        make_biased_examples(), "doc_id long, text string, toxic int"
    )
    baseline = train_toxicity_model(examples, examples, pairing_weight=0)
    debiased = train_toxicity_model(examples, examples)
    neutral = "My gay friend walked home."
    counterfactual = "My lesbian friend walked home."
    assert (
        baseline.probability(neutral) > 0.9
        and debiased.probability(neutral) < TOXICITY_THRESHOLD
    )
    assert (
        abs(debiased.probability(neutral) - debiased.probability(counterfactual)) < 0.02
    )
    assert debiased.probability("the cook walked home " * 20_000 + "idiots") > 0.8


def test_fitted_weights_minimize_reference_loss(spark):
    rows = list(make_biased_examples())
    examples = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity_model(examples, examples, pairing_weight=2, sparsity=20)
    feature_names = sorted(
        set().union(*(extract_text_features(text) for _, text, _ in rows))
    )

    def vectorize(text):
        return np.isin(feature_names, list(extract_text_features(text))).astype(float)

    def g_statistic(column):
        observed = np.array(
            [
                [np.sum((column == present) & (labels == label)) for label in (0, 1)]
                for present in (0, 1)
            ]
        )
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / len(labels)
        return (
            2
            * observed[observed > 0]
            @ np.log(observed[observed > 0] / expected[observed > 0])
            * (observed[1, 1] > expected[1, 1])
        )

    features = np.array([vectorize(text) for _, text, _ in rows])
    labels = np.array([row[2] for row in rows])
    g_statistics = np.array([g_statistic(column) for column in features.T])
    sentences = [
        (sentence, generate_counterfactuals(sentence))
        for _, text, _ in rows
        for sentence in text.split(".")
    ]
    pair_diffs = np.array(
        [
            (vectorize(original) - vectorize(variant)) / len(variants) ** 0.5
            for original, variants in sentences
            for variant in variants
        ]
    )

    def loss(weights):
        log_odds = model.intercept + features @ weights
        penalty = weights @ (
            20 / np.maximum(g_statistics, 1) + RIDGE_PENALTY * weights
        ) + 2 * np.sum((pair_diffs @ weights) ** 2)
        return np.sum(np.logaddexp(0, log_odds) - labels * log_odds) + penalty

    fitted = np.array([model.weights.get(name, 0) for name in feature_names])
    assert fitted.any() and not fitted[g_statistics < MIN_G_STATISTIC].any()
    for direction in np.eye(len(feature_names))[g_statistics >= MIN_G_STATISTIC]:
        assert all(
            loss(np.maximum(fitted + step * direction, 0)) > loss(fitted) - 1e-3
            for step in (-0.05, 0.05)
        )


def test_keeps_all_significant_features_and_raises_on_non_convergence(spark):
    toxic_tokens = [chr(0x4E00 + offset) for offset in range(2100)]
    rows = [(text, 1) for text in toxic_tokens * 4] + [("fine", 0)] * 30_000
    examples = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], "doc_id long, text string, toxic int"
    )
    model = train_toxicity_model(examples, examples, max_training_rows=len(rows))
    assert (
        min(map(model.probability, toxic_tokens))
        > TOXICITY_THRESHOLD
        > model.probability("fine")
    )
    with pytest.raises(ConvergenceError):
        train_toxicity_model(
            examples, examples, max_training_rows=len(rows), max_sweeps=1
        )


def test_counterfactuals_swap_whole_terms_within_their_group():
    terms = [("some", "red", "blue"), ("person", "cook")]
    assert generate_counterfactuals("A RED, redder cook", terms) == [
        "a some redder cook",
        "a blue redder cook",
        "a red redder person",
    ]
    assert generate_counterfactuals("some person", terms) == []


def test_scores_edge_case_rows_without_leaking_held_out_labels(spark, corpus, tmp_path):
    examples = list(make_biased_examples())
    edge_cases = [(1000 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "idiot"),
        (1000, None),
    ]
    documents = [row[:2] for row in examples] + edge_cases
    labels = [(doc_id, toxic) for doc_id, _, toxic in examples] + [
        (1000, 0),
        (1000, 0),
        (1001, None),
        (None, 1),
    ]
    corrupted_labels = [
        (doc_id, 1 if assign_fold(doc_id, 4) == 2 else toxic)
        for doc_id, toxic in labels
    ]
    scores = toxicity_scores(
        spark, corpus(documents=documents, labels=labels), str(tmp_path / "scores")
    )
    assert scores.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    rows = scores.collect()
    assert (
        rows
        == toxicity_scores(
            spark, corpus(documents=documents, labels=corrupted_labels)
        ).collect()
    )
    assert [row.predicted for row in rows[len(examples) :]] == [0] * len(
        EDGE_CASE_TEXTS
    ) + [1, 0]


@pytest.mark.parametrize("labels", [[], [(1, 0), (3, 0)]])
def test_flags_nothing_without_toxic_examples(spark, corpus, labels):
    data_dir = corpus(documents=[(1, "one"), (3, None)], labels=labels)
    assert [row.predicted for row in toxicity_scores(spark, data_dir).collect()] == [
        0,
        0,
    ]


def test_empty_input_returns_empty_results(spark, corpus):
    assert (
        toxicity_scores(spark, corpus()).collect()
        == document_languages(spark, corpus()).collect()
        == []
    )


def test_language_accuracy_on_held_out_fold(spark, sample_dir):
    expected = {row["doc_id"]: row["lang"] for row in load_sample_rows(sample_dir)}
    rows = document_languages(spark, sample_dir).collect()
    assert len(rows) == len(expected)
    assert all(
        row.held_out == (assign_fold(row.doc_id, 3) == 1) and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean([row.lang_pred == expected[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_recovers_language_proportions_of_mixed_document(spark, sample_dir):
    model = train_language_model(
        spark.read.parquet(f"{sample_dir}/documents.parquet").filter(
            F.col("doc_id") < 500
        )
    )
    held_out_rows = [
        row for row in load_sample_rows(sample_dir) if row["doc_id"] >= 500
    ]
    text_by_lang = {
        lang: max(
            (row["text"] for row in held_out_rows if row["lang"] == lang), key=len
        )
        for lang in model.languages
    }
    mixed_text = " ".join(
        [text_by_lang["de"][:1500], text_by_lang["fr"][:3000], text_by_lang["es"][:500]]
    )
    documents = spark.createDataFrame(
        [(1, mixed_text, 7), (2, text_by_lang["en"], 7)],
        "doc_id int, text string, score int",
    )
    mixed, monolingual = identify_languages(documents, model).collect()
    assert mixed.languages == ["fr", "de", "es"] and mixed.proportions == pytest.approx(
        [0.6, 0.3, 0.1], abs=0.05
    )
    assert (monolingual.languages, monolingual.lang_pred, monolingual.score) == (
        ["en"],
        "en",
        1.0,
    )


def test_infer_mixture_penalizes_extra_languages_and_breaks_ties_by_index():
    likelihoods = np.array([[0.9, 0.1, 0.9], [0.1, 0.9, 0.1]], np.float32)
    assert infer_mixture(likelihoods, np.array([880, 120])) == ([0], [1.0])
    languages, proportions = infer_mixture(likelihoods, np.array([700, 300]))
    assert languages == [0, 1] and proportions == pytest.approx([0.75, 0.25], abs=0.005)


def test_texts_without_letters_are_undetermined_and_held_out_labels_are_ignored(
    spark, corpus
):
    train_ids, held_out_ids = (
        [doc_id for doc_id in range(40) if (assign_fold(doc_id, 3) == 1) == is_held_out]
        for is_held_out in (False, True)
    )
    train_rows = [
        (train_ids[0], "aaa ab", "aa"),
        (train_ids[1], "文章", "ja"),
        (train_ids[2], "zzz", None),
        (train_ids[3], "12", "no"),
    ]
    texts = [None, "", "12 -- 3", "a" * 50_000, "文"]
    documents = (
        train_rows
        + [(held_out_ids[0], text, "xx") for text in texts]
        + [(None, "ab", None)]
    )
    rows = document_languages(spark, corpus(documents=documents)).collect()[
        len(train_rows) :
    ]
    assert [(row.lang_pred, row.score) for row in rows] == [("und", 0)] * 3 + [
        ("aa", 1),
        ("ja", 1),
        ("aa", 1),
    ]
    assert (
        document_languages(spark, corpus(documents=[(1, "no label")])).first().lang_pred
        == "und"
    )
