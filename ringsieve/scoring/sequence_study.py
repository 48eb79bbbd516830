"""Ablation study of order-sequence features, using soft-label models trained after removing target leakage."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringsieve.behavior.sequence import all_features
from ringsieve.columns import RISK_TIERS
from ringsieve.extracts.profile import load_screened_profile
from ringsieve.gangs.identity import HIGH_RISK_GANG_NODES, load_identity_graph
from ringsieve.models.common import ModelError, score_quantile
from ringsieve.models.isolation import IsolationForest
from ringsieve.models.metrics import ranking_metrics, strongest_correlations
from ringsieve.models.shapley import read_nodes
from ringsieve.operators.joins import lookup
from ringsieve.operators.ordering import add_row_numbers
from ringsieve.operators.sampling import (
    repartition_deterministically,
    stratified_holdout,
)
from ringsieve.scoring.features import FILL_WITH_MEDIAN, FeatureList
from ringsieve.scoring.rules import (
    SOFT_LABEL_INPUTS,
    SOFT_LABEL_THRESHOLD,
    add_rules_and_labels,
)
from ringsieve.scoring.supervised import BOOSTED_DEPTHS
from ringsieve.scoring.tiers import risk_level, scored_devices
from ringsieve.session import run_concurrently, materialize, run_concurrently_as_list
from ringsieve.settings import DEFAULT_SETTINGS, Settings
from ringsieve.sources.store import OutputStore

REGRESSORS = ("boost", "leaf", "forest")
LEAKAGE_CORRELATION_THRESHOLD = 0.7
HOLDOUT_PERCENT = 30
LEARNING_RATE = 0.1
TOP_FEATURES = 20
TOP_PER_MILLES = [1, 10]

BASE_FEATURES = [
    "refund_rate",
    "comp_amount_rate",
    "flight_total_order_cnt",
    "flight_pay_ok_order_cnt",
    "flight_pay_ok_order_amount",
    "flight_distinct_username_cnt",
    "flight_distinct_mobile_cnt",
    "flight_distinct_email_cnt",
    "flight_distinct_ip_cnt",
    "flight_uid_distinct_passenger_mobile_cnt",
    "flight_avg_discount",
    "flight_min_discount",
    "flight_night_order_cnt",
    "flight_weekend_order_cnt",
    "flight_max_order_amount",
    "flight_intercept_cnt",
    "flight_refund_order_cnt",
    "flight_cancel_order_cnt",
    "flight_comp_total_amount",
    "flight_refund_amount",
    "flight_distinct_user_id_cnt",
    "flight_distinct_pay_tool_cnt",
    "flight_uid_distinct_card_num_cnt",
    "flight_scalper_cnt",
]


@dataclass(frozen=True)
class StudyInputs:
    """Shared experiment inputs: the leakage report, two feature sets without the leaky features, and their vectors.

    The ``base`` set contains only profile features; ``sequence`` adds the sequence features.
    ``vectors`` holds each device's labels and one array column per feature set.
    """

    leakage: DataFrame
    feature_sets: dict[str, FeatureList]
    vectors: DataFrame


def leaky_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect features that leak the rule-based labels, based on their correlation with the label inputs."""
    return _detect_leakage(
        _load_study_devices(
            spark, data_dir, load_screened_profile(spark, data_dir, settings)
        )
    )


def _load_study_devices(
    spark: SparkSession, data_dir: str, profile: DataFrame
) -> DataFrame:
    devices = materialize(add_rules_and_labels(profile))
    sequence_features = all_features(spark, data_dir, devices.select("device_id"))
    # Use the uncorrected refund rate, since the corrected one depends on a label input.
    return materialize(
        devices.withColumn(
            "refund_rate",
            F.try_divide("flight_refund_order_cnt", "flight_total_order_cnt"),
        )
        .join(sequence_features, "device_id", "left")
        .select(
            "device_id",
            "soft_label",
            "soft_rule_cnt",
            "trainable",
            *dict.fromkeys(BASE_FEATURES + SOFT_LABEL_INPUTS),
            *(
                F.coalesce(F.col(name).cast("double"), F.lit(0)).alias(name)
                for name in sequence_features.columns[1:]
            ),
        )
    )


def _detect_leakage(devices: DataFrame) -> DataFrame:
    features = BASE_FEATURES + [
        name for name in devices.columns if name.startswith("detail_")
    ]
    is_correlated = F.coalesce(
        F.col("max_abs_corr") > LEAKAGE_CORRELATION_THRESHOLD, F.lit(False)
    )
    return strongest_correlations(devices, features, SOFT_LABEL_INPUTS).select(
        "feature",
        F.when(F.col("feature").isin(BASE_FEATURES), "base")
        .otherwise("sequence")
        .alias("feature_group"),
        "max_abs_corr",
        (F.col("feature").isin(SOFT_LABEL_INPUTS) | is_correlated).alias("is_leaky"),
    )


def _prepare_study(
    spark: SparkSession, data_dir: str, profile: DataFrame
) -> StudyInputs:
    devices = _load_study_devices(spark, data_dir, profile)
    leakage = materialize(_detect_leakage(devices))
    non_leaky_features = sorted(
        row.feature for row in leakage.filter(~F.col("is_leaky")).collect()
    )
    fill_values = FeatureList.fit(
        devices, dict.fromkeys(non_leaky_features, FILL_WITH_MEDIAN)
    ).fills
    feature_sets = {
        "base": FeatureList(
            {
                name: value
                for name, value in fill_values.items()
                if name in BASE_FEATURES
            }
        ),
        "sequence": FeatureList(fill_values),
    }
    # Round to single precision to mask differences caused by floating-point summation order in the features.
    vector_cols = [
        features.vector().cast("array<float>").cast("array<double>").alias(name)
        for name, features in feature_sets.items()
    ]
    return StudyInputs(
        leakage,
        feature_sets,
        materialize(
            devices.select(
                "device_id", "soft_label", "soft_rule_cnt", "trainable", *vector_cols
            )
        ),
    )


def feature_ablation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare four models with and without the sequence features, after removing leaky features.

    The regressors are evaluated on the holdout set. The isolation forest is unsupervised, so it is evaluated
    on all trainable devices.
    """
    study = _prepare_study(
        spark, data_dir, load_screened_profile(spark, data_dir, settings)
    )

    is_positive = F.col("soft_label") >= SOFT_LABEL_THRESHOLD
    labels = study.vectors.filter(F.col("trainable")).select(
        "device_id", is_positive.alias("positive")
    )
    split = stratified_holdout(
        labels, "device_id", "positive", HOLDOUT_PERCENT, settings.seed
    )
    trainable = materialize(study.vectors.join(split, "device_id"))
    scored = _fit_and_score(
        study,
        trainable,
        trainable.filter(~F.col("held_out")),
        list(study.feature_sets),
        settings,
    )

    def evaluate(df: DataFrame, models: Sequence[str]) -> DataFrame:
        return ranking_metrics(
            df,
            is_positive,
            [f"{model}_{name}" for model in models for name in study.feature_sets],
        )

    base_cnt, sequence_cnt = (
        len(features.names) for features in study.feature_sets.values()
    )
    feature_set = F.substring_index("score_name", "_", -1)
    comparison = materialize(
        evaluate(scored.filter(F.col("held_out")), REGRESSORS)
        .unionByName(evaluate(scored, ["isolation"]))
        .select(
            F.substring_index("score_name", "_", 1).alias("model"),
            feature_set.alias("feature_set"),
            F.when(feature_set == "base", base_cnt)
            .otherwise(sequence_cnt)
            .cast("long")
            .alias("feature_cnt"),
            (F.col("positive_cnt") + F.col("negative_cnt")).alias("eval_cnt"),
            F.col("positive_cnt").alias("eval_positive_cnt"),
            "roc_auc",
            "average_precision",
        )
    )

    reports = {
        "removed_features": study.leakage.filter(F.col("is_leaky")),
        "feature_ablation": comparison,
    }
    OutputStore(spark, settings.output_dir).report(settings.as_of, reports)
    return comparison


def sequence_model_tiers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rescore devices and assign risk tiers using soft-label models that include the sequence features."""
    return _assign_tiers(
        _prepare_study(
            spark, data_dir, load_screened_profile(spark, data_dir, settings)
        ),
        settings,
    )


def _assign_tiers(study: StudyInputs, settings: Settings) -> DataFrame:
    """Return each device's four model scores on the full feature set, vote count, tier and blended ``final_score``."""
    trainable = study.vectors.filter(F.col("trainable"))
    scored = _fit_and_score(
        study, study.vectors, trainable, ["sequence"], settings
    ).select(
        "device_id",
        "soft_label",
        "soft_rule_cnt",
        *(F.col(f"{name}_sequence").alias(f"{name}_score") for name in REGRESSORS),
        F.col("isolation_sequence").alias("iso_score"),
    )
    min_score, max_score = scored.agg(F.min("iso_score"), F.max("iso_score")).first()
    votes = [F.col(f"{name}_score") > 0.5 for name in REGRESSORS]
    votes.append(F.col("iso_score") > score_quantile(scored, "iso_score", 0.95))
    return (
        scored.withColumn("seq_vote", sum(vote.cast("int") for vote in votes))
        .withColumn(
            "seq_risk_level",
            risk_level(F.col("seq_vote"), F.col("soft_rule_cnt"), high=3, medium=2),
        )
        .withColumn(
            "final_score",
            (
                F.col("boost_score")
                + (F.col("iso_score") - min_score) / (max_score - min_score + 1e-12)
            )
            / 2,
        )
    )


def sequence_feature_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank features by their share of the total squared error reduction in the soft-label GBT regressor."""
    study = _prepare_study(
        spark, data_dir, load_screened_profile(spark, data_dir, settings)
    )
    store = OutputStore(spark, settings.output_dir)
    model_path = store.snapshot("models/soft_label_boost", settings.as_of).next_folder()
    train_df = _build_training_set(
        study.vectors.filter(F.col("trainable")), ["sequence"], settings
    )
    _build_regressor("boost", "sequence", settings).fit(train_df).save(model_path)

    # The first tree fits the label with weight 1. Later trees fit twice the residual and are shrunk by the learning rate.
    gain_scale = F.when(F.col("tree") == 0, 1.0).otherwise(
        LEARNING_RATE * (1 - LEARNING_RATE)
    )
    error_reductions = materialize(
        read_nodes(spark, model_path)
        .filter(F.col("feature") >= 0)
        .groupBy(F.col("feature").alias("slot"))
        .agg(F.sum(F.col("gain") * F.col("weight") * gain_scale).alias("reduction"))
    )
    total_reduction = error_reductions.agg(F.sum("reduction")).first()[0] or 1.0
    importances = (
        study.feature_sets["sequence"]
        .to_frame(spark)
        .join(study.leakage, "feature")
        .join(error_reductions, "slot", "left")
        .select(
            "feature",
            "feature_group",
            (F.coalesce("reduction", F.lit(0)) / total_reduction).alias("importance"),
        )
    )
    rank = F.col("importance_rank")
    ranked = add_row_numbers(
        importances, [F.desc("importance"), "feature"], "importance_rank"
    ).withColumns(
        {
            "importance_rank": rank.cast("int"),
            f"in_top_{TOP_FEATURES}": rank <= TOP_FEATURES,
        }
    )
    return store.snapshot("sequence_feature_importance", settings.as_of).write(ranked)


def tier_migration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report which devices would change tier if the sequence models replaced the six-model voting ensemble."""
    profile = materialize(load_screened_profile(spark, data_dir, settings))
    baseline_tiers, sequence_tiers = run_concurrently_as_list(
        spark,
        lambda: scored_devices(spark, data_dir, settings, profile),
        lambda: _assign_tiers(_prepare_study(spark, data_dir, profile), settings),
    )

    old_tier = F.col("old_risk_level")
    new_tier = F.col("seq_risk_level")
    comparison = materialize(
        baseline_tiers.select(
            "device_id",
            "rule_hit_cnt",
            "vote_anomaly_cnt",
            F.col("risk_level").alias("old_risk_level"),
        )
        .join(
            sequence_tiers.select(
                "device_id", "soft_rule_cnt", "seq_vote", "seq_risk_level"
            ),
            "device_id",
        )
        .withColumn("changed", old_tier != new_tier)
    )
    transition_counts = comparison.groupBy(old_tier, new_tier).agg(
        F.count("*").alias("cell_device_cnt")
    )
    migration = lookup(
        comparison, transition_counts, ["old_risk_level", "seq_risk_level"]
    ).select(*comparison.columns, "cell_device_cnt")

    store = OutputStore(spark, settings.output_dir)
    stored = store.snapshot("tier_migration", settings.as_of).write(migration)
    matrix = stored.groupBy(old_tier).agg(
        *(F.count_if(new_tier == tier).alias(f"to_{tier}") for tier in RISK_TIERS)
    )
    medium_to_high_cnt = F.count_if((old_tier == "medium") & (new_tier == "high"))
    totals = stored.agg(
        F.count_if("changed").alias("changed_cnt"),
        medium_to_high_cnt.alias("medium_to_high_cnt"),
    )
    store.report(
        settings.as_of,
        {"tier_migration_matrix": matrix, "tier_migration_totals": totals},
    )
    return stored


def marker_enrichment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Evaluate ``final_score`` by the lift of known business risk markers among the top-scoring devices.

    The scalper marker is also a label input, so only the other two markers provide independent validation.
    """
    profile = materialize(load_screened_profile(spark, data_dir, settings))
    scored, graph = run_concurrently_as_list(
        spark,
        lambda: _assign_tiers(_prepare_study(spark, data_dir, profile), settings),
        lambda: load_identity_graph(spark, data_dir, settings, profile),
    )
    gang_devices = graph.nodes.filter(
        (F.col("node_type") == "device")
        & (F.col("component_size") >= HIGH_RISK_GANG_NODES)
    )
    marker_lift = enrichment(
        scored, profile, gang_devices.select(F.col("node").alias("device_id"))
    )
    return (
        OutputStore(spark, settings.output_dir)
        .snapshot("marker_enrichment", settings.as_of)
        .write(marker_lift)
    )


def enrichment(
    tiers: DataFrame, profile: DataFrame, gang_members: DataFrame
) -> DataFrame:
    """Compute each marker's lift: its rate among the top devices by ``final_score`` divided by its base rate."""
    ranked = add_row_numbers(
        tiers.select("device_id", "final_score"),
        [F.desc("final_score"), "device_id"],
        "place",
    )
    top_cnt = F.greatest(
        F.floor(F.col("top_per_mille").cast("long") * ranked.count() / 1000), F.lit(1)
    )
    return (
        ranked.join(profile, "device_id", "left")
        .join(
            gang_members.select("device_id", F.lit(True).alias("gang_member")),
            "device_id",
            "left",
        )
        .withColumns(
            {
                "intercepted": F.col("flight_intercept_cnt") >= 1,
                "scalper": F.col("flight_scalper_cnt") >= 1,
            }
        )
        .unpivot("place", ["intercepted", "scalper", "gang_member"], "marker", "marked")
        .withColumn("top_per_mille", F.explode(F.lit(TOP_PER_MILLES)))
        .withColumn("top_cnt", top_cnt)
        .groupBy("marker", "top_per_mille", "top_cnt")
        .agg(
            (F.count_if("marked") / F.count("*")).alias("base_rate"),
            F.count_if(F.col("marked") & (F.col("place") <= F.col("top_cnt"))).alias(
                "top_marked_cnt"
            ),
        )
        .withColumn("top_rate", F.col("top_marked_cnt") / F.col("top_cnt"))
        .withColumn("enrichment", F.try_divide("top_rate", "base_rate"))
    )


def _build_training_set(
    devices: DataFrame, feature_sets: Sequence[str], settings: Settings
) -> DataFrame:
    train_df = repartition_deterministically(
        devices, "device_id", settings.training_partitions
    )
    if train_df.isEmpty():
        raise ModelError("the regressors need at least one trainable device")
    return train_df.withColumns(
        {f"{name}_input": array_to_vector(name) for name in feature_sets}
    )


def _build_regressor(name: str, feature_set: str, settings: Settings) -> Estimator:
    common_params = {
        "featuresCol": f"{feature_set}_input",
        "labelCol": "soft_label",
        "predictionCol": f"{name}_{feature_set}",
        "seed": settings.seed,
    }
    if name == "forest":
        return RandomForestRegressor(
            numTrees=settings.sizes.forest_regressor_trees, maxDepth=8, **common_params
        )
    num_trees = settings.sizes.boosted_regressor_trees
    return GBTRegressor(
        maxIter=num_trees,
        maxDepth=BOOSTED_DEPTHS[name],
        stepSize=LEARNING_RATE,
        **common_params,
    )


def _fit_and_score(
    study: StudyInputs,
    devices: DataFrame,
    examples: DataFrame,
    feature_sets: Sequence[str],
    settings: Settings,
) -> DataFrame:
    """Fit all models concurrently and add their ``<model>_<feature set>`` scores, clipped to [0, 1], to ``devices``.

    The regressors are trained on ``examples`` and the isolation forests on all of ``study.vectors``.
    """
    train_df = _build_training_set(examples, feature_sets, settings)
    fit_tasks = {}
    for feature_set in feature_sets:
        fit_tasks |= {
            (name, feature_set): partial(
                _build_regressor(name, feature_set, settings).fit, train_df
            )
            for name in REGRESSORS
        }
        fit_tasks["isolation", feature_set] = partial(
            IsolationForest.fit,
            study.vectors,
            "device_id",
            feature_set,
            settings.sizes.isolation_trees,
            seed=settings.seed,
        )
    scored = devices.withColumns(
        {f"{name}_input": array_to_vector(name) for name in feature_sets}
    )
    clipped_scores = []
    for (name, feature_set), model in run_concurrently(
        devices.sparkSession, fit_tasks
    ).items():
        score_col = f"{name}_{feature_set}"
        if isinstance(model, Model):
            scored = model.transform(scored)
        else:
            scored = scored.withColumn(score_col, model.score(feature_set))
        clipped_scores.append(
            F.least(F.greatest(score_col, F.lit(0)), F.lit(1)).alias(score_col)
        )
    return materialize(
        scored.select(*devices.drop(*study.feature_sets).columns, *clipped_scores)
    )
