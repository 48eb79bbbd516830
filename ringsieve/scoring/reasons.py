"""Unsupervised risk scoring with per-device explanations for analysts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringsieve.columns import risk_band
from ringsieve.extracts.profile import load_screened_profile
from ringsieve.scoring.anomaly import fit_isolation_forest, isolation_votes, risk_types
from ringsieve.scoring.explanations import imitating_rules, rule_conditions
from ringsieve.scoring.features import FeatureList, build_model_inputs, standardize
from ringsieve.scoring.rules import RULES
from ringsieve.session import materialize, run_concurrently_as_list
from ringsieve.settings import DEFAULT_SETTINGS, Settings
from ringsieve.sources.store import OutputStore

MAX_REASONS = 3
MIN_DEVICES_PER_RULE = 5

# Maximum points for each risk score component: isolation score, rule hits and poor cluster fit (low silhouette).
ISOLATION_POINTS = 50
RULE_POINTS = 20
MISFIT_POINTS = 30


def explained_anomaly_scoring(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute an unsupervised risk score (0 to 100), a risk type and the top three reasons for each profiled device.

    The reasons are the features with the largest Shapley values for the log isolation score. Also writes the
    feature means of each risk type and surrogate rules that approximate the anomaly flag.
    """
    devices, features = build_model_inputs(
        load_screened_profile(spark, data_dir, settings), settings
    )
    devices, forest = run_concurrently_as_list(
        spark,
        partial(standardize, devices),
        partial(fit_isolation_forest, devices, settings),
    )
    votes = isolation_votes(devices, settings, forest)
    clustered = devices.select("device_id", "rule_hit_cnt", "filled", "z_scores").join(
        votes, "device_id"
    )
    clustered = materialize(
        clustered.join(risk_types(devices, votes, settings), "device_id", "left")
    )

    min_score, max_score = votes.agg(
        F.min("iforest_score"), F.max("iforest_score")
    ).first()
    risk_score = (
        ISOLATION_POINTS
        * (F.col("iforest_score") - min_score)
        / (max_score - min_score or 1.0)
        + RULE_POINTS * F.col("rule_hit_cnt") / len(RULES)
        + F.when(F.col("risk_type").isNull(), 0.0).otherwise(
            MISFIT_POINTS * (1 - F.greatest("silhouette", F.lit(0.0)))
        )
    )
    explainer = forest.explainer(len(features.names))
    sorted_contributions = _sort_contributions(
        features, explainer.contributions("filled")
    )
    scores = (
        clustered.join(
            devices.select("device_id", sorted_contributions.alias("ranked")),
            "device_id",
        )
        .withColumn("silhouette", _silhouette_score(clustered))
        .select(
            "device_id",
            "iforest_score",
            "iforest_anomaly",
            "risk_type",
            "rule_hit_cnt",
            "silhouette",
            risk_score.alias("risk_score"),
            risk_band(risk_score).alias("risk_band"),
            F.slice("ranked", 1, MAX_REASONS).alias("reasons"),
            _total(
                F.slice("ranked.contribution", MAX_REASONS + 1, len(features.names))
            ).alias("other_contribution"),
            F.lit(explainer.base_value).alias("base_value"),
        )
    )

    store = OutputStore(spark, settings.output_dir)

    def write_reports() -> None:
        tree_folder = store.snapshot(
            "models/anomaly_rule_tree", settings.as_of
        ).next_folder()
        rules = _extract_flagging_rules(clustered, features, settings, tree_folder)
        store.report(
            settings.as_of,
            {
                "risk_type_profiles": _build_risk_type_profiles(clustered, features),
                "anomaly_rules": rules,
            },
        )

    table = store.snapshot("explained_anomaly_scoring", settings.as_of)
    stored, _ = run_concurrently_as_list(
        spark, partial(table.write, scores), write_reports
    )
    return stored


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _sort_contributions(features: FeatureList, contributions: Column) -> Column:
    """Return ``(feature, contribution)`` structs sorted by descending contribution, breaking ties by feature name."""
    sorted_pairs = F.sort_array(
        F.arrays_zip(
            F.transform(contributions, lambda value: -value), F.lit(features.names)
        )
    )
    return F.transform(
        sorted_pairs,
        lambda pair: F.struct(
            pair["1"].alias("feature"), (-pair["0"]).alias("contribution")
        ),
    )


def _silhouette_score(clustered: DataFrame) -> Column:
    """Return the simplified silhouette (-1 to 1), comparing a device's own risk type centroid to the nearest other."""
    exploded = clustered.filter(F.col("risk_type").isNotNull()).select(
        "risk_type", F.posexplode("z_scores")
    )
    centroids: dict[int, list[float]] = {}
    for risk_type, _, mean in sorted(
        exploded.groupBy("risk_type", "pos").avg("col").collect()
    ):
        centroids.setdefault(risk_type, []).append(mean)

    def distance_to(centroid: list[float]) -> Column:
        return F.sqrt(
            _total(
                F.zip_with(
                    "z_scores", F.lit(centroid), lambda value, mean: (value - mean) ** 2
                )
            )
        )

    other_dists = [
        F.when(F.col("risk_type") != risk_type, distance_to(centroid))
        for risk_type, centroid in centroids.items()
    ]
    own_dist = F.col("center_distance")
    min_other_dist = F.array_min(F.array(*other_dists).cast("array<double>"))
    return F.when(
        own_dist.isNotNull(),
        F.coalesce(
            F.try_divide(
                min_other_dist - own_dist, F.greatest(own_dist, min_other_dist)
            ),
            F.lit(0.0),
        ),
    )


def _build_risk_type_profiles(clustered: DataFrame, features: FeatureList) -> DataFrame:
    """Return the device count and mean per risk type and feature, along with the mean over all devices."""
    feature_values = clustered.select(
        "risk_type",
        F.inline(F.arrays_zip(F.lit(features.names), "filled")).alias(
            "feature", "value"
        ),
    )
    return (
        feature_values.filter(F.col("risk_type").isNotNull())
        .groupBy("risk_type", "feature")
        .agg(F.count("*").alias("device_cnt"), F.avg("value").alias("type_mean"))
        .join(
            feature_values.groupBy("feature").agg(F.avg("value").alias("overall_mean")),
            "feature",
        )
    )


def _extract_flagging_rules(
    clustered: DataFrame, features: FeatureList, settings: Settings, tree_folder: str
) -> DataFrame:
    """Return the surrogate rules that predict an anomaly, with their ``precision`` and ``coverage`` (recall)."""
    examples = clustered.withColumnRenamed("iforest_anomaly", "label")
    leaves = imitating_rules(
        examples, features, settings, tree_folder, MIN_DEVICES_PER_RULE
    )
    return leaves.filter(F.col("predicted") == 1).select(
        rule_conditions().alias("rule"),
        "conditions",
        "device_cnt",
        (F.col("positive_cnt") / F.col("device_cnt")).alias("precision"),
        (F.col("positive_cnt") / leaves.agg(F.sum("positive_cnt")).scalar()).alias(
            "coverage"
        ),
    )
