"""The three supervised voters: classifiers trained on pseudo-labels and applied to all devices, labeled or not."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringsieve.extracts.profile import load_screened_profile
from ringsieve.models.boosting import boost_with_feature_draws
from ringsieve.models.common import ModelError
from ringsieve.models.metrics import classification_report, ranking_metrics
from ringsieve.operators.sampling import (
    repartition_deterministically,
    stratified_holdout,
)
from ringsieve.scoring.features import FeatureList, build_model_inputs
from ringsieve.scoring.rules import add_rules_and_labels
from ringsieve.session import run_concurrently, materialize, run_concurrently_as_list
from ringsieve.settings import CURRENT, DEFAULT_SETTINGS, PREVIOUS, Settings
from ringsieve.sources.store import SUCCESS_MARKER_OPTIONS, OutputStore

VOTERS = ("boost", "leaf", "forest")
TEST_PERCENT = 20
# MLlib grows trees level-wise, so a depth of five approximates a 31-leaf limit.
BOOSTED_DEPTHS = {"boost": 6, "leaf": 5}
BOOSTING_LEARNING_RATE = 0.05
SUBSAMPLING_RATE = 0.8


def stratified_label_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Split the labeled devices into training and test sets and compute the weight that balances the classes."""
    return split_labeled_devices(
        add_rules_and_labels(load_screened_profile(spark, data_dir, settings)),
        settings.seed,
    )


def split_labeled_devices(devices: DataFrame, seed: int) -> DataFrame:
    """Return a stratified 80/20 split of the labeled devices, with ``positive_weight`` computed on the training set."""
    labeled = materialize(
        devices.filter(F.col("pseudo_label") >= 0).select("device_id", "pseudo_label")
    )
    split = materialize(
        stratified_holdout(labeled, "device_id", "pseudo_label", TEST_PERCENT, seed)
    )
    train_class_counts = dict(
        split.filter(~F.col("held_out")).groupBy("pseudo_label").count().collect()
    )
    return split.select(
        "device_id",
        "pseudo_label",
        F.when(F.col("held_out"), "test").otherwise("train").alias("split_name"),
        F.lit(train_class_counts.get(0, 0) / train_class_counts.get(1, 1)).alias(
            "positive_weight"
        ),
    )


def supervised_voter_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train and save three tree classifiers on the pseudo-labels, report test metrics, and score all devices.

    The pseudo-labels are derived from the features, so the metrics measure how well the models reproduce the rules,
    not how well they detect fraud.
    """
    devices, features = build_model_inputs(
        load_screened_profile(spark, data_dir, settings), settings
    )
    split = split_labeled_devices(devices, settings.seed)
    predictions = materialize(
        VoterEnsemble.fit(devices, split, features, settings)
        .score(devices)
        .join(split.select("device_id", "split_name"), "device_id", "left")
        .fillna("unlabelled", "split_name")
        .select(
            "device_id",
            "pseudo_label",
            "split_name",
            *(f"{name}_{suffix}" for name in VOTERS for suffix in ("prob", "pred")),
        )
    )

    test_df = predictions.filter(F.col("split_name") == "test")
    reports = {
        "voter_test_ranking": ranking_metrics(
            test_df, F.col("pseudo_label") == 1, [f"{name}_prob" for name in VOTERS]
        ),
        "voter_test_classes": classification_report(
            test_df, "pseudo_label", [f"{name}_pred" for name in VOTERS]
        ),
    }
    OutputStore(spark, settings.output_dir).report(settings.as_of, reports)
    return predictions


def saved_model_rescoring(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score both periods with the same saved classifiers, reloaded from storage, so the scores are comparable."""
    current, features = build_model_inputs(
        load_screened_profile(spark, data_dir, settings), settings
    )
    saved_voters, previous = run_concurrently_as_list(
        spark,
        lambda: fit_or_load_voters(current, features, settings),
        lambda: materialize(
            add_rules_and_labels(
                load_screened_profile(spark, data_dir, settings, PREVIOUS)
            )
        ),
    )
    voters = VoterEnsemble.load(spark, saved_voters.folder)
    store = OutputStore(spark, settings.output_dir)

    def rescore(period_name: str, devices: DataFrame) -> DataFrame:
        scores = voters.score(devices).select(
            F.lit(period_name).alias("period_name"),
            "device_id",
            "pseudo_label",
            *(f"{name}_prob" for name in VOTERS),
        )
        return store.snapshot(
            "saved_model_rescoring", settings.snapshot_date(period_name)
        ).write(scores)

    return rescore(CURRENT, current).unionByName(rescore(PREVIOUS, previous))


def fit_or_load_voters(
    devices: DataFrame,
    features: FeatureList,
    settings: Settings,
    names: Sequence[str] = VOTERS,
) -> VoterEnsemble:
    """Fit the named voters, or load those saved by the scoring run if ``settings.from_stored`` is set."""
    if settings.from_stored:
        snapshot = OutputStore(devices.sparkSession, settings.output_dir).snapshot(
            f"models/{'_'.join(VOTERS)}", settings.as_of
        )
        return VoterEnsemble.load(
            devices.sparkSession, snapshot.current_folder(), names
        )
    return VoterEnsemble.fit(
        devices,
        split_labeled_devices(devices, settings.seed),
        features,
        settings,
        names,
    )


@dataclass(frozen=True)
class VoterEnsemble:
    """Fitted classifiers keyed by name, the feature list they were trained on, and the folder where both are saved.

    Each model is saved to ``<folder>/_<name>``. The leading underscore makes Spark skip it when reading the feature
    list from the same folder.
    """

    features: FeatureList
    models: Mapping[str, Model]
    folder: str

    @classmethod
    def fit(
        cls,
        devices: DataFrame,
        split: DataFrame,
        features: FeatureList,
        settings: Settings,
        names: Sequence[str] = VOTERS,
    ) -> VoterEnsemble:
        """Fit the named voters concurrently on the training set with balanced class weights, and save them."""
        spark = devices.sparkSession
        weight = F.when(F.col("pseudo_label") == 1, F.col("positive_weight")).otherwise(
            1.0
        )
        examples = devices.join(
            split.filter(F.col("split_name") == "train").drop("pseudo_label"),
            "device_id",
        ).select(
            "device_id",
            "pseudo_label",
            array_to_vector(features.vector()).alias("features"),
            weight.alias("weight"),
        )
        train_df = repartition_deterministically(
            examples, "device_id", settings.training_partitions
        )
        if train_df.select("pseudo_label").distinct().count() < 2:
            raise ModelError("the classifiers need training devices of both classes")
        folder = (
            OutputStore(spark, settings.output_dir)
            .snapshot(f"models/{'_'.join(names)}", settings.as_of)
            .next_folder()
        )

        def fit_and_save(name: str) -> Model:
            model = _fit_voter(name, train_df, settings)
            model.save(f"{folder}/_{name}")
            return model

        models = run_concurrently(
            spark, {name: partial(fit_and_save, name) for name in names}
        )
        # Write the feature list last, since its success marker signals that the whole folder is complete.
        features.to_frame(spark).write.mode("append").options(
            **SUCCESS_MARKER_OPTIONS
        ).parquet(folder)
        return cls(features, models, folder)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, names: Sequence[str] = VOTERS
    ) -> VoterEnsemble:
        """Load the named voters that :meth:`fit` saved in ``folder``."""
        model_classes = {
            name: (
                RandomForestClassificationModel
                if name == "forest"
                else GBTClassificationModel
            )
            for name in names
        }
        models = run_concurrently(
            spark,
            {
                name: partial(model_cls.load, f"{folder}/_{name}")
                for name, model_cls in model_classes.items()
            },
        )
        return cls(FeatureList.from_frame(spark.read.parquet(folder)), models, folder)

    def score(self, devices: DataFrame) -> DataFrame:
        """Add each voter's positive-class probability (``<name>_prob``) and prediction (``<name>_pred``).

        ``devices`` must contain the feature columns.
        """
        scored = devices.withColumn("features", array_to_vector(self.features.vector()))
        for name, model in self.models.items():
            scored = (
                model.transform(scored)
                .select(
                    *scored.columns,
                    vector_to_array("probability")[1].alias(f"{name}_prob"),
                )
                .withColumn(f"{name}_pred", (F.col(f"{name}_prob") >= 0.5).cast("int"))
            )
        return scored.drop("features")


def _fit_voter(name: str, train_df: DataFrame, settings: Settings) -> Model:
    seed = settings.seed + VOTERS.index(name) * 100_003
    num_trees = settings.sizes.boosted_classifier_trees
    common_params = {"labelCol": "pseudo_label", "weightCol": "weight", "seed": seed}
    if name == "forest":
        forest = RandomForestClassifier(
            numTrees=settings.sizes.forest_classifier_trees,
            maxDepth=10,
            **common_params,
        )
        return forest.fit(train_df)
    if settings.features_per_tree:
        hyperparams = (
            num_trees,
            BOOSTED_DEPTHS[name],
            BOOSTING_LEARNING_RATE,
            SUBSAMPLING_RATE,
        )
        return boost_with_feature_draws(
            train_df, "device_id", "pseudo_label", *hyperparams, seed
        )
    return GBTClassifier(
        maxIter=num_trees,
        maxDepth=BOOSTED_DEPTHS[name],
        stepSize=BOOSTING_LEARNING_RATE,
        subsamplingRate=SUBSAMPLING_RATE,
        featureSubsetStrategy=str(SUBSAMPLING_RATE),
        **common_params,
    ).fit(train_df)
