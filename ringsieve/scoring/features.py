"""Device features for the models: a fixed feature list with nulls imputed and, for some models, standardized values."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringsieve.extracts.profile import load_screened_profile
from ringsieve.operators.ordering import exact_quantile
from ringsieve.operators.sampling import repartition_deterministically
from ringsieve.scoring.rules import RATES, RULES, add_rules_and_labels
from ringsieve.session import materialize, create_small_df
from ringsieve.settings import DEFAULT_SETTINGS, Settings

# Imputation strategy: use the feature's exact median, or 0 if all of its values are null.
FILL_WITH_MEDIAN = None

# Devices without refunds are imputed with a very long payment-to-refund interval.
_NO_REFUND_SEC = 999_999.0

_ZERO_FILLED_METRICS = (
    "total_order_cnt",
    "pay_ok_order_cnt",
    "pay_ok_order_amount",
    "comp_total_amount",
    "distinct_user_id_cnt",
    "distinct_username_cnt",
    "distinct_mobile_cnt",
    "distinct_email_cnt",
    "distinct_pay_tool_cnt",
    "distinct_ip_cnt",
    "uid_distinct_card_num_cnt",
    "uid_distinct_passenger_mobile_cnt",
    "bottom_price_order_cnt",
    "combine_order_cnt",
    "night_order_cnt",
    "weekend_order_cnt",
    "distinct_dep_city_cnt",
    "distinct_arr_city_cnt",
    "add_price_sum",
    "pricedepth_sum",
    "voucher_sum",
    "express_price_sum",
    "service_fee_sum",
    "exp_cut_sum",
    "cardinality_refund_pay_time_diff",
)

# The 54 features used by the six voting models, each mapped to its imputation strategy.
VOTER_FEATURES = {
    **dict.fromkeys([*RATES, *RULES], 0.0),
    **{f"flight_{name}": 0.0 for name in _ZERO_FILLED_METRICS},
    **{
        f"flight_{name}_refund_pay_interval_sec": _NO_REFUND_SEC
        for name in ("min", "max", "avg")
    },
    **{
        f"flight_{name}": FILL_WITH_MEDIAN
        for name in ("avg_discount", "min_discount", "pre_day_avg", "flight_size_avg")
    },
}


def model_feature_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the 54 model features per device in long format, with a missing flag, imputed value and z-score."""
    devices, features = build_model_inputs(
        load_screened_profile(spark, data_dir, settings), settings
    )
    null_flags = F.array(*(F.col(name).isNull() for name in features.names))
    exploded_features = F.inline(
        F.arrays_zip(F.lit(features.names), null_flags, "filled", "z_scores")
    )
    return standardize(devices).select(
        "device_id",
        exploded_features.alias("feature", "was_missing", "filled_value", "z_score"),
    )


def build_model_inputs(
    profile_df: DataFrame, settings: Settings
) -> tuple[DataFrame, FeatureList]:
    """Return the devices with their label, rule hits, features and ``filled`` vector, and the fitted feature list."""
    labeled_df = add_rules_and_labels(profile_df).select(
        "device_id", "rule_hit_cnt", "pseudo_label", *VOTER_FEATURES
    )
    devices = repartition_deterministically(
        labeled_df, "device_id", settings.training_partitions
    )
    features = FeatureList.fit(devices, VOTER_FEATURES)
    return devices.withColumn("filled", features.vector()), features


def standardize(devices: DataFrame) -> DataFrame:
    """Add ``z_scores``: ``filled`` standardized by mean and population standard deviation. Constant features get 0."""
    stats_df = (
        devices.select(F.posexplode("filled").alias("slot", "value"))
        .groupBy("slot")
        .agg(
            F.avg("value"),
            F.when(F.min("value") < F.max("value"), F.stddev_pop("value")),
        )
    )
    z_scores = [
        (F.col("filled")[index] - mean) / stddev if stddev else F.lit(0.0)
        for index, mean, stddev in sorted(stats_df.collect())
    ]
    return materialize(
        devices.withColumn("z_scores", F.array(*z_scores).cast("array<double>"))
    )


@dataclass(frozen=True)
class FeatureList:
    """Feature names in vector order, each mapped to the value used to impute its nulls."""

    fills: Mapping[str, float]

    @classmethod
    def fit(
        cls, devices: DataFrame, strategies: Mapping[str, float | None]
    ) -> FeatureList:
        """Resolve each :data:`FILL_WITH_MEDIAN` strategy to the feature's median over ``devices``."""
        median_features_df = devices.select(
            *(
                F.col(name).cast("double")
                for name, fill in strategies.items()
                if fill is FILL_WITH_MEDIAN
            )
        )
        medians = {}
        if median_features_df.columns:
            unpivoted_df = median_features_df.unpivot(
                [], median_features_df.columns, "feature", "value"
            )
            medians = dict(
                exact_quantile(
                    unpivoted_df, ["feature"], "value", 0.5, "median"
                ).collect()
            )
        return cls(
            {
                name: medians.get(name, 0.0) if fill is FILL_WITH_MEDIAN else fill
                for name, fill in strategies.items()
            }
        )

    @classmethod
    def from_frame(cls, stored: DataFrame) -> FeatureList:
        """Load a feature list from a DataFrame produced by :meth:`to_frame`."""
        return cls(
            {
                name: fill
                for _, name, fill in sorted(
                    stored.select("slot", "feature", "fill").collect()
                )
            }
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature, with columns ``slot``, ``feature`` and ``fill``."""
        rows = [(index, *entry) for index, entry in enumerate(self.fills.items())]
        return create_small_df(spark, rows, "slot int, feature string, fill double")

    @property
    def names(self) -> list[str]:
        """The feature names in vector order."""
        return list(self.fills)

    def vector(self) -> Column:
        """Return an array column of the feature values with nulls imputed."""
        return F.array(
            *(
                F.coalesce(F.col(name).cast("double"), F.lit(fill))
                for name, fill in self.fills.items()
            )
        )
