"""Ratio features, risk rules and training labels, each computed from a single profile row before imputation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringsieve.extracts.profile import load_screened_profile
from ringsieve.models import metrics
from ringsieve.settings import DEFAULT_SETTINGS, Settings

# Maps each rate to its (numerator, denominator) columns.
RATES = {
    "refund_rate": ("refund_cnt_fixed", "flight_total_order_cnt"),
    "cancel_rate": ("flight_cancel_order_cnt", "flight_total_order_cnt"),
    "gq_rate": ("flight_gq_order_cnt", "flight_total_order_cnt"),
    "ticket_success_rate": (
        "flight_ticket_success_order_cnt",
        "flight_total_order_cnt",
    ),
    "voucher_order_rate": ("flight_voucher_order_cnt", "flight_total_order_cnt"),
    "scalper_rate": ("flight_scalper_cnt", "flight_total_order_cnt"),
    "intercept_rate": ("flight_intercept_cnt", "flight_total_order_cnt"),
    "user_per_order": ("flight_distinct_user_id_cnt", "flight_total_order_cnt"),
    "pay_tool_per_order": ("flight_distinct_pay_tool_cnt", "flight_total_order_cnt"),
    "ip_per_order": ("flight_distinct_ip_cnt", "flight_total_order_cnt"),
    "passenger_per_order": (
        "flight_uid_distinct_card_num_cnt",
        "flight_total_order_cnt",
    ),
    "mobile_per_order": (
        "flight_uid_distinct_passenger_mobile_cnt",
        "flight_total_order_cnt",
    ),
    "refund_amount_rate": ("flight_refund_amount", "flight_pay_ok_order_amount"),
    "comp_amount_rate": ("flight_comp_total_amount", "flight_pay_ok_order_amount"),
    "avg_order_amount": ("flight_pay_ok_order_amount", "flight_pay_ok_order_cnt"),
}
RULES = [
    "is_short_refund_strong",
    "is_short_refund_weak",
    "is_machine_refund",
    "is_night_heavy",
    "is_multi_account",
    "is_multi_pay_tool",
    "is_multi_passenger",
]

SOFT_LABEL_THRESHOLD = 0.6
# Profile columns used to compute the soft label.
SOFT_LABEL_INPUTS = [
    "flight_min_refund_pay_interval_sec",
    "flight_uid_distinct_card_num_cnt",
    "flight_distinct_user_id_cnt",
    "flight_distinct_pay_tool_cnt",
    "flight_scalper_cnt",
]


def device_ratio_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the corrected refund count and fifteen rates that normalize for each device's order volume."""
    return add_rules_and_labels(
        load_screened_profile(spark, data_dir, settings)
    ).select("device_id", "refund_cnt_fixed", *RATES)


def device_rule_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag which of the seven risk rules each profiled device triggers."""
    return add_rules_and_labels(
        load_screened_profile(spark, data_dir, settings)
    ).select("device_id", *RULES, "rule_hit_cnt")


def device_training_labels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Label the profiled devices using high-confidence rules, since no confirmed fraud labels are available."""
    devices = add_rules_and_labels(load_screened_profile(spark, data_dir, settings))
    return devices.select(
        "device_id", "pseudo_label", "soft_label", "soft_rule_cnt", "trainable"
    )


def ranking_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute ranking metrics for four simple scores on the labeled devices, as a baseline for the models."""
    labeled = add_rules_and_labels(
        load_screened_profile(spark, data_dir, settings)
    ).filter(F.col("pseudo_label") >= 0)
    score_cols = ["rule_hit_cnt", "soft_label", "refund_rate", "comp_amount_rate"]
    return metrics.ranking_metrics(labeled, F.col("pseudo_label") == 1, score_cols)


def classification_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report precision, recall and F1 of each risk rule against the pseudo-labels."""
    return metrics.classification_report(
        add_rules_and_labels(load_screened_profile(spark, data_dir, settings)),
        "pseudo_label",
        RULES,
    )


def build_rule_flags() -> dict[str, Column]:
    """Build a flag expression over profile columns for each of :data:`RULES`: 1 if triggered, 0 if false or null."""
    order_cnt = F.col("flight_total_order_cnt")
    refund_cnt = F.col("flight_refund_order_cnt")
    min_refund_interval = F.col("flight_min_refund_pay_interval_sec")
    conditions = {
        "is_short_refund_strong": min_refund_interval <= 600,
        "is_short_refund_weak": (min_refund_interval > 600)
        & (min_refund_interval <= 3600),
        "is_machine_refund": (refund_cnt >= 3) & (2 * refund_cnt > order_cnt),
        "is_night_heavy": 2 * F.col("flight_night_order_cnt") >= order_cnt,
        "is_multi_account": F.col("flight_distinct_user_id_cnt") >= 2,
        "is_multi_pay_tool": F.col("flight_distinct_pay_tool_cnt") >= 3,
        "is_multi_passenger": F.col("flight_uid_distinct_card_num_cnt") >= 5,
    }
    return {
        name: F.when(condition, 1).otherwise(0)
        for name, condition in conditions.items()
    }


def add_rules_and_labels(profile: DataFrame) -> DataFrame:
    """Add rates, rule flags and the pseudo and soft labels used as proxies for confirmed fraud labels.

    A rate is null if its denominator is zero or null. ``pseudo_label`` is 1 or 0 where high-confidence rules apply,
    otherwise -1. ``soft_label`` is a weighted sum of five risk signals; a device is ``trainable`` when its soft label
    is 0 or at least ``SOFT_LABEL_THRESHOLD``.
    """
    # A refund request counts as a refund even if no order status reflects it.
    has_refund_request = (
        F.col("flight_min_refund_pay_interval_sec").isNotNull().cast("int")
    )
    refund_cnt = F.col("refund_cnt_fixed")
    account_cnt = F.col("flight_distinct_user_id_cnt")
    comp_amount = F.coalesce("flight_comp_total_amount", F.lit(0))
    intercept_cnt = F.col("flight_intercept_cnt")
    has_scalper_order = F.col("flight_scalper_cnt") >= 1

    is_risky = (
        ((F.col("refund_rate") >= 0.5) & (refund_cnt >= 5))
        | ((comp_amount >= 500) & (account_cnt >= 2))
        | has_scalper_order
        | (F.col("is_machine_refund") == 1)
        | ((account_cnt >= 8) & (F.col("flight_total_order_cnt") >= 20))
        | (intercept_cnt >= 3)
    )
    is_normal = (
        (account_cnt == 1)
        & (F.col("flight_distinct_pay_tool_cnt") <= 2)
        & (F.col("flight_uid_distinct_card_num_cnt") <= 2)
        & (refund_cnt == 0)
        & (comp_amount == 0)
        & ~has_scalper_order
        & (intercept_cnt == 0)
    )
    # Weights are integer percentages to avoid floating-point error in the sum and at the soft label threshold.
    weighted_signals = [
        (25, F.col("is_short_refund_strong")),
        (20, F.col("is_multi_passenger")),
        (20, F.col("is_multi_account")),
        (15, F.col("is_multi_pay_tool")),
        (20, F.when(has_scalper_order, 1).otherwise(0)),
    ]
    return (
        profile.withColumn(
            "refund_cnt_fixed",
            F.greatest("flight_refund_order_cnt", has_refund_request),
        )
        .withColumns(
            {
                name: F.try_divide(F.col(numerator).cast("double"), denominator)
                for name, (numerator, denominator) in RATES.items()
            }
        )
        .withColumns(build_rule_flags())
        .withColumns(
            {
                "rule_hit_cnt": sum(map(F.col, RULES)),
                "pseudo_label": F.when(is_risky, 1).when(is_normal, 0).otherwise(-1),
                "soft_label": sum(weight * flag for weight, flag in weighted_signals)
                / 100,
                "soft_rule_cnt": sum(flag for _, flag in weighted_signals),
            }
        )
        .withColumn(
            "trainable",
            (F.col("soft_label") == 0) | (F.col("soft_label") >= SOFT_LABEL_THRESHOLD),
        )
    )
