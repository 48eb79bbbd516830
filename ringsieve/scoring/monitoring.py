"""Scoring monitoring: feature drift between periods and a backtest of the previous period's risk tiers."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringsieve.columns import RISK_TIERS
from ringsieve.extracts.profile import device_order_metrics, load_screened_profile
from ringsieve.gangs.tags import analyst_tags
from ringsieve.operators.ordering import add_running_totals
from ringsieve.scoring.features import VOTER_FEATURES
from ringsieve.scoring.rules import RULES, add_rules_and_labels
from ringsieve.scoring.supervised import VOTERS
from ringsieve.scoring.tiers import previous_period_tiers
from ringsieve.session import materialize, create_small_df, run_concurrently_as_list
from ringsieve.settings import CURRENT, DEFAULT_SETTINGS, PREVIOUS, Settings
from ringsieve.sources.schemas import MONEY
from ringsieve.sources.store import OutputStore

log = logging.getLogger(__name__)

PSI_DRIFT_THRESHOLD = 0.2
QUANTILE_BINS = 10
MIN_BIN_SHARE = 0.0001


def feature_drift_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the PSI between periods for each model feature and the rule hit count, and log a warning on drift.

    If ``saved_model_rescoring`` has stored scores for both periods, their drift is written to ``score_drift``.
    """
    previous, current = run_concurrently_as_list(
        spark,
        lambda: add_rules_and_labels(
            load_screened_profile(spark, data_dir, settings, PREVIOUS)
        ),
        lambda: add_rules_and_labels(
            load_screened_profile(spark, data_dir, settings, CURRENT)
        ),
    )
    store = OutputStore(spark, settings.output_dir)
    drift = compute_psi(previous, current, [*VOTER_FEATURES, "rule_hit_cnt"])
    all_drift = report = store.snapshot("feature_drift_report", settings.as_of).write(
        drift
    )

    score_tables = [
        store.snapshot("saved_model_rescoring", settings.snapshot_date(name))
        for name in (PREVIOUS, CURRENT)
    ]
    if all(table.exists() for table in score_tables):
        drift = compute_psi(
            *(table.read() for table in score_tables),
            [f"{name}_prob" for name in VOTERS],
        )
        all_drift = report.unionByName(
            store.snapshot("score_drift", settings.as_of).write(drift)
        )
    for row in all_drift.filter(F.col("is_drifted")).collect():
        log.warning("%s has drifted: its stability index is %.3f", row.feature, row.psi)
    return report


def compute_psi(
    previous: DataFrame, current: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the population stability index (PSI) per feature, binning on the exact deciles of ``previous``.

    A value equal to a bin edge falls in the lower bin. Nulls get a separate bin.
    """
    value_cols = [
        F.round(F.col(name).cast("double"), 9).alias(name) for name in features
    ]
    value_counts = materialize(
        previous.select(F.lit(True).alias("is_previous"), *value_cols)
        .union(current.select(F.lit(False), *value_cols))
        .unpivot("is_previous", list(features), "feature", "value")
        .groupBy("feature", "value")
        .agg(
            F.count_if("is_previous").alias("prev"),
            F.count_if(~F.col("is_previous")).alias("cur"),
        )
    )

    # The k-th decile has rank ceil(k * n / 10), which is at most `rank` when k <= 10 * rank / n.
    def count_edges_up_to(rank: Column) -> Column:
        return F.least(
            F.floor(QUANTILE_BINS * rank / F.col("prev_total")),
            F.lit(QUANTILE_BINS - 1),
        )

    decile_edges = (
        add_running_totals(
            value_counts.filter(F.col("value").isNotNull() & (F.col("prev") > 0)),
            ["feature"],
            ["value"],
            ["prev"],
        )
        .filter(
            count_edges_up_to(F.col("prev_running"))
            > count_edges_up_to(F.col("prev_running") - F.col("prev"))
        )
        .groupBy("feature")
        .agg(F.collect_list("value").alias("cuts"))
    )
    feature_names = create_small_df(
        previous.sparkSession, zip(features), "feature string"
    )
    # Small enough to broadcast: one row per feature, with at most nine bin edges.
    bin_edges = materialize(
        feature_names.join(decile_edges, "feature", "left").withColumn(
            "cuts", F.coalesce("cuts", F.array())
        )
    )

    bin_index = F.when(
        F.col("value").isNotNull(),
        F.size(F.filter("cuts", lambda edge: edge < F.col("value"))),
    )
    feature_window = Window.partitionBy("feature")
    prev_share, cur_share = (
        F.greatest(
            F.try_divide(count_col, F.sum(count_col).over(feature_window)),
            F.lit(MIN_BIN_SHARE),
        )
        for count_col in ("prev", "cur")
    )
    psi_by_feature = (
        value_counts.join(F.broadcast(bin_edges), "feature")
        .groupBy("feature", bin_index.alias("bin"))
        .agg(F.sum("prev").alias("prev"), F.sum("cur").alias("cur"))
        .withColumn("term", (cur_share - prev_share) * F.log(cur_share / prev_share))
        .groupBy("feature")
        .agg(
            F.sum("prev").alias("prev_cnt"),
            F.sum("cur").alias("cur_cnt"),
            F.sum("term").alias("psi"),
        )
    )
    psi = F.when(F.least("prev_cnt", "cur_cnt") > 0, F.col("psi"))
    return (
        bin_edges.join(psi_by_feature, "feature", "left")
        .fillna(0, ["prev_cnt", "cur_cnt"])
        .select(
            "feature",
            "prev_cnt",
            "cur_cnt",
            (F.size("cuts") + 2).alias("bin_cnt"),
            psi.alias("psi"),
            F.coalesce(psi > PSI_DRIFT_THRESHOLD, F.lit(False)).alias("is_drifted"),
        )
    )


def tier_outcome_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest the previous period's tiers on outcomes independent of the rules: analyst cases and later compensation.

    Each device gets the precision, recall, false alarm rate and compensation share of flagging its tier and all
    higher tiers. Device counts, case counts and later compensation are also reported per tier and per rule.
    """
    store = OutputStore(spark, settings.output_dir)
    if settings.from_stored:
        tiers = store.snapshot(
            "previous_period_tiers", settings.snapshot_date(PREVIOUS)
        ).read()
    else:
        tiers = previous_period_tiers(spark, data_dir, settings)
    case_tags = spark.read.parquet(f"{data_dir}/case_tags.parquet")

    device_tags = analyst_tags(
        case_tags, tiers.select("device_id", F.col("device_id").alias("community"))
    )
    cases = (
        device_tags.filter(F.col("tag").isNotNull())
        .select("community", F.lit(True))
        .toDF("device_id", "has_case")
    )
    devices = materialize(
        tiers.join(device_order_metrics(spark, data_dir, settings), "device_id", "left")
        .join(cases.distinct(), "device_id", "left")
        .select(
            "device_id",
            "rule_hit_cnt",
            "vote_anomaly_cnt",
            "risk_level",
            F.coalesce("flight_total_order_cnt", F.lit(0)).alias("next_order_cnt"),
            F.coalesce("flight_refund_order_cnt", F.lit(0)).alias("next_refund_cnt"),
            F.coalesce("flight_comp_total_amount", F.lit(0))
            .cast(MONEY)
            .alias("next_comp_amount"),
            F.col("has_case").isNotNull().alias("has_case"),
        )
    )

    outcome_aggs = [
        F.count("*").alias("device_cnt"),
        F.count_if("has_case").alias("case_cnt"),
        F.sum("next_comp_amount").alias("comp_amount"),
    ]
    per_tier = materialize(devices.groupBy("risk_level").agg(*outcome_aggs))
    per_rule = (
        add_rules_and_labels(load_screened_profile(spark, data_dir, settings, PREVIOUS))
        .unpivot("device_id", RULES, "rule", "is_broken")
        .filter(F.col("is_broken") == 1)
        .join(devices, "device_id")
        .groupBy("rule")
        .agg(*outcome_aggs)
    )
    store.report(settings.as_of, {"tier_outcomes": per_tier, "rule_outcomes": per_rule})

    # There are only four tiers, so the unpartitioned windows and the broadcast hold at most four rows.
    cumulative_window = Window.orderBy(
        F.array_position(F.lit(RISK_TIERS), F.col("risk_level"))
    )

    def cumulative_share(metric: Column) -> Column:
        return F.try_divide(
            F.sum(metric).over(cumulative_window).cast("double"),
            F.sum(metric).over(Window.partitionBy()),
        )

    tier_metrics = per_tier.select(
        "risk_level",
        (
            F.sum("case_cnt").over(cumulative_window)
            / F.sum("device_cnt").over(cumulative_window)
        ).alias("case_precision"),
        cumulative_share(F.col("case_cnt")).alias("case_recall"),
        cumulative_share(F.col("device_cnt") - F.col("case_cnt")).alias(
            "false_alarm_rate"
        ),
        cumulative_share(F.col("comp_amount")).alias("comp_share"),
    )
    return devices.join(F.broadcast(tier_metrics), "risk_level").select(
        *devices.columns, *tier_metrics.columns[1:]
    )
