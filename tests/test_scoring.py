"""Tests for the scoring jobs: held-out accuracy at production scale and invariants across their outputs."""

import math
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.sql import Row

from ringsieve.extracts.profile import load_screened_profile
from ringsieve.scoring import sequence_study
from ringsieve.scoring.supervised import VOTERS
from ringsieve.sources.store import OutputStore
from tests.support import run_reference_sql, collect_validated, make_df

PROBABILITY_COLUMNS = [f"{name}_prob" for name in VOTERS]


def expected_tier(votes, rule_hits, for_high, for_medium=2):
    if votes >= for_high and rule_hits >= 2:
        return "high"
    return (
        "medium"
        if votes >= for_medium and rule_hits
        else "suspected" if votes or rule_hits else "normal"
    )


@pytest.fixture(scope="module")
def features(sample_dir):
    """Return the feature matrix rows, keyed by device ID and then by feature name."""
    features_by_device = defaultdict(dict)
    for row in run_reference_sql(sample_dir, "model_feature_matrix"):
        features_by_device[row["device_id"]][row["feature"]] = row
    return features_by_device


def test_tier_migration_compares_both_scorers(spark, sample_dir, quick_settings):
    rows = [
        Row(**row)
        for row in collect_validated(
            "tier_migration",
            sequence_study.tier_migration(spark, sample_dir, quick_settings),
        )
    ]
    transition_counts = Counter(
        (row.old_risk_level, row.seq_risk_level) for row in rows
    )
    totals = (
        OutputStore(spark, quick_settings.output_dir)
        .latest("tier_migration_totals")
        .read()
        .first()
    )

    for row in rows:
        assert row.old_risk_level == expected_tier(
            row.vote_anomaly_cnt, row.rule_hit_cnt, for_high=4
        )
        assert row.seq_risk_level == expected_tier(
            row.seq_vote, row.soft_rule_cnt, for_high=3
        )
        assert (
            row.cell_device_cnt
            == transition_counts[row.old_risk_level, row.seq_risk_level]
        )
    assert totals == (
        sum(count for (old, new), count in transition_counts.items() if old != new),
        transition_counts["medium", "high"],
    )


def test_enrichment_compares_top_ranked_devices_with_the_base_rate(spark):
    devices_df = spark.range(250).selectExpr(
        "lpad(id, 3, '0') AS device_id",
        "double(id < 100) AS final_score",
        "int(id % 10 = 1) AS flight_intercept_cnt",
        "0 AS flight_scalper_cnt",
    )
    gang_members_df = make_df(spark, [("000",), ("249",)], "device_id string")
    metrics = {
        row[:2]: row[2:]
        for row in sequence_study.enrichment(
            devices_df, devices_df.drop("final_score"), gang_members_df
        ).collect()
    }

    assert metrics["intercepted", 1] == (1, 0.1, 0, 0, 0)
    assert metrics["intercepted", 10] == (2, 0.1, 1, 0.5, 5)
    assert metrics["gang_member", 1] == (1, 0.008, 1, 1, 125)
    assert metrics["scalper", 10] == (2, 0, 0, 0, None)
