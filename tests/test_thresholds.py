"""Hand-computed boundary cases for every threshold in the rules, labels, screens, classifications and quality checks."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ringsieve.extracts.profile import apply_loose_screen, apply_tight_screen
from ringsieve.gangs.evolution import classify_transition
from ringsieve.investigation.communities import with_abuse_labels
from ringsieve.scoring.features import build_model_inputs, standardize
from ringsieve.scoring.monitoring import compute_psi
from ringsieve.scoring.rules import RATES, RULES, add_rules_and_labels
from ringsieve.settings import DEFAULT_SETTINGS
from ringsieve.sources.schemas import LONG, MONEY, PROFILE_SCHEMA
from tests.support import make_df, collect_by_key

BENIGN_METRICS = {
    "total_order_cnt": 20,
    "distinct_user_id_cnt": 1,
    "min_refund_pay_interval_sec": None,
}


def make_profile_df(spark, cases):
    """Build one device profile per case, numbered from 0. Each case overrides the metrics of a benign 20-order device."""
    rows = []
    for i, metrics in enumerate(cases):
        record = {
            f"flight_{name}": value
            for name, value in (BENIGN_METRICS | metrics).items()
        } | {"device_id": f"{i:02d}"}
        values = [
            (field, record.get(field.name, 0 if field.dataType == LONG else None))
            for field in PROFILE_SCHEMA
        ]
        rows.append(
            [
                (
                    Decimal(str(value))
                    if field.dataType == MONEY and value is not None
                    else value
                )
                for field, value in values
            ]
        )
    return make_df(spark, rows, PROFILE_SCHEMA.toDDL())


def test_each_rule_triggers_at_its_threshold(spark):
    cases = [
        ({}, []),
        ({"min_refund_pay_interval_sec": -5}, ["is_short_refund_strong"]),
        ({"min_refund_pay_interval_sec": 600}, ["is_short_refund_strong"]),
        ({"min_refund_pay_interval_sec": 601}, ["is_short_refund_weak"]),
        ({"min_refund_pay_interval_sec": 3600}, ["is_short_refund_weak"]),
        ({"min_refund_pay_interval_sec": 3601}, []),
        ({"refund_order_cnt": 10}, []),
        ({"refund_order_cnt": 11}, ["is_machine_refund"]),
        ({"refund_order_cnt": 2, "total_order_cnt": 3}, []),
        ({"refund_order_cnt": 3, "total_order_cnt": 3}, ["is_machine_refund"]),
        (
            {
                "night_order_cnt": 9,
                "distinct_pay_tool_cnt": 2,
                "uid_distinct_card_num_cnt": 4,
            },
            [],
        ),
        (
            {"night_order_cnt": 10, "distinct_user_id_cnt": 2},
            ["is_night_heavy", "is_multi_account"],
        ),
        (
            {"distinct_pay_tool_cnt": 3, "uid_distinct_card_num_cnt": 5},
            ["is_multi_pay_tool", "is_multi_passenger"],
        ),
    ]
    rows = sorted(
        add_rules_and_labels(
            make_profile_df(spark, [metrics for metrics, _ in cases])
        ).collect()
    )
    assert [
        ([rule for rule in RULES if row[rule]], row.rule_hit_cnt) for row in rows
    ] == [(expected_rules, len(expected_rules)) for _, expected_rules in cases]


def test_pseudo_labels_are_assigned_only_to_high_confidence_cases(spark):
    cases = [
        ({}, 0),
        (
            {
                "distinct_pay_tool_cnt": 2,
                "uid_distinct_card_num_cnt": 2,
                "comp_total_amount": 0,
            },
            0,
        ),
        ({"distinct_pay_tool_cnt": 3}, -1),
        ({"uid_distinct_card_num_cnt": 3}, -1),
        ({"distinct_user_id_cnt": 0}, -1),
        ({"min_refund_pay_interval_sec": 99_999}, -1),
        ({"refund_order_cnt": 5, "total_order_cnt": 10}, 1),
        ({"refund_order_cnt": 4, "total_order_cnt": 8}, -1),
        ({"refund_order_cnt": 49, "total_order_cnt": 100}, -1),
        ({"refund_order_cnt": 4, "total_order_cnt": 7}, 1),
        ({"comp_total_amount": 500, "distinct_user_id_cnt": 2}, 1),
        ({"comp_total_amount": 499.99, "distinct_user_id_cnt": 2}, -1),
        ({"comp_total_amount": 500}, -1),
        ({"scalper_cnt": 1}, 1),
        ({"distinct_user_id_cnt": 8}, 1),
        ({"distinct_user_id_cnt": 7}, -1),
        ({"distinct_user_id_cnt": 8, "total_order_cnt": 19}, -1),
        ({"intercept_cnt": 3}, 1),
        ({"intercept_cnt": 2}, -1),
    ]
    rows = sorted(
        add_rules_and_labels(
            make_profile_df(spark, [metrics for metrics, _ in cases])
        ).collect()
    )
    assert [row.pseudo_label for row in rows] == [label for _, label in cases]


def test_soft_labels_sum_signal_weights(spark):
    short_refund = {"min_refund_pay_interval_sec": 1}
    multi_passenger = {"uid_distinct_card_num_cnt": 5}
    multi_account = {"distinct_user_id_cnt": 2}
    multi_pay_tool = {"distinct_pay_tool_cnt": 3}
    scalper = {"scalper_cnt": 1}
    cases = [
        {},
        short_refund,
        multi_passenger | multi_account | multi_pay_tool,
        multi_passenger | multi_account | scalper,
        short_refund | multi_passenger | multi_account | multi_pay_tool | scalper,
    ]
    rows = sorted(add_rules_and_labels(make_profile_df(spark, cases)).collect())
    assert [(row.soft_label, row.soft_rule_cnt, row.trainable) for row in rows] == [
        (0, 0, True),
        (0.25, 1, False),
        (0.55, 3, False),
        (0.6, 3, True),
        (1, 5, True),
    ]


def test_rates_divide_by_order_count_or_paid_amount(spark):
    count_metrics = [
        "refund_order",
        "cancel_order",
        "gq_order",
        "ticket_success_order",
        "voucher_order",
        "scalper",
        "intercept",
    ]
    count_metrics += [
        "distinct_user_id",
        "distinct_pay_tool",
        "distinct_ip",
        "uid_distinct_card_num",
        "uid_distinct_passenger_mobile",
    ]
    paid_metrics = {
        "refund_amount": -50,
        "comp_total_amount": 20,
        "pay_ok_order_amount": 200,
        "pay_ok_order_cnt": 8,
    }
    unpaid_metrics = {
        "min_refund_pay_interval_sec": 5,
        "refund_amount": 1,
        "pay_ok_order_amount": 0,
    }
    cases = [
        {f"{name}_cnt": count for count, name in enumerate(count_metrics, 1)}
        | paid_metrics,
        unpaid_metrics,
    ]

    paid_row, unpaid_row = sorted(
        add_rules_and_labels(make_profile_df(spark, cases)).collect()
    )

    assert [paid_row[name] for name in RATES] == [
        count / 20 for count in range(1, 13)
    ] + [-0.25, 0.1, 25]
    assert (unpaid_row.refund_cnt_fixed, unpaid_row.refund_rate) == (1, 0.05)
    assert unpaid_row.refund_amount_rate is unpaid_row.avg_order_amount is None


def test_nulls_are_imputed_by_policy_and_features_standardized(spark):
    cases = [
        {"avg_discount": 0.2, "min_refund_pay_interval_sec": 7},
        {"avg_discount": 0.8},
        {},
    ]
    devices_df, features = build_model_inputs(
        make_profile_df(spark, cases), DEFAULT_SETTINGS
    )
    rows = sorted(standardize(devices_df).collect())

    def get_feature_values(vector_col, feature_name):
        return [row[vector_col][features.names.index(feature_name)] for row in rows]

    assert get_feature_values("filled", "flight_avg_discount") == pytest.approx(
        [0.2, 0.8, 0.5]
    )
    assert get_feature_values("filled", "flight_min_refund_pay_interval_sec") == [
        7,
        999_999,
        999_999,
    ]
    assert (
        get_feature_values("filled", "flight_pre_day_avg")
        == get_feature_values("filled", "comp_amount_rate")
        == [0, 0, 0]
    )
    assert get_feature_values("z_scores", "flight_avg_discount") == pytest.approx(
        [-(1.5**0.5), 1.5**0.5, 0]
    )
    assert get_feature_values("z_scores", "flight_total_order_cnt") == [0, 0, 0]


def test_screens_count_signals_at_their_thresholds(spark):
    multi_pay_tool = {"distinct_pay_tool_cnt": 3}
    # Each case: metrics, whether the device passes the loose screen, and the tight screen's (core, total) signal counts.
    cases = [
        (
            {
                "comp_total_amount": 0,
                "min_refund_pay_interval_sec": 3601,
                "uid_distinct_card_num_cnt": 4,
            },
            False,
            None,
        ),
        (
            {
                "distinct_pay_tool_cnt": 2,
                "night_order_cnt": 5,
                "refund_order_cnt": 10,
                "cancel_order_cnt": 10,
            },
            False,
            None,
        ),
        ({"scalper_cnt": 1, "total_order_cnt": 5}, False, None),
        ({"scalper_cnt": 1, "total_order_cnt": 6}, True, (1, 1)),
        ({"comp_total_amount": 0.01}, True, (1, 1)),
        ({"min_refund_pay_interval_sec": 3600}, True, (1, 1)),
        ({"distinct_user_id_cnt": 2, "uid_distinct_card_num_cnt": 5}, True, (2, 2)),
        ({"intercept_cnt": 1}, True, None),
        (multi_pay_tool | {"intercept_cnt": 1}, True, None),
        (multi_pay_tool | {"intercept_cnt": 2}, True, (0, 2)),
        ({"night_order_cnt": 6, "refund_order_cnt": 11}, True, (0, 2)),
        ({"cancel_order_cnt": 5, "total_order_cnt": 9}, True, None),
        (multi_pay_tool | {"cancel_order_cnt": 5, "total_order_cnt": 9}, True, None),
        (multi_pay_tool | {"cancel_order_cnt": 6, "total_order_cnt": 10}, True, (0, 2)),
    ]
    profile_df = make_profile_df(spark, [metrics for metrics, *_ in cases])
    loose_ids = {int(row.device_id) for row in apply_loose_screen(profile_df).collect()}
    tight_signals = {
        int(row.device_id): row[1:] for row in apply_tight_screen(profile_df).collect()
    }
    assert [(i in loose_ids, tight_signals.get(i)) for i in range(len(cases))] == [
        case[1:] for case in cases
    ]


def test_transitions_are_classified_on_scores_rounded_to_three_decimals(spark):
    cases = [
        (0.1495, 0.0, 0.2495, "continued"),
        (0.0, 0.2995, 1.0, "continued"),
        (0.1494, 0.2994, 0.2495, "reskinned"),
        (0.1495, 0.0, 0.2494, "pivoted"),
        (0.1494, 0.2994, 0.2494, "weak"),
    ]
    pairs_df = make_df(
        spark,
        cases,
        "entity_jaccard double, dev_survive_ratio double, fp_similarity double, wanted string",
    )
    assert pairs_df.filter(classify_transition() != F.col("wanted")).collect() == []


def test_abuse_labels_apply_strictly_above_their_thresholds(spark):
    defaults = {
        "users": 100,
        "cards": 100,
        "multi": 0,
        "scalped": 0,
        "vouchers": 0,
        "paid": 1000,
        "comp": 0.0,
        "refund": 0.0,
    }
    cases = [
        (
            {
                "users": 300,
                "cards": 1000,
                "multi": 100,
                "scalped": 50,
                "vouchers": 50,
                "comp": 0.3,
                "refund": 0.3,
            },
            ["unclassified"],
        ),
        (
            {
                "users": 301,
                "multi": 30,
                "comp": 0.1,
                "refund": 0.9,
                "vouchers": 9,
                "paid": 0,
            },
            ["unclassified"],
        ),
        (
            {"users": 301, "multi": 31, "comp": 0.301},
            ["identity_pool", "compensation_fraud"],
        ),
        ({"cards": 1001, "multi": 31, "scalped": 51}, ["identity_pool", "scalping"]),
        (
            {"comp": 0.101, "refund": 0.301, "vouchers": 51},
            ["compensation_fraud", "voucher_abuse"],
        ),
    ]
    schema = """community int, device_cnt long, flight_total_order_cnt long, flight_distinct_user_id_cnt long,
        flight_uid_distinct_card_num_cnt long, is_multi_account long, flight_scalper_cnt long, flight_voucher_sum long,
        flight_pay_ok_order_amount long, mean_comp_amount_rate double, mean_refund_rate double"""
    totals_df = make_df(
        spark,
        [
            (i, 100, 100, *(defaults | overrides).values())
            for i, (overrides, _) in enumerate(cases)
        ],
        schema,
    )
    assert [row.labels for row in sorted(with_abuse_labels(totals_df).collect())] == [
        labels for _, labels in cases
    ]


def test_psi_compares_decile_bin_proportions(spark):
    schema = "steady int, slight int, shifted int, vanished int"
    previous_df = make_df(
        spark, [(n, int(n >= 50), int(n >= 50), 1) for n in range(100)], schema
    )
    current_df = make_df(
        spark, [(n, int(n >= 71), int(n >= 72), None) for n in range(100)], schema
    )

    drift = collect_by_key(
        compute_psi(previous_df, current_df, previous_df.columns), "feature"
    )
    no_baseline_df = compute_psi(previous_df.limit(0), current_df, ["steady"])

    assert {
        name: (row["bin_cnt"], round(row["psi"], 4), row["is_drifted"])
        for name, row in drift.items()
    } == {
        "steady": (11, 0, False),
        "slight": (4, 0.188, False),
        "shifted": (4, 0.2078, True),
        "vanished": (3, 18.4188, True),
    }
    assert no_baseline_df.collect() == [("steady", 0, 100, 2, None, False)]
