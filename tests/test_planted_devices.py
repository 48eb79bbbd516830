"""Tests for the model jobs on a small synthetic warehouse with known ground truth for every device."""

import random
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import Row
from ringsieve.catalog import JOBS
from ringsieve.extracts.orders import order_detail_export
from ringsieve.gangs.identity import identity_components, identity_gang_detection
from tests.support import (
    NOON,
    collect_validated,
    make_order,
    make_ticket,
    write_warehouse,
)


def run_validated_job(job_name, *args):
    return collect_validated(job_name, JOBS[job_name](*args))


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write 60 benign night-time devices, 60 scalpers in rings of five, one outlier and one device with sparse data."""
    rng = random.Random(6)
    orders, tickets = [], []
    for i in range(60):
        for day in range(rng.randint(6, 9)):
            night_time = NOON + timedelta(days=day, hours=-9, minutes=rng.randrange(99))
            orders.append(
                make_order(
                    f"owl{i}",
                    user_id=f"u{i}",
                    create_time=night_time,
                    total_price=rng.randint(4, 9),
                )
            )
        for day in range(rng.randint(8, 14)):
            midday_time = NOON + timedelta(days=day, minutes=rng.randrange(99))
            scalper_columns = {
                "is_scalper": "是",
                "user_id": f"ring{i // 5}-{day % 2}",
                "m_discount": rng.random(),
            }
            orders.append(
                make_order(
                    f"scalper{i}",
                    create_time=midday_time,
                    total_price=rng.randint(4, 12),
                    **scalper_columns,
                )
            )
            tickets.append(make_ticket(orders[-1], p_card_num=f"card{i // 5}-{day}"))
    orders += [
        make_order(
            "freak", pay_ok=1, total_price=10**6, ip=f"1.1.1.{n}", intercept_result="x"
        )
        for n in range(200)
    ]
    orders += [
        make_order("blank", create_time=None, status=12, m_discount=float("nan"))
        for _ in range(6)
    ]
    orders += [*orders[:40], make_order(None), make_order("null")]
    return write_warehouse(
        tmp_path_factory.mktemp("planted"),
        raw_orders=orders,
        tickets=tickets + tickets[:9],
    )


def test_sequence_tiers_combine_model_scores_and_report_top_ranked_enrichment(
    spark, planted, quick_settings
):
    rows = run_validated_job("sequence_model_tiers", spark, planted, quick_settings)
    enrichment = {
        row[:2]: row
        for row in [
            Row(**row)
            for row in run_validated_job(
                "marker_enrichment", spark, planted, quick_settings
            )
        ]
    }
    iso_scores = np.array([row["iso_score"] for row in rows])

    for row, scaled_iso_score in zip(
        rows, (iso_scores - iso_scores.min()) / np.ptp(iso_scores)
    ):
        votes = sum(
            row[f"{model_name}_score"] > 0.5
            for model_name in ("boost", "leaf", "forest")
        )
        assert row["seq_vote"] == votes + (
            row["iso_score"] > np.quantile(iso_scores, 0.95)
        )
        assert row["final_score"] == pytest.approx(
            (row["boost_score"] + scaled_iso_score) / 2
        )
    top_device_id = min(rows, key=lambda row: (-row["final_score"], row["device_id"]))[
        "device_id"
    ]
    for marker in ("scalper", "gang_member"):
        assert enrichment[marker, 10][2:5] == (
            1,
            60 / 122,
            int(top_device_id.startswith("scalper")),
        )
