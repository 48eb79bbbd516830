"""Check the feature, gang and investigation jobs against hand-computed results on small synthetic warehouses."""

from dataclasses import replace
from datetime import date, timedelta

import pytest

from ringsieve.catalog import JOBS
from tests.support import (
    DAY,
    NOON,
    make_payment_attempt,
    collect_validated,
    make_order,
    make_payment,
    make_ring_tables,
    make_ticket,
)

EARLIER_DAY = date(2026, 4, 1)
NEXT_DAY = DAY + timedelta(days=1)


def seconds_after_noon(seconds):
    return NOON + timedelta(seconds=seconds)


def collect_job_rows(job_name, *args, **kwargs):
    """Run a job and return its rows as tuples, sorted by their string representation."""
    return sorted(
        (
            tuple(row.values())
            for row in collect_validated(job_name, JOBS[job_name](*args, **kwargs))
        ),
        key=str,
    )


def test_gang_list_returns_twenty_gangs_per_page(spark, warehouse):
    data_dir = warehouse(
        **make_ring_tables({f"d{n:02d}": [f"{n}a", f"{n}b"] for n in range(21)})
    )
    assert [
        row[:3] for row in collect_job_rows("gang_list", spark, data_dir, page=2)
    ] == [("d20", 20, 2)]


def test_device_orders_are_filtered_by_period_and_paginated_by_fifty(spark, warehouse):
    orders = [
        make_order(order_no=f"{n:02d}", create_time=seconds_after_noon(-n))
        for n in range(52)
    ] + [make_order(order_no="old", dt=EARLIER_DAY)]
    requested_pages = [(None, 2), ("prev", None), ("cur", 3)]
    requests = [
        {
            "request_id": n,
            "request_kind": "device",
            "value_a": "device",
            "period_name": period,
            "page_no": page,
        }
        for n, (period, page) in enumerate(requested_pages)
    ]
    data_dir = warehouse(
        raw_orders=orders,
        tickets=[make_ticket(orders[0], p_card_num=card) for card in "fedcba"],
        lookup_requests=requests,
    )
    assert [
        (*row[:3], row[4], row[-2])
        for row in collect_job_rows("device_order_pages", spark, data_dir)
    ] == [
        (0, 51, 52, "01", None),
        (0, 52, 52, "00", list("abcde")),
        (1, 1, 1, "old", None),
    ]


def test_gang_with_replaced_devices_is_continued_and_inactive_gang_is_escaped(
    spark, warehouse, settings
):
    previous_tables = make_ring_tables(
        dict.fromkeys("abc", "12") | dict.fromkeys("pqr", "34"),
        dt=EARLIER_DAY,
        total_price=100,
    )
    current_tables = make_ring_tables(dict.fromkeys("axy", "125"), total_price=500)
    job_args = (
        spark,
        warehouse(
            **{
                name: previous_tables[name] + current_tables[name]
                for name in previous_tables
            }
        ),
        settings,
    )

    assert collect_job_rows("shared_entity_pairs", *job_args) == [
        (*pair, 2) for pair in ("ab", "ac", "bc", "pq", "pr", "qr")
    ]
    assert collect_job_rows("gang_transitions", *job_args, transition="continued") == [
        ("a", "a", 3, 3, 1, 1 / 3, 2 / 3, 0.4, "continued")
    ]
    assert [row[2:] for row in collect_job_rows("transition_members", *job_args)] == [
        (period, device_id, device_id == "a", 6, 0, 0)
        for period, device_ids in (("cur", "axy"), ("prev", "abc"))
        for device_id in device_ids
    ]
    assert collect_job_rows("escaped_gangs", *job_args) == [
        ("a", 3, 2, 2 / 3, True),
        ("p", 3, 3, 1, False),
    ]
    assert collect_job_rows("device_survival", *job_args) == [(6, 3, 1, 1 / 6)]


def test_devices_are_screened_and_aggregated_across_business_lines(
    spark, warehouse, settings
):
    boundary_values = {
        "refund_order_cnt": ("1", "0"),
        "comp_total_amount": ("0.01", "0"),
        "min_refund_pay_interval_sec": ("3600", "3601"),
        "distinct_user_id_cnt": ("2", "1"),
        "distinct_pay_tool_cnt": ("3", "2"),
        "distinct_traveler_cnt": ("5", "4"),
        "scalper_cnt": ("1", "0"),
        "intercept_cnt": ("1", "0"),
        "night_order_cnt": ("30", "29"),
    }
    cases = [
        ("hotel", metric, 100, {metric: risky})
        for metric, (risky, _) in boundary_values.items()
    ]
    cases += [
        (
            "hotel",
            "harmless",
            100,
            {metric: benign for metric, (_, benign) in boundary_values.items()},
        )
    ]
    cases += [
        (line, "at the floors", order_threshold, {"scalper_cnt": "1"})
        for line, order_threshold in (("hotel", 3), ("ticket", 3), ("travel", 2))
    ]
    cases += [
        (line, "device", order_threshold + 1, {"user_ids": "[u,v]"})
        for line, order_threshold in (("hotel", 3), ("ticket", 3), ("travel", 2))
    ]
    export_rows = [
        {
            "row_id": row_id,
            "file_name": f"26.08.27_{line}.csv",
            "device_id": device_id,
            "total_order_cnt": str(order_count),
            **extra_fields,
        }
        for row_id, (line, device_id, order_count, extra_fields) in enumerate(cases)
    ]
    data_dir = warehouse(
        line_exports=export_rows,
        raw_orders=[
            make_order(user_id="u", status=39 if n else 1, pay_ok=1, total_price=5)
            for n in range(6)
        ],
    )

    assert collect_job_rows(
        "prescreen_cross_line", spark, data_dir, settings
    ) == sorted(
        [(metric, ["hotel"], ["hotel"]) for metric in boundary_values]
        + [("device", ["flight", "hotel", "ticket", "travel"], ["flight"])]
    )
    assert collect_job_rows("cross_line_risk", spark, data_dir)[-1] == (
        "device",
        4,
        17,
        5,
        30,
        0,
        5 / 17,
        0,
        2,
        0,
    )


def test_refund_reconciliation_distinguishes_absent_no_refund_and_refund(
    spark, warehouse
):
    data_dir = warehouse(
        raw_orders=[
            make_order(None, order_no="1", status=39, refund_apply_time=NOON),
            make_order(order_no="2", dt=EARLIER_DAY),
        ],
        payments=[
            make_payment("1", 100),
            make_payment("1", -80, "退款"),
            make_payment("2", 5),
        ],
        payment_accounts=[make_payment_attempt("1", "card")],
        settlements=[{"order_no": "1", "dt": DAY, "check_type": "出票", "income": 99}],
    )
    assert collect_job_rows("refund_source_reconciliation", spark, data_dir) == [
        (EARLIER_DAY, False, False, "no_refund", "absent", 1, 5, 0, 0, 0),
        (DAY, True, True, "refund", "no_refund", 1, 100, 80, 99, 0),
    ]


def test_streams_deduplicate_orders_and_devices(spark, warehouse, settings):
    orders = [
        make_order(device_id, ip="3.3.3.3", total_price=1) for device_id in "aabc"
    ] + [make_order(device_id, ip="2.2.2.2") for device_id in "bbc"]
    orders[0] |= {
        "user_id": "u",
        "pay_time": NOON,
        "refund_apply_time": seconds_after_noon(601),
        "create_time": seconds_after_noon(-6 * 3600),
    }
    orders[1] |= {"user_id": "v"}
    job_args = (
        spark,
        warehouse(
            raw_orders=orders * 2, ip_watchlist=[{"entry_no": 7, "ip": "3.3.x.x"}]
        ),
        settings,
    )

    assert collect_job_rows("stream_shared_ip_bursts", *job_args) == [
        ("3.3.3.3", DAY, 3, 4, 1, seconds_after_noon(-6 * 3600), NOON)
    ]
    assert collect_job_rows("stream_watchlist_alerts", *job_args) == [
        (7, DAY, None, 4, 3, 4)
    ]
    assert collect_job_rows("stream_device_rules", *job_args)[0] == (
        "a",
        2,
        0,
        1,
        601,
        0,
        1,
        0,
        1,
        1,
    )
