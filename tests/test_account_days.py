"""Tests with hand-computed results for the account-by-day table, bursts, claims and account links."""

import statistics
from datetime import date, datetime, timedelta

import pytest
from ringsieve.behavior.claims import device_claim_profile
from ringsieve.gangs.account_links import account_link_graph
from ringsieve.sources.store import OutputStore
from tests.support import (
    DAY,
    NOON,
    make_payment_attempt,
    make_claim,
    make_order,
    make_ticket,
)

NEXT_DAY = DAY + timedelta(days=1)
AUGUST = datetime(2026, 8, 1)


def test_claim_counts_once_per_device_sharing_its_join_key(spark, warehouse):
    shared_columns = {"dom_inter": 1, "main_order_no": "key"}
    device_offsets = [("a", 0), ("a", 50), ("b", 100)]
    orders = [
        make_order(
            device, create_time=AUGUST + timedelta(seconds=offset), **shared_columns
        )
        for device, offset in device_offsets
    ]
    outcomes = [
        (500, "pay_success"),
        (500, "pay_success"),
        (800, "pay_success"),
        (9, "rejected"),
        (9, "REJECTED"),
    ]
    claims = [
        make_claim("key", *outcome)
        | {"create_time": AUGUST + timedelta(seconds=60.5 + offset)}
        for offset, outcome in enumerate(outcomes)
    ]
    warehouse_dir = warehouse(
        raw_orders=orders,
        compensations=[*claims, *claims, make_claim("key", 1), make_claim("other", 1)],
    )

    amount_stats = (
        1800,
        800,
        600,
        pytest.approx(statistics.stdev([500, 500, 800])),
        500,
        pytest.approx(740),
        1,
    )
    assert sorted(device_claim_profile(spark, warehouse_dir).collect()) == [
        ("a", 5, 1, 3, 0, 1, 0.2, 60.5, 62.5, *amount_stats),
        ("b", 5, 1, 3, 0, 1, 0.2, -39.5, -37.5, *amount_stats),
    ]


def test_accounts_are_linked_by_identifier_type_and_grouped_transitively(
    spark, warehouse, settings
):
    def make_user_order(user_id, **columns):
        return make_order(None, user_id=user_id, **{"create_time": AUGUST} | columns)

    orders = [
        make_user_order("a::1", ip="same"),
        make_user_order("b", ip="same"),
        make_user_order("b", ip="more"),
        make_user_order("a::1", ip="more"),
        make_user_order("c"),
        make_user_order("d"),
    ]
    orders += [
        make_user_order("other kind", contact_mob="same"),
        make_user_order("alone"),
        make_user_order("too early", ip="same", create_time=NOON),
    ]
    warehouse_dir = warehouse(
        raw_orders=orders * 2,
        tickets=[
            make_ticket(orders[1], p_card_num="7"),
            make_ticket(orders[4], p_card_num="7 "),
        ],
        payment_accounts=[
            make_payment_attempt(orders[4]["order_no"], " x"),
            make_payment_attempt(orders[5]["order_no"], "x"),
        ],
    )

    assert sorted(account_link_graph(spark, warehouse_dir, settings).collect()) == [
        ("a::1", 0, 1, 0, 0, "a::1", 4),
        ("alone", 0, 0, 0, 0, "alone", 1),
        ("b", 0, 1, 0, 1, "a::1", 4),
        ("c", 1, 0, 0, 1, "a::1", 4),
        ("d", 1, 0, 0, 0, "a::1", 4),
        ("other kind", 0, 0, 0, 0, "other kind", 1),
    ]
    assert OutputStore(spark, settings.output_dir).snapshot_dates(
        "account_link_graph"
    ) == [date(2026, 8, 27)]
