"""Shared operators shuffle few rows and return the same results regardless of key skew."""

import io
import re
from collections import Counter
from contextlib import redirect_stdout
from datetime import date

import pytest
from pyspark.sql import functions as F
from ringsieve.catalog import JOBS
from ringsieve.extracts.orders import order_detail
from ringsieve.extracts.profile import ORDER_COUNT_THRESHOLD, build_device_profile
from ringsieve.gangs import evolution
from ringsieve.gangs.evolution import PeriodGangs, load_orders_and_tickets
from ringsieve.operators import crowds as crowds_module
from ringsieve.operators.crowds import SkewedKeys
from ringsieve.operators.joins import bloom_prefilter
from ringsieve.settings import CURRENT, DEFAULT_SETTINGS
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    configured,
    collect_validated,
    make_df,
    collect_by_key,
    make_order,
    make_ticket,
)

QUIET_DEVICES = 100


@pytest.fixture
def town(warehouse):
    """Synthetic warehouse with one high-volume device and many single-order ones, one IP and one passenger per order."""
    devices = ["busy"] * 8 + [f"quiet{i}" for i in range(QUIET_DEVICES)]
    orders = [make_order(device, ip="10.0.0.1") for device in devices]
    return warehouse(
        raw_orders=orders,
        tickets=[
            make_ticket(row, p_card_num=f"card{row['order_no']}") for row in orders
        ],
    )


@pytest.fixture
def shuffling(spark):
    """Disable automatic broadcast joins so that queries are planned as they would be for large tables."""
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def many_crowds(monkeypatch):
    """Lower the skew threshold so that both the skewed and non-skewed paths receive rows."""
    monkeypatch.setattr(crowds_module, "CROWD_ROWS", 6)


def count_shuffles_with_column(df, column):
    """Return the number of shuffles in the physical plan whose input includes ``column``."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", plan.getvalue()))


def count_shuffled_rows(df):
    """Run the query and return the total number of shuffle records written."""

    def sum_records_written(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_records_written(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_records_written(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            sum_records_written(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_records_written(df._jdf.queryExecution().executedPlan())


def assert_matches_reference_sql(spark, data_dir, job_name):
    assert_same_rows(
        collect_validated(job_name, JOBS[job_name](spark, data_dir)),
        run_reference_sql(data_dir, job_name),
    )


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives_and_no_shuffle(
    spark,
):
    df = spark.range(40_000).select((F.col("id") % 20_000).cast("string").alias("key"))
    filtered_df = bloom_prefilter(df, df.filter("int(key) < 5000"), "key")
    key_counts = Counter(row.key for row in filtered_df.collect())
    assert set(map(str, range(5000))) <= set(key_counts) and len(key_counts) < 5050
    assert set(key_counts.values()) == {2}
    assert count_shuffled_rows(filtered_df) == 0
    assert bloom_prefilter(df, df.limit(0), "key").isEmpty()


@pytest.mark.parametrize("crowded", [set(), {"hot"}, {None}, {"hot", None}])
def test_skew_aware_joins_match_plain_joins(spark, crowded):
    keys = ["hot"] * 40 + [None] * 30 + ["a", "a", "b", "unknown"]
    facts_df = make_df(
        spark, [(key, i // 2) for i, key in enumerate(keys)], "key string, place int"
    )
    lookup_df = make_df(
        spark,
        [("hot", 1), ("hot", 1), ("hot", 2), ("a", 3), ("a", 3), (None, 4)],
        "key string, value int",
    )
    skewed_keys = SkewedKeys("key", frozenset(crowded))
    assert SkewedKeys.of("key", facts_df, lookup_df, crowd_rows=20).values == {
        "hot",
        None,
    }
    for actual_df, expected_df in (
        (
            skewed_keys.expand(facts_df, lookup_df),
            facts_df.join(lookup_df.distinct(), "key", "left"),
        ),
        (
            skewed_keys.lookup(facts_df, lookup_df, distinct=True),
            facts_df.distinct().join(lookup_df, "key", "left"),
        ),
    ):
        assert Counter(actual_df.collect()) == Counter(expected_df.collect())


def test_profile_joins_do_not_shuffle_order_amounts(spark, shuffling, town):
    profile_df = build_device_profile(spark, town, order_floor=ORDER_COUNT_THRESHOLD)
    assert count_shuffles_with_column(profile_df, "adult_price") == 0
    assert collect_by_key(profile_df)["busy"]["flight_uid_card_num_cnt"] == 8


def test_profile_with_skewed_keys_matches_reference_sql(spark, rough_dir, many_crowds):
    assert_matches_reference_sql(spark, rough_dir, "device_profile_export")


def test_order_detail_shuffles_orders_twice_and_never_shuffles_arrays(
    spark, shuffling, town
):
    detail_df = order_detail(spark, town, DEFAULT_SETTINGS.period(CURRENT), CURRENT)
    assert (
        count_shuffles_with_column(detail_df, "ip_city"),
        count_shuffles_with_column(detail_df, "card_nums"),
    ) == (2, 0)


def test_order_detail_for_one_device_does_not_shuffle_other_orders(
    spark, shuffling, town
):
    devices_df = make_df(spark, [("busy",)], "device_id string", 1)
    detail_df = order_detail(
        spark, town, DEFAULT_SETTINGS.period(CURRENT), CURRENT, devices_df
    )
    assert count_shuffled_rows(detail_df) < QUIET_DEVICES
    assert len(collect_by_key(detail_df, "order_no")) == 8


def test_order_detail_with_skewed_keys_matches_reference_sql(
    spark, rough_dir, many_crowds
):
    assert_matches_reference_sql(spark, rough_dir, "order_detail_export")


def test_member_bookings_are_filtered_without_a_shuffle(spark, shuffling, town):
    members_df = make_df(spark, [("gang", "busy")], "gang string, device_id string")
    gangs = PeriodGangs(
        members_df,
        *load_orders_and_tickets(spark, town, DEFAULT_SETTINGS.period(CURRENT)),
    )
    assert [
        (df.count(), count_shuffled_rows(df)) for df in gangs.member_bookings()
    ] == [(8, 0), (8, 0)]


def test_escaped_gangs_looks_up_only_entities_of_inactive_devices(
    spark, warehouse, settings, monkeypatch
):
    previous_order = make_order("gone", dt=date(2026, 4, 1), ip="10.0.0.0")
    data_dir = warehouse(
        raw_orders=[
            previous_order,
            *(make_order(f"new{n}", ip=f"10.0.0.{n}") for n in range(50)),
        ]
    )
    members_df = make_df(spark, [("gang", "gone")], "gang string, device_id string")
    previous_gangs = PeriodGangs(
        members_df, *load_orders_and_tickets(spark, data_dir, settings.period("prev"))
    )
    lookup_dfs, original_lookup = [], evolution.lookup
    monkeypatch.setattr(
        evolution,
        "lookup",
        lambda df, lookup_df, *on: lookup_dfs.append(lookup_df)
        or original_lookup(df, lookup_df, *on),
    )
    [escaped_gang] = evolution.escaped_gangs(
        spark, data_dir, settings, previous=previous_gangs
    ).collect()
    assert (escaped_gang.escaped_devs, escaped_gang.entities_still_alive) == (1, True)
    assert lookup_dfs[-1].collect() == [("ip", "10.0.0.0")]
