"""Tests with hand-computed results for the profile, order detail, event log, line exports and account bridge."""

import csv
from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ringsieve import columns
from ringsieve.extracts import exchange, orders
from ringsieve.extracts import profile as profile_jobs
from ringsieve.gangs.identity import identity_gang_detection
from ringsieve.session import spool
from ringsieve.sources.schemas import PROFILE_SCHEMA
from ringsieve.sources.store import OutputStore, Table
from tests.support import (
    DAY,
    NOON,
    to_arrow_table,
    make_payment_attempt,
    make_claim,
    append_table_file,
    make_df,
    collect_by_key,
    make_order,
    make_payment,
    get_physical_plan,
    collect_dicts,
    make_ticket,
    write_warehouse,
    write_warehouse,
)


@pytest.fixture(scope="module")
def profile(spark, tmp_path_factory):
    family_order = make_order("family", order_no="F", pay_ok=1, total_price=100)
    tables = {
        "raw_orders": [
            *[family_order] * 3,
            *(
                make_order(name, order_no=name)
                for name in ("booked twice", "two claims", "unpaid claim", "no ledger")
            ),
            *(make_order("100 users", user_id=str(i)) for i in range(100)),
            *(
                make_order("100 users and none", user_id=user_id)
                for user_id in [None, *map(str, range(100))]
            ),
            make_order(
                "clock",
                create_time=datetime(2026, 7, 4, 6, 59, 59, 999999),
                m_discount=float("nan"),
            ),
            make_order("clock", create_time=datetime(2026, 7, 6, 7), m_discount=0.5),
            make_order(
                "clock",
                create_time=None,
                pay_time=NOON,
                refund_apply_time=NOON - timedelta(seconds=1.9),
            ),
            make_order(
                "clock",
                create_time=None,
                pay_time=NOON,
                refund_apply_time=NOON + timedelta(seconds=600.9),
            ),
            *(make_order(invalid_id) for invalid_id in (None, "", " ", "null", "NULL")),
            make_order("Null"),
            *(make_order("absurd", m_discount=discount) for discount in (1e12, 0.0)),
        ],
        "tickets": [
            make_ticket(family_order, p_card_num=card, s_flight_num=flight)
            for card in "ab"
            for flight in "xy"
        ],
        "payments": [
            make_payment("F", 60),
            make_payment("F", 60),
            make_payment("F", -5, "退款"),
        ],
        "payment_accounts": [
            make_payment_attempt("F", card="card"),
            make_payment_attempt("F", message='{"thirdUid":"wallet"}'),
            make_payment_attempt("F", message='{"thirdUid":"cut off'),
            make_payment_attempt("no ledger", card="card"),
        ],
        "compensations": [
            *(make_claim("booked twice", amount) for amount in (100, 100, None)),
            *(make_claim("two claims", amount) for amount in (100, 50, 50)),
            make_claim("unpaid claim", 9, status="PAY_SUCCESS"),
            make_claim("unpaid claim", 9, snapshot=date(2026, 6, 1)),
        ],
    }
    warehouse_dir = write_warehouse(tmp_path_factory.mktemp("profile"), **tables)
    rows = collect_dicts(profile_jobs.build_device_profile(spark, warehouse_dir))
    return collect_by_key(
        [
            {column.removeprefix("flight_"): value for column, value in row.items()}
            for row in rows
        ]
    )


def test_duplicates_passengers_and_payment_methods_do_not_fan_out_orders(profile):
    row = profile["family"]
    assert (row["total_order_cnt"], row["pay_ok_order_amount"]) == (1, 100)
    assert (row["pr_total_pay"], row["refund_amount"]) == (120, -5)
    assert (row["uid_card_num_cnt"], row["uid_card_info"]) == (2, ["a", "b"])
    assert row["pay_tool_detail"] == ["card", "wallet"]
    assert profile["no ledger"]["pay_tool_detail"] == []


def test_duplicate_claims_count_once(profile):
    paid_amounts = [
        profile[device_id]["comp_total_amount"]
        for device_id in ("booked twice", "two claims", "unpaid claim")
    ]
    assert paid_amounts == [100, 200, None]


def test_list_over_size_limit_is_null_but_still_counted(profile):
    assert len(profile["100 users"]["distinct_user_id"]) == 100
    assert profile["100 users and none"]["distinct_user_id"] is None
    assert profile["100 users and none"]["distinct_user_id_cnt"] == 100


def test_time_boundaries_and_missing_values(profile):
    row = profile["clock"]
    assert (row["night_order_cnt"], row["weekend_order_cnt"], row["avg_discount"]) == (
        1,
        1,
        0.5,
    )
    assert (row["min_refund_pay_interval_sec"], row["max_refund_pay_interval_sec"]) == (
        -1,
        600,
    )
    assert row["cardinality_refund_pay_time_diff"] == 3
    assert profile["absurd"]["avg_discount"] == 5e11
    assert profile.keys() & {None, "", " ", "null", "NULL", "Null"} == {"Null"}


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            columns.cleaned,
            {
                "　a b\t": "a b",
                " N/A ": None,
                "NaN": None,
                "": None,
                "nano": "nano",
                "\xa0": None,
            },
        ),
        (
            columns.valid_ip,
            {
                " 1.2.3.4": "1.2.3.4",
                "0": None,
                "NULL": None,
                "a.b": None,
                "::1f": "::1f",
            },
        ),
        (
            exchange.parse_whole_number,
            {"6.0": 6, "-07": -7, "6.5": None, "1e3": None, "６": None, "9" * 19: None},
        ),
        (
            exchange.parse_amount,
            {
                "1.005": Decimal("1.01"),
                "-1.0049": -1,
                "0." + "9" * 50: 1,
                "+1": None,
                "1.": None,
                "9" * 17: None,
            },
        ),
        (
            exchange.parse_timestamp,
            {
                "2026-07-01 12:00:00.0": NOON,
                "2026-02-30 00:00:00": None,
                "2026-07-01": None,
                "2026-07-01 24:00:00": None,
            },
        ),
        (
            exchange.parse_prefix_date,
            {"26.07.01": DAY, "2026-07-01": DAY, "26.02.30": None, "": None},
        ),
        (
            exchange.parse_string_list,
            {
                """["a,b", ' c', "null", "c"]""": ["a,b", "c", "c"],
                "[007, 1.0]": ["007", "1.0"],
                '["a","b': ["a", "b"],
                "bare": ["bare"],
                "[]": None,
                "['N/A']": None,
                str(["x"] * 5000): ["x"] * 5000,
            },
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_raw_values_are_cleaned_and_parsed(spark, function, cases):
    raw_df = make_df(
        spark, [(raw_value,) for raw_value in [*cases, None]], "cell string"
    )
    parsed_rows = collect_dicts(raw_df.withColumn("value", function(F.col("cell"))))
    assert {row["cell"]: row["value"] for row in parsed_rows} == cases | {None: None}


def test_profile_scans_orders_twice_and_filters_low_activity_devices_early(
    spark, warehouse, settings, monkeypatch
):
    warehouse_dir = warehouse(
        raw_orders=[
            make_order(device_id, is_scalper="是")
            for device_id in ["busy"] * 6 + ["quiet"] * 5
        ]
    )
    spooled_dfs = []
    monkeypatch.setattr(
        profile_jobs, "spool", lambda df: spooled_dfs.append(df) or spool(df)
    )

    profile_df = profile_jobs.load_screened_profile(spark, warehouse_dir, settings)

    scan_counts = [
        sum(
            "FileScan" in line and "uid#" in line
            for line in get_physical_plan(df).splitlines()
        )
        for df in [*spooled_dfs, profile_df]
    ]
    assert scan_counts == [2, 0] and "SortAggregate" not in get_physical_plan(
        spooled_dfs[0]
    )
    assert {row.device_id for row in spooled_dfs[0].collect()} == {"busy"}


def test_profile_export_uses_configured_window_and_keeps_a_snapshot_per_date(
    spark, warehouse, settings
):
    warehouse_dir = warehouse(
        raw_orders=[
            make_order(dt=DAY + timedelta(days=day), is_scalper="是")
            for day in range(10)
        ]
    )
    week_settings = replace(
        settings, as_of=DAY + timedelta(days=8), days=7, backfill=True
    )

    assert (
        profile_jobs.device_profile_export(spark, warehouse_dir, settings)
        .first()
        .flight_total_order_cnt
        == 10
    )
    assert (
        profile_jobs.device_profile_export(spark, warehouse_dir, week_settings)
        .first()
        .flight_total_order_cnt
        == 7
    )
    assert OutputStore(spark, settings.output_dir).snapshot_dates(
        "device_profile_export"
    ) == [week_settings.as_of, settings.as_of]


def test_imported_profile_csv_is_cleaned_typed_and_usable_without_a_warehouse(
    spark, tmp_path, settings
):
    csv_rows = [
        {
            "device_id": " 007",
            "flight_total_order_cnt": "6.0",
            "flight_uid_card_info": "['x', 'null', ' y']",
        },
        {"device_id": "007", "flight_total_order_cnt": "9"},
        {
            "device_id": "b",
            "flight_avg_discount": "inf",
            "flight_min_discount": "5e-1",
            "flight_uid_card_info": "[]",
        },
        {"device_id": "N/A"},
    ]
    with open(
        tmp_path / "26.08.27_base.csv", "w", encoding="utf-8-sig", newline=""
    ) as file:
        writer = csv.DictWriter(file, [*PROFILE_SCHEMA.names, "extra"])
        writer.writeheader()
        writer.writerows(csv_rows)

    profile_rows = collect_dicts(
        exchange.profile_csv_import(spark, str(tmp_path), settings).orderBy("device_id")
    )
    gangs_df = identity_gang_detection(
        spark, str(tmp_path), replace(settings, from_stored=True)
    )

    assert [
        {column: value for column, value in row.items() if value is not None}
        for row in profile_rows
    ] == [
        {
            "device_id": "007",
            "flight_total_order_cnt": 6,
            "flight_uid_card_info": ["x", "y"],
        },
        {"device_id": "b", "flight_min_discount": 0.5},
    ]
    assert gangs_df.filter("community_id = 0").count() == 3


def test_order_detail_includes_late_payments_and_filters_by_device_list(
    spark, warehouse, settings
):
    old_order = make_order("listed", order_no="old", dt=date(2026, 5, 28))
    warehouse_dir = warehouse(
        raw_orders=[
            old_order,
            make_order("listed", order_no="new"),
            make_order("loner"),
            make_order("unknown"),
            make_order("unlisted"),
        ],
        tickets=[
            make_ticket(old_order),
            make_ticket(old_order, dt=DAY, p_card_num="loaded too late"),
        ],
        payments=[make_payment("old", 80)],
        settlements=[
            {"order_no": "new", "dt": DAY, "check_type": "退票", "expense": 7}
        ],
    )
    devices_df = make_df(
        spark,
        [("listed", 3), ("listed", 4), ("loner", -1), ("unknown", None)],
        "device_id string, community_id long",
    )

    detail_by_order = collect_by_key(
        orders.order_detail_export(
            spark, warehouse_dir, settings, device_list=devices_df
        ),
        "order_no",
    )

    checked_columns = ("period_name", "pay_amount", "refund_amount", "card_nums")
    assert {
        order_no: [row[column] for column in checked_columns]
        for order_no, row in detail_by_order.items()
    } == {
        "old": ["prev", 80, 0, []],
        "new": ["cur", None, 7, None],
    }


def test_event_export_rerun_overwrites_only_requested_partitions(
    spark, warehouse, settings
):
    next_day = DAY + timedelta(days=1)
    warehouse_dir = warehouse(
        raw_orders=[
            make_order(dt=day, pay_ok=1) for day in (DAY, next_day) for _ in range(6)
        ]
    )
    orders.order_event_export(spark, warehouse_dir, settings)
    append_table_file(
        warehouse_dir,
        "raw_orders",
        to_arrow_table("raw_orders", [make_order(dt=DAY), make_order(dt=next_day)]),
    )
    orders.order_event_export(
        spark, warehouse_dir, settings, first_day=next_day, last_day=next_day
    )

    stored_df = (
        OutputStore(spark, settings.output_dir).daily("order_event_export").read()
    )
    assert dict(stored_df.groupBy("dt").count().collect()) == {DAY: 6, next_day: 7}


def test_event_export_screens_devices_on_full_period_regardless_of_date_range(
    spark, warehouse, settings
):
    days = [date(2026, month, day) for month in (6, 7, 8) for day in (1, 20)]
    warehouse_dir = warehouse(
        raw_orders=[make_order(dt=day, pay_ok=1) for day in [*days, date(2026, 9, 1)]]
    )
    backfill_settings = replace(settings, backfill=True)

    def run_export(**date_range):
        return sorted(
            row.dt
            for row in orders.order_event_export(
                spark, warehouse_dir, backfill_settings, **date_range
            ).collect()
        )

    assert (
        run_export(last_day=date(2026, 6, 30)) + run_export(first_day=date(2026, 7, 1))
        == days
    )
    assert run_export(first_day=days[2], last_day=days[2]) == [days[2]]
    assert (
        sorted(
            row.dt
            for row in OutputStore(spark, settings.output_dir)
            .daily("order_event_export")
            .read()
            .collect()
        )
        == days
    )
    with pytest.raises(ValueError, match="current period"):
        run_export(first_day=date(2026, 5, 28))


def test_export_ingest_reads_latest_or_previous_snapshot_and_logs_dropped_duplicates(
    spark, warehouse, settings, caplog
):
    export_rows = [
        ("26.08.27_hotel.csv", " a ", "1"),
        ("2026-08-27_hotel.csv", "a", "2"),
        ("26.05.29_hotel.csv", "a", "3"),
        ("26.08.20_travel.csv", "a", "4"),
        ("26.99.99_travel.csv", "a", "5"),
    ]
    column_names = ("file_name", "device_id", "total_order_cnt")
    warehouse_dir = warehouse(
        line_exports=[
            {"row_id": row_id, **dict(zip(column_names, row))}
            for row_id, row in enumerate(export_rows)
        ]
    )

    def run_ingest(skip_snapshots):
        df = exchange.export_ingest(
            spark, warehouse_dir, settings, skip_snapshots=skip_snapshots
        )
        return dict(df.select("biz_line", "total_order_cnt").collect())

    with caplog.at_level("INFO", "ringsieve"):
        assert run_ingest(0) == {"hotel": 1, "travel": 4}
    assert "1 repeated rows dropped" in caplog.text and "differ in date" in caplog.text
    assert run_ingest(1) == {"hotel": 3}


def test_bridge_upsert_merges_new_partitions_and_late_arriving_files(
    spark, warehouse, settings, caplog
):
    warehouse_dir = warehouse(
        raw_orders=[
            make_order(user_id="u", dt=date(2026, 6, 3)),
            make_order(user_id=" u"),
            make_order(user_id="N/A"),
        ]
    )
    orders.device_account_bridge_upsert(spark, warehouse_dir, settings)
    late_order = make_order(
        user_id="u", dt=date(2026, 7, 20), create_time=datetime(2026, 1, 1)
    )
    append_table_file(
        warehouse_dir,
        "raw_orders",
        to_arrow_table(
            "raw_orders",
            [late_order, late_order, make_order(user_id="u"), make_order(user_id="v")],
        ),
    )

    expected = [
        ("device", "u", 4, late_order["create_time"], NOON, late_order["dt"]),
        ("device", "v", 1, NOON, NOON, DAY),
    ]
    with caplog.at_level("INFO", "ringsieve.extracts"):
        for _ in range(2):
            assert (
                sorted(
                    orders.device_account_bridge_upsert(
                        spark, warehouse_dir, settings
                    ).collect()
                )
                == expected
            )
    assert [message for message in caplog.messages if "merged" in message] == [
        "merged the 6 order rows loaded in 2026-07"
    ]


def test_bridge_upsert_is_idempotent_when_a_merged_month_was_not_recorded(
    spark, warehouse, settings, monkeypatch
):
    def fail_write(*_):
        raise RuntimeError("stopped")

    warehouse_dir = warehouse(raw_orders=[make_order(user_id="u")])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Table, "write", fail_write)
        orders.device_account_bridge_upsert(spark, warehouse_dir, settings)

    assert orders.device_account_bridge_upsert(
        spark, warehouse_dir, settings
    ).collect() == [("device", "u", 1, NOON, NOON, DAY)]


def test_bridge_upsert_reprocesses_a_month_corrected_in_place(
    spark, tmp_path, settings
):
    for user_id in ("mistyped", "corrected"):
        warehouse_dir = write_warehouse(
            tmp_path / user_id, raw_orders=[make_order(order_no="1", user_id=user_id)]
        )
        assert orders.device_account_bridge_upsert(
            spark, warehouse_dir, settings
        ).select("user_id").collect() == [(user_id,)]
