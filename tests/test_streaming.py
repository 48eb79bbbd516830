"""Streams give the batch result however their files arrive, and whenever they are stopped."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ringsieve.sources.store import KeyedTable
from ringsieve.streaming import arrivals
from tests.support import (
    DAY,
    NOON,
    to_arrow_table,
    assert_same_rows,
    run_reference_sql,
    configured,
    collect_validated,
    append_table_file,
    make_order,
    make_payment,
    collect_dicts,
)

STREAMS = [
    arrivals.stream_order_landing,
    arrivals.stream_device_rules,
    arrivals.stream_watchlist_alerts,
    arrivals.stream_shared_ip_bursts,
    arrivals.stream_refund_ledger_match,
]


@pytest.fixture
def arrive(spark, rough_dir, warehouse):
    """Delivers a third of the shuffled orders and payments, so that copies and matches land in different batches."""
    folder = warehouse()
    append_table_file(
        folder, "ip_watchlist", pq.read_table(f"{rough_dir}/ip_watchlist.parquet")
    )

    def deliver_third(number):
        for name in ("raw_orders", "payments"):
            table = pq.read_table(f"{rough_dir}/{name}.parquet")
            append_table_file(
                folder, name, table.take(list(range(number, len(table), 3)))
            )
        return folder

    with configured(spark, {"spark.sql.shuffle.partitions": "4"}):
        yield deliver_third


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_a_restarted_stream_takes_up_only_the_new_files(
    spark, arrive, settings, stream
):
    stream(spark, arrive(0), settings)
    arrive(1)
    folder = arrive(2)

    rows = collect_validated(
        stream.__name__, stream(spark, folder, settings, files_per_batch=1)
    )
    assert_same_rows(rows, run_reference_sql(folder, stream.__name__))


@pytest.mark.parametrize(
    "stream",
    [arrivals.stream_device_rules, arrivals.stream_refund_ledger_match],
    ids=["rules", "refunds"],
)
def test_a_batch_that_was_stored_but_not_acknowledged_counts_once(
    spark, arrive, settings, monkeypatch, stream
):
    upsert = KeyedTable.upsert

    def upsert_then_stop(table, rows, load):
        upsert(table, rows, load)
        raise RuntimeError("stopped")

    stream(spark, arrive(0), settings)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_then_stop)
        stream(spark, arrive(1), settings)
    folder = arrive(2)

    assert_same_rows(
        collect_dicts(stream(spark, folder, settings)),
        run_reference_sql(folder, stream.__name__),
    )


def test_a_refund_is_matched_for_two_weeks_and_placeholder_dates_do_no_harm(
    spark, warehouse, settings
):
    asked = {"usual": NOON, "never": datetime.max, "always": datetime.min}
    requests = [
        make_order(order_no=name, refund_apply_time=time)
        for name, time in asked.items()
    ]
    ledger = [
        {
            "orderid": "usual",
            "d": DAY + timedelta(days=lag),
            "opertype": "退款",
            "amt": -1,
        }
        for lag in (-1, 0, 14, 15)
    ]

    matches = arrivals.stream_refund_ledger_match(
        spark, warehouse(raw_orders=requests, payments=ledger), settings
    )

    assert dict(matches.select("order_no", "ledger_row_cnt").collect()) == {
        "usual": 2,
        "never": 0,
        "always": 0,
    }


def test_a_batch_reads_only_the_weeks_near_its_own_dates(
    spark, warehouse, settings, monkeypatch
):
    requests = [
        make_order(order_no=str(week), refund_apply_time=NOON - timedelta(weeks=week))
        for week in range(12)
    ]
    folder = warehouse(raw_orders=requests)
    arrivals.stream_refund_ledger_match(spark, folder, settings)
    append_table_file(
        folder,
        "payments",
        to_arrow_table(
            "payments",
            [
                make_payment("0", -1, "退款"),
                make_payment("x", -1, "退款", datetime.max.date()),
            ],
        ),
    )
    read, files = KeyedTable.read, []

    def read_and_record(table, partitions=None):
        rows = read(table, partitions)
        files.extend(
            rows.inputFiles()
            if partitions and table.path.endswith("refund_matches")
            else []
        )
        return rows

    monkeypatch.setattr(KeyedTable, "read", read_and_record)
    matches = arrivals.stream_refund_ledger_match(spark, folder, settings).collect()

    assert len(files) == 3 and len(matches) == 12
    assert [row.order_no for row in matches if row.ledger_row_cnt] == ["0"]


def test_landed_orders_are_unchanged_and_laid_out_by_date(spark, warehouse, settings):
    rows = [make_order("a", intercept_result=" padded "), make_order("NULL")]
    arrivals.stream_order_landing(spark, warehouse(raw_orders=rows * 2), settings)

    for zone, row in zip(("landed", "quarantine"), rows):
        stored = pq.read_table(
            Path(
                settings.output_dir, "order_landing", f"zone={zone}", f"dt={row['dt']}"
            )
        )
        assert (
            stored.to_pylist()
            == to_arrow_table("raw_orders", [row]).drop_columns("dt").to_pylist()
        )
