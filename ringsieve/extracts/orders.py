"""Extracts at order grain: the event log, the order detail, the refund reconciliation and the account bridge."""

from __future__ import annotations

import logging
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringsieve.columns import (
    CANCELLED_STATUSES,
    REFUNDED_STATUSES,
    SCALPER_FLAG_VALUE,
    cleaned,
    epoch_micros,
)
from ringsieve.extracts.profile import ORDER_COUNT_THRESHOLD
from ringsieve.operators.crowds import SkewedKeys
from ringsieve.operators.joins import lookup, bloom_prefilter, tiled_join
from ringsieve.session import create_small_df, spool, run_concurrently_as_list
from ringsieve.settings import CURRENT, DEFAULT_SETTINGS, PREVIOUS, Period, Settings
from ringsieve.sources.bookings import (
    aggregate_ledger,
    prepare_orders,
    aggregate_paid_compensations,
    extract_pay_tools,
    aggregate_settlements,
    prepare_tickets,
)
from ringsieve.sources.schemas import MONEY, ORDER_DETAIL_SCHEMA
from ringsieve.sources.store import KeyedTable, OutputStore

log = logging.getLogger(__name__)

# Maps each array column of the order detail to the ticket column it is collected from.
TICKET_ARRAY_COLUMNS = {
    "card_nums": "p_card_num",
    "mobiles": "p_mobile",
    "flight_nums": "s_flight_num",
    "dep_dates": "s_dep_date",
    "dep_times": "s_dep_time",
    "cabins": "s_cabin",
    "passenger_genders": "p_gender",
    "passenger_birthdays": "p_birthday",
}

_BRIDGE_KEYS = ["device_id", "user_id"]
_BRIDGE_SCHEMA = """device_id string, user_id string, order_cnt bigint, first_seen_time timestamp_ntz,
    last_seen_time timestamp_ntz, last_load_date date, shares array<struct<month: date, order_cnt: bigint,
    first_seen_time: timestamp_ntz, last_seen_time: timestamp_ntz, last_load_date: date>>"""


def order_event_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Write the order lifecycle events of suspicious devices, partitioned by load date, for timeline analysis.

    There is one row per event, passenger and pay tool. A rerun overwrites only the partitions from ``first_day`` to
    ``last_day``, which default to the current period and must lie within it. Devices are always flagged over the
    whole period, so incremental exports add up to the same result as a full export.
    """
    period = settings.period(CURRENT)
    export_period = Period(first_day or period.first_day, last_day or period.last_day)
    if export_period.first_day < period.first_day or (
        period.last_day and export_period.last_day > period.last_day
    ):
        raise ValueError(f"the days to export must lie in the current period, {period}")
    open_period = period.open_ended()
    order_rows = prepare_orders(
        spark.read.parquet(f"{data_dir}/raw_orders.parquet"), period
    )
    tickets = prepare_tickets(
        spark.read.parquet(f"{data_dir}/tickets.parquet"), open_period
    )
    ledger = aggregate_ledger(
        spark.read.parquet(f"{data_dir}/payments.parquet"), open_period
    )
    pay_tools = extract_pay_tools(
        spark.read.parquet(f"{data_dir}/payment_accounts.parquet"), open_period
    )
    claims = aggregate_paid_compensations(
        spark.read.parquet(f"{data_dir}/compensations.parquet"), open_period
    )

    is_paid = F.col("pay_ok") == 1
    has_risk_signal = (
        (2 * F.count_if(is_paid) > F.count("*"))
        | (F.min("user_id") < F.max("user_id"))
        | (F.count_distinct("ip") >= 5)
        | (F.count_if(F.col("is_scalper") == SCALPER_FLAG_VALUE) > 0)
    )
    suspicious_devices = (
        order_rows.select(
            "order_no", "device_id", "pay_ok", "user_id", "ip", "is_scalper"
        )
        .distinct()
        .groupBy("device_id")
        .agg(
            ((F.count("*") > ORDER_COUNT_THRESHOLD) & has_risk_signal).alias("is_kept")
        )
        .filter(F.col("is_kept"))
    )

    event_times = {
        "create": F.col("create_time"),
        "pay": F.when(is_paid, F.col("pay_time")),
        "ticket": F.when(F.col("is_ticket_success") == 1, F.col("ticket_time")),
        "refund_apply": F.col("refund_apply_time"),
        "refund_done": F.col("refund_complete_time"),
        "cancel": F.when(
            F.col("status").isin(CANCELLED_STATUSES), F.col("last_updated")
        ),
    }
    id_cols = ["dt", "device_id", "order_no", "order_key", "user_id"]
    location_cols = [
        "ip",
        "ip_country",
        "ip_province",
        "ip_city",
        "dep_city",
        "arr_city",
    ]
    orders = (
        lookup(
            order_rows.filter(export_period.contains("dt")),
            suspicious_devices,
            "device_id",
            "left_semi",
        )
        .withColumns(event_times)
        .select(*id_cols, *location_cols, *event_times, "user_order_no", "order_amount")
        .distinct()
    )
    orders = lookup(orders, claims, "order_key", spread_by="order_no")
    orders = lookup(orders, ledger, "user_order_no", spread_by="order_no")
    passengers = tickets.select(
        "order_key", "p_passenger_name", "p_card_num", "p_mobile"
    ).distinct()
    orders, pay_tools, passengers = run_concurrently_as_list(
        spark, *(partial(spool, df) for df in (orders, pay_tools, passengers))
    )
    enriched = tiled_join(
        spool(tiled_join(orders, pay_tools, "user_order_no", "left")),
        passengers,
        "order_key",
        "left",
    )

    is_refund = F.col("event_type") == "refund_done"
    events = (
        enriched.unpivot(
            enriched.drop(*event_times).columns,
            list(event_times),
            "event_type",
            "event_time",
        )
        .filter((F.col("event_type") == "create") | F.col("event_time").isNotNull())
        .select(
            *id_cols,
            "event_type",
            "event_time",
            *location_cols,
            "pay_tool_id",
            "p_card_num",
            "p_mobile",
            "order_amount",
            F.when(is_refund, F.col("ledger_refund")).alias("refund_amount"),
            F.when(is_refund, F.col("compensation")).alias("compensation_amount"),
        )
    )
    return (
        OutputStore(spark, settings.output_dir)
        .daily("order_event_export")
        .write(events, export_period)
    )


def order_detail_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    previous_start_offset: int | None = None,
    device_list: DataFrame | None = None,
) -> DataFrame:
    """Write one snapshot per period, with one row per order and its amounts, pay tool and passengers.

    The current period starts ``settings.days`` days before the as-of date, the previous one
    ``previous_start_offset`` days before it (twice as many by default). A ``device_list`` of ``device_id``
    and ``community_id`` limits the export to its devices whose community is neither null nor -1.
    """
    store = OutputStore(spark, settings.output_dir)
    previous_period = Period.before(
        settings.as_of, previous_start_offset or 2 * settings.days, settings.days
    )
    if device_list is not None:
        device_list = (
            device_list.filter(F.col("community_id").cast("string") != "-1")
            .select("device_id")
            .distinct()
        )

    def export_snapshot(period_name: str, period: Period) -> DataFrame:
        detail = order_detail(spark, data_dir, period, period_name, device_list)
        return store.snapshot(
            "order_detail_export", settings.snapshot_date(period_name)
        ).write(detail)

    previous, current = run_concurrently_as_list(
        spark,
        partial(export_snapshot, PREVIOUS, previous_period),
        partial(export_snapshot, CURRENT, settings.period(CURRENT)),
    )
    return previous.unionByName(current)


def order_detail(
    spark: SparkSession,
    data_dir: str,
    period: Period,
    period_name: str,
    devices: DataFrame | None = None,
) -> DataFrame:
    """Build the order detail for a period, optionally filtered to ``devices``, which must be distinct.

    Payments can arrive after their order, so they are read from the period's first day with no end date.
    ``total_amount`` is the compensation paid, regardless of when it was claimed.
    """
    order_rows = prepare_orders(
        spark.read.parquet(f"{data_dir}/raw_orders.parquet"), period
    ).drop("ip_country", "ip_province")
    tickets = prepare_tickets(spark.read.parquet(f"{data_dir}/tickets.parquet"), period)
    settlements = aggregate_settlements(
        spark.read.parquet(f"{data_dir}/settlements.parquet"), period
    )
    ledger = aggregate_ledger(
        spark.read.parquet(f"{data_dir}/payments.parquet"), period.open_ended()
    )
    pay_tools = extract_pay_tools(
        spark.read.parquet(f"{data_dir}/payment_accounts.parquet"), period.open_ended()
    )
    claims = aggregate_paid_compensations(
        spark.read.parquet(f"{data_dir}/compensations.parquet")
    )

    if devices is not None:
        order_rows = bloom_prefilter(order_rows, devices, "device_id")
        tickets, settlements = (
            bloom_prefilter(df, order_rows, "order_key")
            for df in (tickets, settlements)
        )
        ledger, pay_tools = (
            bloom_prefilter(df, order_rows, "user_order_no")
            for df in (ledger, pay_tools)
        )
    payment_key_skew = SkewedKeys.of("user_order_no", order_rows)
    order_key_skew = SkewedKeys.of("order_key", order_rows)
    if devices is not None:
        order_rows = lookup(
            order_rows, devices.select("device_id"), "device_id", "left_semi"
        )
    passengers = tickets.groupBy("order_key").agg(
        *(
            F.sort_array(F.collect_set(column)).alias(name)
            for name, column in TICKET_ARRAY_COLUMNS.items()
        ),
        F.max("o_ip_country").alias("ip_country"),
        F.max("o_ip_province").alias("ip_province"),
    )
    min_pay_tools = pay_tools.groupBy("user_order_no").agg(
        F.min("pay_tool_id").alias("pay_tool_id")
    )

    # Orders are shuffled once per join key, which also deduplicates them; every other table is shuffled once.
    orders = order_rows.select(
        [name for name in ORDER_DETAIL_SCHEMA.names if name in order_rows.columns]
    )
    orders = payment_key_skew.lookup(orders, ledger, min_pay_tools, distinct=True)
    orders = order_key_skew.lookup(orders, settlements, claims, passengers)
    return orders.withColumns(
        {
            "period_name": F.lit(period_name),
            "refund_amount": F.coalesce("ledger_refund", "settlement_refund"),
            "pay_amount": F.coalesce("order_amount", "ledger_charge"),
            "total_amount": F.col("compensation"),
        }
    ).select(ORDER_DETAIL_SCHEMA.names)


def explode_detail_tickets(detail: DataFrame) -> DataFrame:
    """Explode one period of stored order detail into ticket-like rows, for jobs that expect orders and tickets.

    Every array element appears under its ``order_key``, but values in one row may come from different tickets.
    """
    return detail.select(
        "order_key", F.inline(F.arrays_zip(*TICKET_ARRAY_COLUMNS))
    ).toDF("order_key", *TICKET_ARRAY_COLUMNS.values())


def refund_source_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile refunds by load month across order status, refund requests, the ledger and settlements."""
    order_rows = prepare_orders(
        spark.read.parquet(f"{data_dir}/raw_orders.parquet"), require_device=False
    )
    ledger = aggregate_ledger(spark.read.parquet(f"{data_dir}/payments.parquet"))
    settlements = aggregate_settlements(
        spark.read.parquet(f"{data_dir}/settlements.parquet")
    )

    def classify_refund(refund_col: str) -> Column:
        return (
            F.when(F.col(refund_col).isNull(), "absent")
            .when(F.col(refund_col) == 0, "no_refund")
            .otherwise("refund")
        )

    amounts = {
        "ledger_charge": F.col("ledger_charge"),
        "ledger_refund": F.abs("ledger_refund"),
        "settlement_income": F.col("settlement_income"),
        "settlement_refund": F.abs("settlement_refund"),
    }
    orders = order_rows.select(
        "order_no", "order_key", "user_order_no", "dt", "status", "refund_apply_time"
    ).distinct()
    orders = lookup(orders, settlements, "order_key", spread_by="order_no")
    orders = lookup(orders, ledger, "user_order_no", spread_by="order_no")
    return orders.groupBy(
        F.trunc("dt", "month").alias("load_month"),
        F.col("refund_apply_time").isNotNull().alias("has_request"),
        F.col("status")
        .isin(REFUNDED_STATUSES)
        .eqNullSafe(True)
        .alias("has_refund_status"),
        classify_refund("ledger_refund").alias("ledger_state"),
        classify_refund("settlement_refund").alias("settlement_state"),
    ).agg(
        F.count("*").alias("order_cnt"),
        *(
            F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY).alias(name)
            for name, amount in amounts.items()
        ),
    )


def device_account_bridge_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert new or changed months of orders into the device-account bridge table.

    Each pair keeps its monthly aggregates in ``shares``, and a merge replaces the entry for that month, so merges
    are idempotent. A month is merged whenever its row count or checksum has changed.
    """
    order_rows = prepare_orders(spark.read.parquet(f"{data_dir}/raw_orders.parquet"))
    store = OutputStore(spark, settings.output_dir)
    bridge = KeyedTable(
        spark, store.path("device_account_bridge"), _BRIDGE_SCHEMA, _BRIDGE_KEYS
    )
    load_log = store.table("device_account_loads")

    row_hash = F.xxhash64(
        F.to_json(
            F.struct("order_no", *_BRIDGE_KEYS, epoch_micros("create_time"), "dt")
        )
    )
    monthly_checksums = order_rows.groupBy(F.trunc("dt", "month")).agg(
        F.count("*"), F.sum(row_hash.cast("decimal(38,0)"))
    )
    merged_months = (
        {month: tuple(state) for month, *state in load_log.read().collect()}
        if load_log.exists()
        else {}
    )
    for month, row_cnt, checksum in sorted(monthly_checksums.collect()):
        if merged_months.get(month) != (row_cnt, checksum):
            bridge.upsert(
                _merge_month(order_rows, bridge.read(), month), bridge.last_load() + 1
            )
            merged_months[month] = row_cnt, checksum
            records = [(month, *state) for month, state in merged_months.items()]
            load_log.write(
                create_small_df(
                    spark, records, "month date, row_cnt bigint, checksum decimal(38,0)"
                )
            )
            log.info("merged the %d order rows loaded in %s", row_cnt, f"{month:%Y-%m}")
    return bridge.read().filter(F.col("order_cnt") > 0).drop("shares")


def _merge_month(rows: DataFrame, stored: DataFrame, month: date) -> DataFrame:
    """Return updated bridge rows for the device-account pairs that have, or had, orders loaded in ``month``."""
    load_period = Period(
        month, (month + timedelta(days=31)).replace(day=1) - timedelta(days=1)
    )
    month_agg = F.struct(
        F.lit(month).alias("month"),
        F.count("*").alias("order_cnt"),
        F.min("create_time").alias("first_seen_time"),
        F.max("create_time").alias("last_seen_time"),
        F.max("dt").alias("last_load_date"),
    )
    updates = (
        rows.filter(load_period.contains("dt"))
        .select(
            "order_no",
            "device_id",
            cleaned("user_id").alias("user_id"),
            "create_time",
            "dt",
        )
        .filter(F.col("user_id").isNotNull())
        .distinct()
        .groupBy(_BRIDGE_KEYS)
        .agg(month_agg.alias("share"))
    )
    other_months = F.coalesce(
        F.filter("shares", lambda entry: entry["month"] != F.lit(month)), F.array()
    )
    return (
        updates.join(stored.select(*_BRIDGE_KEYS, "shares"), _BRIDGE_KEYS, "full")
        .filter(
            F.col("share").isNotNull() | F.array_contains("shares.month", F.lit(month))
        )
        .withColumn("shares", F.array_compact(F.concat(other_months, F.array("share"))))
        .select(
            *_BRIDGE_KEYS,
            F.aggregate(
                "shares.order_cnt", F.lit(0).cast("long"), lambda acc, x: acc + x
            ).alias("order_cnt"),
            F.array_min("shares.first_seen_time").alias("first_seen_time"),
            F.array_max("shares.last_seen_time").alias("last_seen_time"),
            F.array_max("shares.last_load_date").alias("last_load_date"),
            "shares",
        )
    )
