"""Streaming jobs for orders and payments: landing, live rules, watchlist alerts, shared IPs and refund matching.

Orders can arrive weeks late and duplicates at any time, so no job sets a watermark: every row is counted once,
regardless of arrival order or batch boundaries. Each job processes the available files and returns the stored result;
a later call with the same ``output_dir`` reads only new files. ``files_per_batch`` limits the micro-batch size for a
large backlog. If ``every`` is set to a trigger interval (``"1 minute"``), the job runs until it is stopped.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ringsieve.columns import (
    FIRST_HOUR_OF_DAY,
    LEDGER_REFUND,
    MISSING_DEVICE_IDS,
    REFUNDED_STATUSES,
    valid_ip,
)
from ringsieve.investigation.watchlist import match_addresses
from ringsieve.operators.joins import lookup
from ringsieve.scoring.rules import build_rule_flags
from ringsieve.session import StepTables
from ringsieve.settings import DEFAULT_SETTINGS, Settings
from ringsieve.sources.bookings import prepare_orders
from ringsieve.sources.schemas import INPUT_SCHEMAS, MONEY, require_columns
from ringsieve.sources.store import KeyedTable, OutputStore, list_names

FILES_PER_BATCH = 10_000
BURST_MIN_DEVICES = 3
BOOKING_DAYS = 14

# Rules that depend only on the orders table.
ORDER_RULES = [
    "is_short_refund_strong",
    "is_short_refund_weak",
    "is_machine_refund",
    "is_night_heavy",
    "is_multi_account",
]

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_STORE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}

_REQUEST_COLUMNS = [
    "order_no",
    "device_id",
    "refund_apply_time",
    "user_order_no",
    "week",
]
_LEDGER_SCHEMA = "user_order_no string, d date, week bigint, batch_id bigint, entries bigint, amount decimal(28,2)"
_MATCH_SCHEMA = """order_no string, device_id string, refund_apply_time timestamp_ntz, user_order_no string,
    week bigint, ledger_row_cnt bigint, refund_amount decimal(18,2), first_refund_date date"""


def stream_order_landing(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Ingest orders exactly once, partitioned by load date, and return a summary per date.

    Orders without a device ID are quarantined. Both zones share one file sink, so a batch commits to both
    atomically. Each date is written by an eighth of the tasks, which keeps a daily load parallel without
    producing one small file per task and date for a backlog.
    """
    store = OutputStore(spark, settings.output_dir)
    writers_per_date = math.ceil(
        int(spark.conf.get("spark.sql.shuffle.partitions")) / 8
    )
    zoned_orders = (
        _read_file_stream(spark, data_dir, "raw_orders", files_per_batch)
        .dropDuplicates(["order_no"])
        .withColumn(
            "zone",
            F.when(~F.col("uid").isin(MISSING_DEVICE_IDS), "landed").otherwise(
                "quarantine"
            ),
        )
        .repartition(
            "zone", "dt", F.pmod(F.xxhash64("order_no"), F.lit(writers_per_date))
        )
    )
    writer = (
        zoned_orders.writeStream.format("parquet")
        .partitionBy("zone", "dt")
        .option("path", store.path("order_landing"))
    )
    _run_query(writer, store, "order_landing", every)

    is_landed = F.col("zone") == "landed"
    return (
        spark.read.schema(zoned_orders.schema)
        .parquet(store.path("order_landing"))
        .groupBy("dt")
        .agg(
            F.count_if(is_landed).alias("landed_cnt"),
            F.count_if(~is_landed).alias("quarantined_cnt"),
            F.count_if(
                is_landed & (F.col("create_time").cast("date") < F.col("dt"))
            ).alias("late_cnt"),
            F.coalesce(F.sum(F.when(is_landed, F.col("total_price"))), F.lit(0))
            .cast(MONEY)
            .alias("landed_amount"),
        )
    )


def stream_device_rules(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each device's order-based risk flags between scoring runs.

    The aggregation state per device has a constant size: multi-account use is detected by comparing
    the minimum and maximum user ID.
    """
    flags = build_rule_flags()
    device_rules = (
        prepare_orders(
            _read_file_stream(spark, data_dir, "raw_orders", files_per_batch)
        )
        .dropDuplicates(["order_no"])
        .groupBy("device_id")
        .agg(
            F.count("*").alias("flight_total_order_cnt"),
            F.count_if(F.col("status").isin(REFUNDED_STATUSES)).alias(
                "flight_refund_order_cnt"
            ),
            F.count_if(F.hour("create_time") < FIRST_HOUR_OF_DAY).alias(
                "flight_night_order_cnt"
            ),
            F.min((F.col("refund_apply_time") - F.col("pay_time")).cast("long")).alias(
                "min_refund_sec"
            ),
            F.when(F.min("user_id") < F.max("user_id"), 2)
            .otherwise(1)
            .alias("flight_distinct_user_id_cnt"),
        )
        .withColumn("flight_min_refund_pay_interval_sec", F.col("min_refund_sec"))
        .select(
            "device_id",
            F.col("flight_total_order_cnt").alias("order_cnt"),
            F.col("flight_refund_order_cnt").alias("refund_order_cnt"),
            F.col("flight_night_order_cnt").alias("night_order_cnt"),
            "min_refund_sec",
            *(flags[name].alias(name) for name in ORDER_RULES),
        )
    )
    store = OutputStore(spark, settings.output_dir)
    table = KeyedTable(
        spark,
        store.path("live_device_rules"),
        device_rules.schema.toDDL(),
        ["device_id"],
    )
    writer = device_rules.writeStream.outputMode("update").foreachBatch(
        partial(_upsert_batch, table)
    )
    _run_query(writer, store, "live_device_rules", every)
    return table.read()


def stream_watchlist_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Emit an alert for each order from a watchlisted IP address, and aggregate the alerts per entry and day.

    Only matching orders are kept in the deduplication state.
    """
    watchlist = spark.read.parquet(f"{data_dir}/ip_watchlist.parquet")
    matches = match_addresses(
        _read_file_stream(spark, data_dir, "raw_orders", files_per_batch), watchlist
    )
    store = OutputStore(spark, settings.output_dir)
    alerts_path = store.path("watchlist_alerts")
    writer = (
        matches.dropDuplicates(["order_no"])
        .writeStream.format("parquet")
        .option("path", alerts_path)
    )
    _run_query(writer, store, "watchlist_alerts", every)

    daily_totals = (
        spark.read.schema(matches.schema)
        .parquet(alerts_path)
        .groupBy(
            "entry_no",
            F.col("create_time").cast("date").alias("order_date"),
            "entry_name",
        )
        .agg(
            F.count("*").alias("order_cnt"),
            F.count_distinct("device_id").alias("device_cnt"),
            F.coalesce(F.sum("order_amount"), F.lit(0)).cast(MONEY).alias("amount"),
        )
    )
    return store.table("watchlist_daily_totals").write(daily_totals)


def stream_shared_ip_bursts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Detect IP addresses used by at least three devices on the same day.

    A second deduplication by IP, day and device gives an exact distinct count without holding the device
    set in a single state row. Counts only increase, so a stored burst never needs to be deleted.
    """
    group_keys = ["ip", "order_date"]
    orders = (
        prepare_orders(
            _read_file_stream(spark, data_dir, "raw_orders", files_per_batch)
        )
        .withColumns(
            {"ip": valid_ip("ip"), "order_date": F.col("create_time").cast("date")}
        )
        .dropna(subset=group_keys)
    )
    bursts = (
        orders.select(*group_keys, "order_no", "create_time", "refund_apply_time")
        .dropDuplicates(["order_no"])
        .unionByName(
            orders.select(*group_keys, "device_id").dropDuplicates(),
            allowMissingColumns=True,
        )
        .groupBy(group_keys)
        .agg(
            F.count("device_id").alias("device_cnt"),
            F.count("order_no").alias("order_cnt"),
            F.count("refund_apply_time").alias("refund_cnt"),
            F.min("create_time").alias("first_time"),
            F.max("create_time").alias("last_time"),
        )
        .filter(F.col("device_cnt") >= BURST_MIN_DEVICES)
    )
    store = OutputStore(spark, settings.output_dir)
    table = KeyedTable(
        spark, store.path("shared_ip_bursts"), bursts.schema.toDDL(), group_keys
    )
    writer = bursts.writeStream.outputMode("update").foreachBatch(
        partial(_upsert_batch, table)
    )
    _run_query(writer, store, "shared_ip_bursts", every)
    return table.read()


def stream_refund_ledger_match(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Match refund requests to ledger refunds within the next 14 days, to find requests that were never booked.

    A stream-stream outer join requires watermarks, drops late data and delays unmatched rows until the watermark
    passes. Instead, both sides are stored in tables partitioned by week, and each micro-batch recomputes only
    the affected requests, reading just the partitions near its own dates.
    """
    requests = (
        prepare_orders(
            _read_file_stream(spark, data_dir, "raw_orders", files_per_batch)
        )
        .filter(F.col("refund_apply_time").isNotNull())
        .withColumn("week", _week_index(F.col("refund_apply_time").cast("date")))
        .select(_REQUEST_COLUMNS)
    )
    refunds = (
        _read_file_stream(spark, data_dir, "payments", files_per_batch)
        .filter((F.col("opertype") == LEDGER_REFUND) & F.col("orderid").isNotNull())
        .select(
            F.col("orderid").alias("user_order_no"),
            "d",
            "amt",
            _week_index(F.col("d")).alias("week"),
        )
    )
    store = OutputStore(spark, settings.output_dir)
    ledger_keys = ["user_order_no", "d", "week", "batch_id"]
    ledger = KeyedTable(
        spark, store.path("ledger_refunds"), _LEDGER_SCHEMA, ledger_keys, "week"
    )
    matches = KeyedTable(
        spark, store.path("refund_matches"), _MATCH_SCHEMA, ["order_no", "week"], "week"
    )
    events = requests.unionByName(refunds, allowMissingColumns=True)
    _run_query(
        events.writeStream.foreachBatch(partial(_match_batch, ledger, matches)),
        store,
        "refund_matches",
        every,
    )
    return matches.read().drop("user_order_no", "week")


def _match_batch(
    ledger: KeyedTable, matches: KeyedTable, batch: DataFrame, batch_id: int
) -> None:
    """Upsert a micro-batch's ledger rows, then match its requests and any stored requests those rows affect."""
    with StepTables(matches.spark) as steps:
        events = steps.write(batch)
        is_request = F.col("order_no").isNotNull()
        window_weeks = math.ceil(BOOKING_DAYS / 7)
        batch_weeks = events.select("week", is_request).distinct().collect()
        lookback_weeks = {
            week - lag
            for week, has_requests in batch_weeks
            if not has_requests
            for lag in range(window_weeks + 1)
        }
        request_weeks = lookback_weeks | {
            week for week, has_requests in batch_weeks if has_requests
        }
        ledger_weeks = {
            week + lead for week in request_weeks for lead in range(window_weeks + 1)
        }

        refunds = events.filter(~is_request)
        daily_refunds = refunds.groupBy("user_order_no", "d", "week").agg(
            F.lit(batch_id).cast("long").alias("batch_id"),
            F.count("*").alias("entries"),
            F.sum("amt").alias("amount"),
        )
        ledger.upsert(daily_refunds, batch_id)

        refund_keys = refunds.select("user_order_no").distinct()
        stored_requests = lookup(
            matches.read(lookback_weeks), refund_keys, "user_order_no", "left_semi"
        )
        affected_requests = (
            events.filter(is_request)
            .select(_REQUEST_COLUMNS)
            .unionByName(stored_requests.select(_REQUEST_COLUMNS))
            .distinct()
        )
        in_window = F.datediff("d", F.col("refund_apply_time").cast("date")).between(
            0, BOOKING_DAYS
        )
        updated_matches = (
            lookup(
                affected_requests,
                ledger.read(ledger_weeks).drop("week"),
                "user_order_no",
                spread_by="order_no",
            )
            .groupBy(_REQUEST_COLUMNS)
            .agg(
                F.sum(F.when(in_window, F.col("entries")).otherwise(0)).alias(
                    "ledger_row_cnt"
                ),
                F.sum(F.when(in_window, F.col("amount")))
                .cast(MONEY)
                .alias("refund_amount"),
                F.min(F.when(in_window, F.col("d"))).alias("first_refund_date"),
            )
        )
        matches.upsert(updated_matches, batch_id)


def _week_index(day: Column) -> Column:
    return F.floor(F.unix_date(day) / 7)


def _read_file_stream(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a stream with its declared schema, raising on missing columns instead of reading nulls."""
    name = f"{table}.parquet"
    schema = INPUT_SCHEMAS[table]
    require_columns(
        table, spark.read.parquet(f"{data_dir}/{name}").columns, schema.names
    )
    # The file source accepts only directories and globs, so wrap a single file's name in a brace glob.
    pattern = (
        f"{{{name}}}" if list_names(spark, f"{data_dir}/{name}") == [name] else name
    )
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{pattern}")
    )


def _run_query(
    writer: DataStreamWriter, store: OutputStore, name: str, every: str | None
) -> None:
    """Run a streaming query until it terminates, storing its checkpoint alongside its output.

    Without a watermark, state grows with the number of orders, so the state store defaults to RocksDB
    unless the session configures one.
    """
    conf = store.spark.conf
    trigger = {"processingTime": every} if every else {"availableNow": True}
    # A query copies the session config when it starts, so the defaults can be unset right afterwards.
    unset_keys = [key for key in _STATE_STORE_DEFAULTS if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        query = (
            writer.option("checkpointLocation", store.path(f"stream_progress/{name}"))
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in unset_keys:
            conf.unset(key)
    query.awaitTermination()


def _upsert_batch(table: KeyedTable, changes: DataFrame, batch_id: int) -> None:
    """Upsert the changed rows of a micro-batch exactly once."""
    if not table.upsert(changes, batch_id):
        # A replayed batch has already been written, but it must still be executed to commit its state.
        changes.write.format("noop").mode("append").save()
