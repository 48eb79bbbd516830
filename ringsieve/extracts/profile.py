"""The device profile: one row per device with 54 metrics over a period, and the risk screens that filter it.

Sums and counts are computed at order grain, so passengers and pay tools never fan out an order. Distinct
values are counted from narrow ``(device, kind, value)`` rows, so a skewed device with a large share of all
orders is distributed across the cluster. In the screens, a comparison with null is treated as false.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringsieve.columns import (
    CANCELLED_STATUSES,
    FIRST_HOUR_OF_DAY,
    REBOOKED_STATUSES,
    REFUNDED_STATUSES,
    SCALPER_FLAG_VALUE,
    WEEKEND_DAYS,
)
from ringsieve.operators.crowds import SkewedKeys
from ringsieve.operators.joins import lookup, bloom_prefilter
from ringsieve.operators.ordering import top_n_per_group
from ringsieve.session import spool
from ringsieve.settings import ALL_DATES, CURRENT, DEFAULT_SETTINGS, Period, Settings
from ringsieve.sources.bookings import (
    aggregate_ledger,
    prepare_orders,
    aggregate_paid_compensations,
    extract_pay_tools,
    prepare_tickets,
)
from ringsieve.sources.schemas import (
    IDENTITY_METRICS,
    INPUT_SCHEMAS,
    MONEY,
    PROFILE_SCHEMA,
    conform_to_schema,
)
from ringsieve.sources.store import OutputStore

ORDER_COUNT_THRESHOLD = 5
MAX_IDENTITY_LIST_SIZE = 100
PROFILE_TABLES = (
    "raw_orders",
    "tickets",
    "payments",
    "payment_accounts",
    "compensations",
)

# Maps each identity type to the profile column that lists its values.
IDENTITY_LIST_COLUMNS = {
    "user": "flight_distinct_user_id",
    "pay": "flight_pay_tool_detail",
    "card": "flight_uid_card_info",
    "mobile": "flight_passenger_mobile_info",
}

# Map each metric to its source order column, for sums, 0/1 flag counts and distinct counts.
_PRICE_SUM_COLUMNS = {
    "flight_add_price_sum": "add_price_amount",
    "flight_pricedepth_sum": "pricedepth_amount",
    "flight_voucher_sum": "voucher_amount",
    "flight_express_price_sum": "express_price",
    "flight_service_fee_sum": "service_fee_amount",
    "flight_exp_cut_sum": "exp_cut",
    "flight_adult_price_sum": "adult_price",
    "flight_adult_tax_sum": "adult_tax",
}
_FLAG_COUNT_COLUMNS = {
    f"flight_{flag}_cnt": f"is_{flag}" for flag in ("gp", "dxpd", "new", "fenxiao")
}
_CITY_COUNT_COLUMNS = {
    "flight_distinct_dep_city_cnt": "dep_city",
    "flight_distinct_arr_city_cnt": "arr_city",
}
_CONTACT_COUNT_COLUMNS = {
    "flight_distinct_username_cnt": "username",
    "flight_distinct_mobile_cnt": "contact_mob",
    "flight_distinct_email_cnt": "contact_email",
    "flight_distinct_ip_cnt": "ip",
}
_INTERVAL_COUNT_COLUMNS = {
    "flight_cardinality_refund_pay_time_diff": "interval_or_none"
}

_BASE_ORDER_COLUMNS = [
    "order_no",
    "device_id",
    "order_key",
    "user_order_no",
    "order_amount",
]
_OUTCOME_COLUMNS = [
    "pay_ok",
    "is_ticket_success",
    "status",
    "refund_interval",
    "interval_or_none",
]
_BOOKING_COLUMNS = [
    *_PRICE_SUM_COLUMNS.values(),
    *_FLAG_COUNT_COLUMNS.values(),
    *_CITY_COUNT_COLUMNS.values(),
    "discount",
    "pre_day",
    "flight_size",
    "bottom_price",
    "is_scalper",
    "is_intercepted",
    "is_combined",
    "create_time",
]
_IDENTITY_COLUMNS = ["user_id", *_CONTACT_COUNT_COLUMNS.values()]
_PASSENGER_COLUMNS = ["order_key", "p_passenger_name", "p_card_num", "p_mobile"]


def device_order_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count orders, sum money and time refunds per device over the current period."""
    period = settings.period(CURRENT)
    order_rows = _prepare_order_rows(
        spark.read.parquet(f"{data_dir}/raw_orders.parquet"), period
    )
    ledger = aggregate_ledger(
        spark.read.parquet(f"{data_dir}/payments.parquet"), period
    )
    claims = aggregate_paid_compensations(
        spark.read.parquet(f"{data_dir}/compensations.parquet"), period
    )

    orders = order_rows.select(*_BASE_ORDER_COLUMNS, *_OUTCOME_COLUMNS).distinct()
    orders = lookup(orders, claims, "order_key", spread_by="order_no")
    orders = lookup(orders, ledger, "user_order_no", spread_by="order_no")
    metrics = orders.groupBy("device_id").agg(
        *_outcome_aggs(), *_ledger_aggs(), _compensation_agg(), *_refund_interval_aggs()
    )
    return metrics.join(
        _count_distinct_per_device(order_rows, _INTERVAL_COUNT_COLUMNS), "device_id"
    )


def device_booking_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sum price components and count behaviour marks per device over the current period."""
    order_rows = _prepare_order_rows(
        spark.read.parquet(f"{data_dir}/raw_orders.parquet"), settings.period(CURRENT)
    )
    orders = order_rows.select(*_BASE_ORDER_COLUMNS, *_BOOKING_COLUMNS).distinct()
    return (
        orders.groupBy("device_id")
        .agg(*_booking_aggs())
        .join(_count_distinct_per_device(order_rows, _CITY_COUNT_COLUMNS), "device_id")
    )


def device_identity_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count and list the accounts, pay tools and passengers behind each device over the current period."""
    period = settings.period(CURRENT)
    order_rows = _prepare_order_rows(
        spark.read.parquet(f"{data_dir}/raw_orders.parquet"), period
    )
    tickets = prepare_tickets(spark.read.parquet(f"{data_dir}/tickets.parquet"), period)
    ledger = aggregate_ledger(
        spark.read.parquet(f"{data_dir}/payments.parquet"), period
    )
    pay_tools = extract_pay_tools(
        spark.read.parquet(f"{data_dir}/payment_accounts.parquet"), period
    )

    passenger_counts = (
        tickets.select(_PASSENGER_COLUMNS)
        .distinct()
        .groupBy("order_key")
        .agg(F.count("*").alias("passenger_cnt"))
    )
    return (
        lookup(
            order_rows.select(_BASE_ORDER_COLUMNS).distinct(),
            passenger_counts,
            "order_key",
            spread_by="order_no",
        )
        .groupBy("device_id")
        .agg(*_passenger_aggs(F.coalesce("passenger_cnt", F.lit(1))))
        .join(
            _aggregate_identities(
                get_distinct_identities(order_rows, tickets, pay_tools, ledger)
            ),
            "device_id",
        )
        .join(
            _count_distinct_per_device(order_rows, _CONTACT_COUNT_COLUMNS), "device_id"
        )
        .select("device_id", *IDENTITY_METRICS.names)
    )


def device_profile_export(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the profiles of devices above the order threshold with a risk signal, for the scoring and graph jobs."""
    profile = apply_loose_screen(
        build_device_profile(
            spark, data_dir, settings.period(CURRENT), ORDER_COUNT_THRESHOLD
        )
    )
    return (
        OutputStore(spark, settings.output_dir)
        .snapshot("device_profile_export", settings.as_of)
        .write(profile)
    )


def prescreen_tight(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Filter the profiled devices to those with at least one core risk signal or any two signals."""
    return apply_tight_screen(load_screened_profile(spark, data_dir, settings))


def load_screened_profile(
    spark: SparkSession, data_dir: str, settings: Settings, period_name: str = CURRENT
) -> DataFrame:
    """Build the screened profile from the raw tables, or read the current period's export if ``from_stored`` is set."""
    if settings.from_stored and period_name == CURRENT:
        return (
            OutputStore(spark, settings.output_dir)
            .snapshot("device_profile_export", settings.as_of)
            .read()
        )
    return apply_loose_screen(
        build_device_profile(
            spark, data_dir, settings.period(period_name), ORDER_COUNT_THRESHOLD
        )
    )


def build_device_profile(
    spark: SparkSession, data_dir: str, period: Period = ALL_DATES, order_floor: int = 0
) -> DataFrame:
    """Compute all metrics for devices with more than ``order_floor`` orders in the period. Fail on a missing column.

    The orders are scanned twice: one column to find the candidate devices, and then those devices' rows.
    Everything else is derived from these rows, and joins to other tables shuffle only their device ID and join key.
    """
    raw_orders, tickets, payments, payment_accounts, compensations = (
        conform_to_schema(
            name, spark.read.parquet(f"{data_dir}/{name}.parquet"), INPUT_SCHEMAS[name]
        )
        for name in PROFILE_TABLES
    )
    tickets = prepare_tickets(tickets, period)
    ledger = aggregate_ledger(payments, period)

    order_rows = _prepare_order_rows(raw_orders, period).select(
        *_BASE_ORDER_COLUMNS, *_OUTCOME_COLUMNS, *_BOOKING_COLUMNS, *_IDENTITY_COLUMNS
    )
    if order_floor:
        # Counting duplicates and using a Bloom filter can only add false positives; the exact filter is applied below.
        candidate_devices = (
            order_rows.groupBy("device_id").count().filter(F.col("count") > order_floor)
        )
        order_rows = bloom_prefilter(
            order_rows, candidate_devices, "device_id", stored=False
        )
    orders = spool(order_rows.distinct())
    device_skew = SkewedKeys.of("device_id", orders)

    claims = aggregate_paid_compensations(compensations, period)
    pay_tools = extract_pay_tools(payment_accounts, period)
    order_claims = lookup(
        orders.select("device_id", "order_key"), claims, "order_key", "inner"
    )
    order_ledger = lookup(
        orders.select("device_id", "user_order_no"),
        ledger,
        "user_order_no",
        spread_by="device_id",
    )
    occurrences = _get_identity_occurrences(
        orders, bloom_prefilter(tickets, orders, "order_key"), pay_tools, ledger
    )
    count_distinct = partial(
        _count_distinct_per_device,
        counts=_INTERVAL_COUNT_COLUMNS | _CITY_COUNT_COLUMNS | _CONTACT_COUNT_COLUMNS,
    )
    return (
        orders.groupBy("device_id")
        .agg(*_outcome_aggs(), *_refund_interval_aggs(), *_booking_aggs())
        .filter(F.col("flight_total_order_cnt") > order_floor)
        .join(
            order_ledger.groupBy("device_id").agg(*_ledger_aggs()), "device_id", "left"
        )
        .join(
            order_claims.groupBy("device_id").agg(_compensation_agg()),
            "device_id",
            "left",
        )
        .join(
            device_skew.per_key(_compute_identity_metrics, occurrences),
            "device_id",
            "left",
        )
        .join(device_skew.per_key(count_distinct, orders), "device_id", "left")
        .select(PROFILE_SCHEMA.names)
    )


def apply_loose_screen(profile: DataFrame) -> DataFrame:
    """Filter the profile to devices above the order threshold that show any of the ten risk signals."""
    signal_cnt = _core_signal_count() + _secondary_signal_count(
        min_intercepts=1, min_orders_for_cancels=0
    )
    return profile.filter(
        (F.col("flight_total_order_cnt") > ORDER_COUNT_THRESHOLD) & (signal_cnt >= 1)
    )


def apply_tight_screen(profile: DataFrame) -> DataFrame:
    """Return signal counts for devices above the order threshold with at least one core signal or any two signals."""
    core_cnt = _core_signal_count()
    secondary_cnt = _secondary_signal_count(min_intercepts=2, min_orders_for_cancels=10)
    return (
        profile.filter(F.col("flight_total_order_cnt") > ORDER_COUNT_THRESHOLD)
        .select(
            "device_id",
            core_cnt.alias("core_signal_cnt"),
            (core_cnt + secondary_cnt).alias("signal_cnt"),
        )
        .filter((F.col("core_signal_cnt") >= 1) | (F.col("signal_cnt") >= 2))
    )


def get_distinct_identities(
    orders: DataFrame, tickets: DataFrame, pay_tools: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return distinct ``(device_id, kind, value)`` rows, without normalizing the values.

    A missing account, card or mobile is kept as a null value. Pay tools count only for orders that have a ledger row.
    """
    return _get_identity_occurrences(orders, tickets, pay_tools, ledger).distinct()


def _get_identity_occurrences(
    orders: DataFrame, tickets: DataFrame, pay_tools: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the rows of :func:`get_distinct_identities` before deduplication, one per occurrence.

    An order without tickets counts as one passenger with a null card and mobile.
    """
    passengers = tickets.select(_PASSENGER_COLUMNS).withColumnsRenamed(
        {"p_card_num": "card", "p_mobile": "mobile"}
    )
    device_passengers = SkewedKeys.of("order_key", orders, tickets).expand(
        orders.select("device_id", "order_key"), passengers
    )
    device_pay_tools = SkewedKeys.of("user_order_no", orders).lookup(
        orders.select("device_id", "user_order_no"),
        ledger.select("user_order_no"),
        pay_tools,
        how="inner",
    )
    return (
        device_passengers.unpivot("device_id", ["card", "mobile"], "kind", "value")
        .union(orders.select("device_id", F.lit("user"), "user_id"))
        .union(device_pay_tools.select("device_id", F.lit("pay"), "pay_tool_id"))
    )


def _compute_identity_metrics(uses: DataFrame) -> DataFrame:
    """Compute identity counts, identity lists and passenger counts. Each card occurrence is one passenger on one order."""
    identity_counts = uses.groupBy("device_id", "kind", "value").agg(
        F.count("*").alias("uses")
    )
    passenger_cnt = F.when(F.col("kind") == "card", F.col("uses"))
    return _aggregate_identities(identity_counts, *_passenger_aggs(passenger_cnt))


def _prepare_order_rows(raw_orders: DataFrame, period: Period) -> DataFrame:
    """Return the period's order rows with the derived per-order columns that the metrics need."""
    refund_interval_sec = (F.col("refund_apply_time") - F.col("pay_time")).cast("long")
    return prepare_orders(raw_orders, period).withColumns(
        {
            "refund_interval": refund_interval_sec,
            "interval_or_none": F.coalesce(
                refund_interval_sec.cast("string"), F.lit("none")
            ),
            "discount": F.when(~F.isnan("m_discount"), F.col("m_discount")),
            "is_intercepted": F.col("intercept_result") != "",
            "is_combined": F.col("combine_order_type") != "",
        }
    )


def _outcome_aggs() -> list[Column]:
    is_paid = F.col("pay_ok") == 1
    status = F.col("status")
    paid_amount = F.coalesce(F.sum(F.when(is_paid, F.col("order_amount"))), F.lit(0))
    return [
        F.count("*").alias("flight_total_order_cnt"),
        F.count_if(is_paid).alias("flight_pay_ok_order_cnt"),
        F.count_if(F.col("is_ticket_success") == 1).alias(
            "flight_ticket_success_order_cnt"
        ),
        F.count_if(status.isin(CANCELLED_STATUSES)).alias("flight_cancel_order_cnt"),
        F.count_if(status.isin(REFUNDED_STATUSES)).alias("flight_refund_order_cnt"),
        F.count_if(status.isin(REBOOKED_STATUSES)).alias("flight_gq_order_cnt"),
        paid_amount.cast(MONEY).alias("flight_pay_ok_order_amount"),
        F.max("order_amount").alias("flight_max_order_amount"),
    ]


def _ledger_aggs() -> list[Column]:
    return [
        F.sum("ledger_charge").cast(MONEY).alias("flight_pr_total_pay"),
        F.coalesce(F.sum("ledger_refund"), F.lit(0))
        .cast(MONEY)
        .alias("flight_refund_amount"),
    ]


def _compensation_agg() -> Column:
    return F.sum("compensation").cast(MONEY).alias("flight_comp_total_amount")


def _refund_interval_aggs() -> list[Column]:
    return [
        F.min("refund_interval").alias("flight_min_refund_pay_interval_sec"),
        F.max("refund_interval").alias("flight_max_refund_pay_interval_sec"),
        F.avg("refund_interval").alias("flight_avg_refund_pay_interval_sec"),
    ]


def _booking_aggs() -> list[Column]:
    # Average as decimals when the values fit, so that the mean and downstream models do not depend on row order.
    exact_mean = F.avg(F.col("discount").try_cast("decimal(28,18)")).cast("double")
    return [
        F.when(F.max(F.abs("discount")) < 1e9, exact_mean)
        .otherwise(F.avg("discount"))
        .alias("flight_avg_discount"),
        F.min("discount").alias("flight_min_discount"),
        F.avg("pre_day").alias("flight_pre_day_avg"),
        F.avg("flight_size").alias("flight_flight_size_avg"),
        *(
            F.sum(column).cast(MONEY).alias(name)
            for name, column in _PRICE_SUM_COLUMNS.items()
        ),
        F.count_if(F.col("order_amount") <= F.col("bottom_price")).alias(
            "flight_bottom_price_order_cnt"
        ),
        F.count_if(F.col("voucher_amount") > 0).alias("flight_voucher_order_cnt"),
        F.count_if(F.col("is_scalper") == SCALPER_FLAG_VALUE).alias(
            "flight_scalper_cnt"
        ),
        *(
            F.count_if(F.col(column) == 1).alias(name)
            for name, column in _FLAG_COUNT_COLUMNS.items()
        ),
        F.count_if("is_intercepted").alias("flight_intercept_cnt"),
        F.count_if("is_combined").alias("flight_combine_order_cnt"),
        F.count_if(F.hour("create_time") < FIRST_HOUR_OF_DAY).alias(
            "flight_night_order_cnt"
        ),
        F.count_if(F.dayofweek("create_time").isin(WEEKEND_DAYS)).alias(
            "flight_weekend_order_cnt"
        ),
    ]


def _passenger_aggs(passenger_cnt: Column) -> list[Column]:
    total_passengers = F.sum(passenger_cnt)
    return [
        total_passengers.alias("flight_uid_card_num_cnt"),
        total_passengers.alias("flight_uid_passenger_mobile_cnt"),
    ]


def _count_distinct_per_device(
    orders: DataFrame, counts: Mapping[str, str]
) -> DataFrame:
    """Count the distinct non-null values of several columns per device, with one shuffle of narrow rows."""
    exploded = F.posexplode(F.array(*counts.values())).alias("slot", "value")
    count_aggs = [
        F.count(F.when(F.col("slot") == pos, F.col("value"))).alias(name)
        for pos, name in enumerate(counts)
    ]
    return (
        orders.select("device_id", exploded)
        .distinct()
        .groupBy("device_id")
        .agg(*count_aggs)
    )


def _aggregate_identities(identities: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute exact identity counts and lists. A list longer than :data:`MAX_IDENTITY_LIST_SIZE` is null, not truncated."""
    kind = F.col("kind")
    has_value = F.col("value").isNotNull()
    counts = identities.groupBy("device_id").agg(
        F.count_if((kind == "user") & has_value).alias("flight_distinct_user_id_cnt"),
        F.count_if(kind == "pay").alias("flight_distinct_pay_tool_cnt"),
        F.count_if((kind == "card") & has_value).alias(
            "flight_uid_distinct_card_num_cnt"
        ),
        F.count_if(kind == "mobile").alias("flight_uid_distinct_passenger_mobile_cnt"),
        *extra_aggs,
    )

    def collect_values(identity_type: str) -> Column:
        sorted_values = F.sort_array(
            F.collect_list(F.when(kind == identity_type, F.col("value")))
        )
        return F.when(
            F.count_if(kind == identity_type) <= MAX_IDENTITY_LIST_SIZE, sorted_values
        ).alias(IDENTITY_LIST_COLUMNS[identity_type])

    # One value beyond the limit is enough to tell that a list is too long.
    top_values = top_n_per_group(
        identities, ["device_id", "kind"], ["value"], MAX_IDENTITY_LIST_SIZE + 1
    )
    return counts.join(
        top_values.groupBy("device_id").agg(
            *map(collect_values, IDENTITY_LIST_COLUMNS)
        ),
        "device_id",
        "left",
    )


def _core_signal_count() -> Column:
    signals = [
        F.col("flight_comp_total_amount") > 0,
        F.col("flight_min_refund_pay_interval_sec") <= 3600,
        F.col("flight_distinct_user_id_cnt") >= 2,
        F.col("flight_uid_distinct_card_num_cnt") >= 5,
        F.col("flight_scalper_cnt") >= 1,
    ]
    return sum(F.when(signal, 1).otherwise(0) for signal in signals)


def _secondary_signal_count(min_intercepts: int, min_orders_for_cancels: int) -> Column:
    order_cnt = F.col("flight_total_order_cnt")
    signals = [
        F.col("flight_intercept_cnt") >= min_intercepts,
        F.col("flight_distinct_pay_tool_cnt") >= 3,
        10 * F.col("flight_night_order_cnt") >= 3 * order_cnt,
        2 * F.col("flight_refund_order_cnt") > order_cnt,
        (2 * F.col("flight_cancel_order_cnt") > order_cnt)
        & (order_cnt >= min_orders_for_cancels),
    ]
    return sum(F.when(signal, 1).otherwise(0) for signal in signals)
