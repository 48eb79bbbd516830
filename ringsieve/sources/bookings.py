"""Filter the raw tables to a period and aggregate them to the grain at which they join to orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringsieve.columns import (
    LEDGER_CHARGE,
    LEDGER_REFUND,
    MISSING_DEVICE_IDS,
    cleaned,
    valid_ip,
)
from ringsieve.operators.crowds import SkewedKeys
from ringsieve.settings import ALL_DATES, Period
from ringsieve.sources.schemas import MONEY

# Settlement entry types for payments received and for refunds.
SETTLEMENT_PAID_TYPES = ["出票", "支付", "出保", "废票-出票", "退款-支付"]
SETTLEMENT_REFUND_TYPES = [
    "退票",
    "二退",
    "退差",
    "改后退",
    "退佣金",
    "废票-退票",
    "退保",
    "线下退保",
    "结算退款",
    "退款",
    "退款-退款",
]

# Status of a compensation claim that was paid out.
COMPENSATION_PAID_STATUS = "pay_success"

# Extracts the payer's wallet ID from a payment gateway message.
WALLET_ID_PATTERN = r'thirdUid":"([^"]*)"'

ENTITY_KEY = ["entity_type", "entity_value"]


def prepare_orders(
    raw_orders: DataFrame, period: Period = ALL_DATES, require_device: bool = True
) -> DataFrame:
    """Filter batch or streaming orders and add ``device_id``, ``order_amount`` and ``order_key``.

    ``order_key`` is the join key for tickets and claims. Duplicate rows with the same ``order_no`` are kept,
    so a job that counts orders must select ``order_no`` and the columns it needs, then deduplicate.
    """
    orders = raw_orders.filter(period.contains("dt"))
    if require_device:
        orders = orders.filter(~F.col("uid").isin(MISSING_DEVICE_IDS))
    order_key = F.when(F.col("dom_inter") == 1, F.col("main_order_no")).otherwise(
        F.col("order_no")
    )
    return orders.withColumns(
        {
            "device_id": F.col("uid"),
            "order_amount": F.col("total_price"),
            "order_key": order_key,
        }
    )


def prepare_tickets(tickets: DataFrame, period: Period = ALL_DATES) -> DataFrame:
    """Filter tickets to ``period`` and add the ``order_key`` join key, dropping rows where it is null."""
    order_key = F.when(F.col("o_dom_inter") == 1, F.col("o_main_order_no")).otherwise(
        F.col("o_order_no")
    )
    return tickets.filter(period.contains("dt") & order_key.isNotNull()).withColumn(
        "order_key", order_key
    )


def aggregate_ledger(payments: DataFrame, period: Period = ALL_DATES) -> DataFrame:
    """Sum ``ledger_charge`` and ``ledger_refund`` for each ``user_order_no`` in the ledger."""
    amount = F.coalesce("amt", F.lit(0))
    operation = F.col("opertype")
    return (
        payments.filter(period.contains("d") & F.col("orderid").isNotNull())
        .groupBy(F.col("orderid").alias("user_order_no"))
        .agg(
            F.sum(F.when(operation == LEDGER_CHARGE, amount).otherwise(0))
            .cast(MONEY)
            .alias("ledger_charge"),
            F.sum(F.when(operation == LEDGER_REFUND, amount).otherwise(0))
            .cast(MONEY)
            .alias("ledger_refund"),
        )
    )


def extract_pay_tools(
    payment_accounts: DataFrame, period: Period = ALL_DATES
) -> DataFrame:
    """Return each distinct ``pay_tool_id`` per ``user_order_no``: the masked bank card, or else the wallet ID."""
    wallet_id = F.nullif(F.regexp_extract("pay_json", WALLET_ID_PATTERN, 1), F.lit(""))
    return (
        payment_accounts.filter(period.contains("dt"))
        .select(
            F.col("orderid").alias("user_order_no"),
            F.coalesce("cardnumf6l4join", wallet_id).alias("pay_tool_id"),
        )
        .dropna()
        .distinct()
    )


def aggregate_paid_compensations(
    compensations: DataFrame, period: Period = ALL_DATES
) -> DataFrame:
    """Return the ``compensation`` paid per ``order_key``, using the latest claims snapshot.

    If all of an order's claims have the same amount, they are treated as duplicates and counted once.
    """
    latest_dt = compensations.agg(F.max("dt")).scalar()
    amounts_differ = F.min("total_amount") < F.max("total_amount")
    paid_amount = F.when(amounts_differ, F.sum("total_amount")).otherwise(
        F.max("total_amount")
    )
    return (
        compensations.filter(
            (F.col("dt") == latest_dt) & period.contains("create_time")
        )
        .filter(
            (F.col("compensation_status") == COMPENSATION_PAID_STATUS)
            & F.col("order_no").isNotNull()
        )
        .groupBy(F.col("order_no").alias("order_key"))
        .agg(paid_amount.cast(MONEY).alias("compensation"))
    )


def aggregate_settlements(
    settlements: DataFrame, period: Period = ALL_DATES
) -> DataFrame:
    """Sum ``settlement_income`` and ``settlement_refund`` for each ``order_key`` with a settlement entry."""
    income = F.when(F.col("check_type").isin(SETTLEMENT_PAID_TYPES), F.col("income"))
    refund = F.when(F.col("check_type").isin(SETTLEMENT_REFUND_TYPES), F.col("expense"))
    return (
        settlements.filter(period.contains("dt") & F.col("order_no").isNotNull())
        .groupBy(F.col("order_no").alias("order_key"))
        .agg(
            F.coalesce(F.sum(income), F.lit(0)).cast(MONEY).alias("settlement_income"),
            F.coalesce(F.sum(refund), F.lit(0)).cast(MONEY).alias("settlement_refund"),
        )
    )


def with_refunds(
    orders: DataFrame,
    payments: DataFrame,
    settlements: DataFrame,
    compensations: DataFrame,
    distinct: bool = False,
) -> DataFrame:
    """Add ``compensation`` and ``refund_amount``, preferring the ledger refund (even 0) to the settlement refund.

    ``distinct`` deduplicates ``orders`` as part of the join, which avoids a separate shuffle.
    """
    with_ledger = SkewedKeys.of("user_order_no", orders).lookup(
        orders, aggregate_ledger(payments), distinct=distinct
    )
    skewed_keys = SkewedKeys.of("order_key", orders)
    joined = skewed_keys.lookup(
        with_ledger,
        aggregate_settlements(settlements),
        aggregate_paid_compensations(compensations),
    )
    refund = F.coalesce("ledger_refund", "settlement_refund")
    return joined.select(*orders.columns, "compensation", refund.alias("refund_amount"))


def extract_ticket_entities(tickets: DataFrame) -> DataFrame:
    """Unpivot the cleaned card and mobile of :func:`prepare_tickets` output into entity rows by ``order_key``."""
    return (
        tickets.select(
            "order_key",
            cleaned("p_card_num").alias("card"),
            cleaned("p_mobile").alias("mobile"),
        )
        .unpivot("order_key", ["card", "mobile"], *ENTITY_KEY)
        .dropna()
    )


def extract_passenger_entities(tickets: DataFrame) -> DataFrame:
    """Return the distinct cleaned cards and mobiles per ``order_key`` from :func:`prepare_tickets` output."""
    return extract_ticket_entities(tickets).distinct()


def extract_payment_entities(payment_accounts: DataFrame) -> DataFrame:
    """Return the distinct cleaned pay tools per ``user_order_no``."""
    pay_tools = extract_pay_tools(payment_accounts).select(
        "user_order_no", F.lit("pay"), cleaned("pay_tool_id")
    )
    return pay_tools.toDF("user_order_no", *ENTITY_KEY).dropna().distinct()


def extract_order_entities(
    orders: DataFrame, tickets: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return each order's valid IP and cleaned user ID, cards and mobiles as entity rows with ``passthrough_cols``."""
    order_entities = (
        orders.select(
            *passthrough_cols,
            valid_ip("ip").alias("ip"),
            cleaned("user_id").alias("user"),
        )
        .unpivot(list(passthrough_cols), ["ip", "user"], *ENTITY_KEY)
        .filter(F.col("entity_value").isNotNull())
    )
    skewed_keys = SkewedKeys.of("order_key", orders, tickets)
    passenger_entities = skewed_keys.expand(
        orders.select(*passthrough_cols, "order_key"),
        extract_ticket_entities(tickets),
        "inner",
    )
    return order_entities.unionByName(passenger_entities.drop("order_key"))
