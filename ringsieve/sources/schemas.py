"""Schemas for the input tables, the device profile and the order detail table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TEXT_ARRAY = ArrayType(TEXT)
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(18, 2)
DATE = DateType()
TIMESTAMP = TimestampNTZType()

PROFILE_PREFIX = "flight_"


class SchemaError(ValueError):
    """Raised when an input is missing a required column or has a column of an incompatible type."""


def require_columns(
    source: str, present: Iterable[str], required: Iterable[str]
) -> None:
    """Raise :class:`SchemaError` if ``source`` is missing a required column, rather than reading it as nulls."""
    missing = sorted(set(required) - set(present))
    if missing:
        raise SchemaError(f"{source} lacks required columns: {', '.join(missing)}")


def conform_to_schema(source: str, df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns in ``schema``, raising :class:`SchemaError` if any is missing or incompatible."""
    require_columns(source, df.columns, schema.names)
    try:
        return df.to(schema)
    except AnalysisException as error:
        raise SchemaError(
            f"{source} has a column of the wrong type: {error.getMessage()}"
        ) from error


def _build_schema(*groups: tuple[DataType, str], prefix: str = "") -> StructType:
    return StructType(
        [
            StructField(prefix + name, data_type)
            for data_type, names in groups
            for name in names.split()
        ]
    )


INPUT_SCHEMAS = {
    "raw_orders": _build_schema(
        (TEXT, "order_no"),
        (DATE, "dt"),
        (TEXT, "uid main_order_no user_order_no"),
        (INT, "dom_inter"),
        (
            TEXT,
            "user_id username contact_mob contact_email ip ip_country ip_province ip_city dep_city arr_city",
        ),
        (INT, "status pay_ok is_ticket_success"),
        (TEXT, "is_scalper intercept_result combine_order_type"),
        (INT, "is_gp is_dxpd is_new is_fenxiao pre_day flight_size"),
        (DOUBLE, "m_discount"),
        (
            MONEY,
            "total_price bottom_price add_price_amount pricedepth_amount voucher_amount",
        ),
        (MONEY, "express_price service_fee_amount exp_cut adult_price adult_tax"),
        (
            TIMESTAMP,
            "create_time pay_time ticket_time refund_apply_time refund_complete_time last_updated",
        ),
    ),
    "tickets": _build_schema(
        (TEXT, "o_order_no"),
        (DATE, "dt"),
        (TEXT, "o_main_order_no"),
        (INT, "o_dom_inter"),
        (TEXT, "p_passenger_name p_card_num p_mobile p_gender p_birthday"),
        (
            TEXT,
            "s_flight_num s_dep_date s_dep_time s_cabin o_ip_country o_ip_province o_ip_city",
        ),
    ),
    "payments": _build_schema(
        (TEXT, "orderid"), (DATE, "d"), (TEXT, "opertype"), (MONEY, "amt")
    ),
    "payment_accounts": _build_schema(
        (TEXT, "orderid"), (DATE, "dt"), (TEXT, "cardnumf6l4join pay_json")
    ),
    "compensations": _build_schema(
        (TEXT, "order_no"),
        (DATE, "dt"),
        (TEXT, "compensation_status"),
        (TIMESTAMP, "create_time"),
        (MONEY, "total_amount"),
    ),
    "settlements": _build_schema(
        (TEXT, "order_no"),
        (DATE, "dt"),
        (TEXT, "check_type"),
        (MONEY, "income expense"),
    ),
    "ip_watchlist": _build_schema((LONG, "entry_no"), (TEXT, "entry_name ip")),
    "line_exports": _build_schema(
        (LONG, "row_id"),
        (
            TEXT,
            "file_name device_id total_order_cnt refund_order_cnt night_order_cnt scalper_cnt intercept_cnt",
        ),
        (
            TEXT,
            "distinct_user_id_cnt distinct_pay_tool_cnt distinct_traveler_cnt min_refund_pay_interval_sec",
        ),
        (
            TEXT,
            "pay_ok_order_amount refund_amount comp_total_amount last_order_time user_ids pay_tools",
        ),
    ),
    "lookup_requests": _build_schema(
        (LONG, "request_id"),
        (TEXT, "request_kind value_a value_b period_name"),
        (INT, "page_no"),
    ),
    "machine_flags": _build_schema((TEXT, "device_id"), (INT, "is_machine")),
    "case_tags": _build_schema((TEXT, "device_id risk_tags")),
}

ORDER_METRICS = _build_schema(
    (
        LONG,
        "total_order_cnt pay_ok_order_cnt ticket_success_order_cnt cancel_order_cnt refund_order_cnt gq_order_cnt",
    ),
    (
        MONEY,
        "pay_ok_order_amount max_order_amount pr_total_pay refund_amount comp_total_amount",
    ),
    (LONG, "min_refund_pay_interval_sec max_refund_pay_interval_sec"),
    (DOUBLE, "avg_refund_pay_interval_sec"),
    (LONG, "cardinality_refund_pay_time_diff"),
    prefix=PROFILE_PREFIX,
)
BOOKING_METRICS = _build_schema(
    (DOUBLE, "avg_discount min_discount pre_day_avg flight_size_avg"),
    (
        MONEY,
        "add_price_sum pricedepth_sum voucher_sum express_price_sum service_fee_sum exp_cut_sum",
    ),
    (MONEY, "adult_price_sum adult_tax_sum"),
    (
        LONG,
        "bottom_price_order_cnt voucher_order_cnt scalper_cnt gp_cnt dxpd_cnt new_cnt fenxiao_cnt intercept_cnt",
    ),
    (
        LONG,
        "combine_order_cnt night_order_cnt weekend_order_cnt distinct_dep_city_cnt distinct_arr_city_cnt",
    ),
    prefix=PROFILE_PREFIX,
)
IDENTITY_METRICS = _build_schema(
    (
        LONG,
        "distinct_user_id_cnt distinct_username_cnt distinct_mobile_cnt distinct_email_cnt distinct_pay_tool_cnt",
    ),
    (LONG, "distinct_ip_cnt uid_card_num_cnt uid_distinct_card_num_cnt"),
    (LONG, "uid_passenger_mobile_cnt uid_distinct_passenger_mobile_cnt"),
    (
        TEXT_ARRAY,
        "distinct_user_id pay_tool_detail uid_card_info passenger_mobile_info",
    ),
    prefix=PROFILE_PREFIX,
)
PROFILE_SCHEMA = StructType(
    [
        StructField("device_id", TEXT),
        *ORDER_METRICS,
        *BOOKING_METRICS,
        *IDENTITY_METRICS,
    ]
)

ORDER_DETAIL_SCHEMA = _build_schema(
    (TEXT, "order_no period_name device_id order_key user_order_no user_id"),
    (
        TIMESTAMP,
        "create_time pay_time ticket_time refund_apply_time refund_complete_time last_updated",
    ),
    (INT, "status pay_ok is_ticket_success"),
    (MONEY, "order_amount refund_amount pay_amount total_amount"),
    (TEXT, "ip ip_city ip_country ip_province dep_city arr_city pay_tool_id"),
    (
        TEXT_ARRAY,
        "card_nums mobiles flight_nums dep_dates dep_times cabins passenger_genders passenger_birthdays",
    ),
)
