"""File exchange with other teams: export order detail, and import profiles and device files.

A delivery's date comes from its file name. Columns are read as strings without schema inference, and values that
cannot be parsed become null.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ringsieve.columns import WHITESPACE_CHARS, cleaned
from ringsieve.extracts.orders import order_detail
from ringsieve.extracts.profile import IDENTITY_LIST_COLUMNS, build_device_profile
from ringsieve.operators.joins import lookup
from ringsieve.operators.ordering import top_n_per_group
from ringsieve.session import (
    run_concurrently,
    materialize,
    create_small_df,
    run_concurrently_as_list,
)
from ringsieve.settings import CURRENT, DEFAULT_SETTINGS, PREVIOUS, Settings
from ringsieve.sources.csv_files import (
    read_csv,
    read_csv_table,
    cast_string_columns,
    write_csv,
)
from ringsieve.sources.schemas import (
    DOUBLE,
    LONG,
    MONEY,
    ORDER_DETAIL_SCHEMA,
    PROFILE_SCHEMA,
    TEXT_ARRAY,
    require_columns,
)
from ringsieve.sources.store import MissingOutputError, OutputStore, list_names

log = logging.getLogger(__name__)

# A device is high-volume in a business line when its order count exceeds that line's threshold.
ORDER_COUNT_THRESHOLDS = {"flight": 5, "hotel": 3, "ticket": 3, "travel": 2}

# Header names that older exports used for order detail columns.
LEGACY_COLUMN_NAMES = {"total_amount": "compensation_amount"}

# Default columns to load from an order delivery, and the two ID columns that are required.
DELIVERED_ORDER_COLUMNS = (
    "order_no",
    "device_id",
    "create_time",
    "pay_time",
    "refund_apply_time",
    "ip",
    "order_amount",
    "status",
    "dep_city",
    "arr_city",
)
ORDER_ID_COLUMNS = ("order_no", "device_id")

# Date prefix of a delivered file name: YY.MM.DD or YYYY-MM-DD.
_DATE_PREFIX_PATTERN = r"[0-9]{2}\.[0-9]{2}\.[0-9]{2}|[0-9]{4}-[0-9]{2}-[0-9]{2}"
_LINE_FILE_PATTERN = rf"(?s)\A({_DATE_PREFIX_PATTERN})_(.+)\.csv\z"
_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?\z"
)
_QUOTED_STRING_PATTERN = r"""(?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""
_QUOTED_LIST_PATTERN = rf"(?s)\A\[\s*+(?:{_QUOTED_STRING_PATTERN}\s*+(?:,\s*+{_QUOTED_STRING_PATTERN}\s*+)*+)?\]\z"

_HEADER_REPORT_SCHEMA = (
    "delivery_date date, absent_columns array<string>, ignored_columns array<string>"
)

_LINE_COUNT_COLUMNS = (
    "total_order_cnt",
    "refund_order_cnt",
    "night_order_cnt",
    "scalper_cnt",
    "intercept_cnt",
    "distinct_user_id_cnt",
    "distinct_pay_tool_cnt",
    "distinct_traveler_cnt",
    "min_refund_pay_interval_sec",
)
_LINE_AMOUNT_COLUMNS = ("pay_ok_order_amount", "refund_amount", "comp_total_amount")


def detail_csv_handoff(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export both periods' order detail to dated CSV folders, and read the latest back as a consumer would."""
    delivery_dir = (
        OutputStore(spark, settings.output_dir)
        .table("detail_csv_handoff")
        .next_folder()
    )

    def export_period(period_name: str) -> None:
        detail = order_detail(
            spark, data_dir, settings.period(period_name), period_name
        )
        write_csv(
            detail,
            f"{delivery_dir}/{settings.snapshot_date(period_name):%y.%m.%d}_detail",
        )

    run_concurrently_as_list(
        spark, partial(export_period, PREVIOUS), partial(export_period, CURRENT)
    )
    return read_csv(
        spark,
        find_latest_delivery(spark, delivery_dir, "detail"),
        ORDER_DETAIL_SCHEMA,
        LEGACY_COLUMN_NAMES,
    )


def profile_csv_import(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Clean and parse a device profile CSV, and write it as the snapshot used for scoring.

    Here ``data_dir`` is the folder of ``<date>_base.csv`` deliveries, not the warehouse. Only the latest is loaded.
    The file may have been saved from a spreadsheet, so ``6.0`` parses as 6. Duplicate devices keep their first row.
    """
    path = find_latest_delivery(spark, data_dir, "base")
    raw_df = read_csv_table(spark, path, PROFILE_SCHEMA.names)
    require_columns(path, raw_df.columns, PROFILE_SCHEMA.names)
    # Spark may read file splits in any order, so order rows by split first and then by position within the split.
    row_position = F.struct(
        F.input_file_name(), F.input_file_block_start(), F.monotonically_increasing_id()
    )

    parsers = {
        LONG: parse_whole_number,
        MONEY: parse_amount,
        DOUBLE: parse_real_number,
        TEXT_ARRAY: parse_string_list,
    }
    metric_fields = PROFILE_SCHEMA[1:]
    profile = (
        raw_df.select(
            *(cleaned(name).alias(name) for name in raw_df.columns),
            row_position.alias("line"),
        )
        .filter(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(F.min_by(F.struct(metric_fields.names), "line").alias("row"))
        .select(
            "device_id",
            *(
                parsers[field.dataType](F.col("row")[field.name]).alias(field.name)
                for field in metric_fields
            ),
        )
    )
    return (
        OutputStore(spark, settings.output_dir)
        .snapshot("device_profile_export", settings.as_of)
        .write(profile)
    )


def order_delivery_import(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    columns: Sequence[str] = DELIVERED_ORDER_COLUMNS,
) -> DataFrame:
    """Load order CSV deliveries with differing schemas into one typed table, and report their missing columns.

    Here ``data_dir`` is the folder of ``<date>_orders`` deliveries, and ``columns`` is any subset of the order detail.
    A delivery's columns are determined by its header alone. Missing columns are filled with null and listed in
    ``absent_columns``, but a missing ``order_no`` or ``device_id`` column fails the load. The report lists each
    delivery's row count, absent columns and ignored columns.
    """
    require_columns("the order detail", ORDER_DETAIL_SCHEMA.names, columns)
    schema = StructType([ORDER_DETAIL_SCHEMA[name] for name in columns])
    paths = list_deliveries_by_date(spark, data_dir, "orders")
    deliveries = run_concurrently(
        spark,
        {day: partial(read_csv_table, spark, path) for day, path in paths.items()},
    )

    def normalize_delivery(
        raw_df: DataFrame, day: date | None, absent: list[str]
    ) -> DataFrame:
        metadata_cols = {
            "delivery_date": F.lit(day).cast("date"),
            "absent_columns": F.lit(absent).cast(TEXT_ARRAY),
        }
        return cast_string_columns(raw_df, schema).withColumns(metadata_cols)

    delivery_dfs = [normalize_delivery(spark.range(0), None, [])]
    report_rows = []
    for day, raw_df in deliveries.items():
        require_columns(paths[day], raw_df.columns, ORDER_ID_COLUMNS)
        absent, ignored = sorted(set(columns) - set(raw_df.columns)), sorted(
            set(raw_df.columns) - set(columns)
        )
        delivery_dfs.append(normalize_delivery(raw_df, day, absent))
        report_rows.append((day, absent, ignored))

    store = OutputStore(spark, settings.output_dir)
    orders = store.snapshot("order_delivery_import", settings.as_of).write(
        reduce(DataFrame.unionByName, delivery_dfs)
    )
    report = create_small_df(spark, report_rows, _HEADER_REPORT_SCHEMA)
    row_counts = orders.groupBy("delivery_date").agg(F.count("*").alias("row_cnt"))
    store.report(
        settings.as_of,
        {
            "order_deliveries": report.join(row_counts, "delivery_date", "left").fillna(
                0
            )
        },
    )
    return orders.select(
        *columns,
        F.trunc("delivery_date", "month").alias("delivery_month"),
        "absent_columns",
    )


def export_ingest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    skip_snapshots: int = 0,
) -> DataFrame:
    """Ingest the latest device file from each other business line into a typed table, one row per line and device.

    ``skip_snapshots=1`` loads each line's second most recent file instead.
    """
    devices = materialize(
        ingest_line_files(
            spark.read.parquet(f"{data_dir}/line_exports.parquet"), skip_snapshots
        )
    )

    file_stats = sorted(
        devices.groupBy("biz_line", "snapshot_date")
        .agg(F.count("*"), F.sum("row_cnt"))
        .collect()
    )
    for biz_line, day, device_cnt, row_cnt in file_stats:
        log.info(
            "%s file of %s: %d devices, %d repeated rows dropped",
            biz_line,
            day,
            device_cnt,
            row_cnt - device_cnt,
        )
    if len({row.snapshot_date for row in file_stats}) > 1:
        log.warning(
            "the lines' files differ in date: %s",
            ", ".join(f"{biz_line} {day}" for biz_line, day, *_ in file_stats),
        )
    return (
        OutputStore(spark, settings.output_dir)
        .snapshot("export_ingest", settings.as_of)
        .write(devices.drop("row_cnt"))
    )


def prescreen_cross_line(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag devices that are risky in any business line or high-volume in several, and write their per-line profiles."""
    profiles = materialize(_load_line_profiles(spark, data_dir, settings))

    is_risky = (
        (F.col("refund_order_cnt") >= 1)
        | (F.col("comp_total_amount") > 0)
        | (F.col("min_refund_pay_interval_sec") <= 3600)
        | (F.col("distinct_user_id_cnt") >= 2)
        | (F.col("distinct_pay_tool_cnt") >= 3)
        | (F.col("distinct_traveler_cnt") >= 5)
        | (F.col("scalper_cnt") >= 1)
        | (F.col("intercept_cnt") >= 1)
        | (F.col("night_order_cnt") >= F.lit(Decimal("0.3")) * F.col("total_order_cnt"))
    )
    thresholds = F.create_map(
        *(F.lit(item) for entry in ORDER_COUNT_THRESHOLDS.items() for item in entry)
    )
    flagged_devices = (
        profiles.filter(F.col("total_order_cnt") > thresholds[F.col("biz_line")])
        .groupBy("device_id")
        .agg(
            F.sort_array(F.collect_list("biz_line")).alias("busy_lines"),
            F.sort_array(F.collect_list(F.when(is_risky, F.col("biz_line")))).alias(
                "risky_lines"
            ),
        )
        .filter((F.size("risky_lines") >= 1) | (F.size("busy_lines") >= 2))
    )

    flagged_profiles = profiles.join(flagged_devices, "device_id", "left_semi")
    OutputStore(spark, settings.output_dir).snapshot(
        "screened_line_profiles", settings.as_of
    ).write(flagged_profiles)
    return flagged_devices


def cross_line_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate metrics for devices active in multiple business lines, and count identities shared across lines."""

    def count_duplicated_values(sorted_array_col: str) -> Column:
        duplicates = F.filter(
            sorted_array_col,
            lambda value, index: value == F.get(sorted_array_col, index - 1),
        )
        return F.size(F.array_distinct(duplicates)).cast("long")

    refund_cnt = F.coalesce(F.sum("refund_order_cnt"), F.lit(0))
    return (
        _load_line_profiles(spark, data_dir, settings)
        .filter(F.col("total_order_cnt") > 0)
        .groupBy("device_id")
        .agg(
            F.count("*").cast("int").alias("bizline_cnt"),
            F.sum("total_order_cnt").alias("all_total_order_cnt"),
            refund_cnt.alias("all_refund_order_cnt"),
            F.coalesce(F.sum("pay_ok_order_amount"), F.lit(0))
            .cast(MONEY)
            .alias("all_pay_ok_amount"),
            F.coalesce(F.sum("comp_total_amount"), F.lit(0))
            .cast(MONEY)
            .alias("all_comp_amount"),
            (refund_cnt / F.sum("total_order_cnt")).alias("all_refund_rate"),
            F.count_if(F.col("comp_total_amount") > 0)
            .cast("int")
            .alias("comp_line_cnt"),
            F.sort_array(F.flatten(F.collect_list(F.array_distinct("user_ids")))).alias(
                "user_ids"
            ),
            F.sort_array(
                F.flatten(F.collect_list(F.array_distinct("pay_tools")))
            ).alias("pay_tools"),
        )
        .filter(F.col("bizline_cnt") >= 2)
        .withColumns(
            {
                "cross_user_id_overlap": count_duplicated_values("user_ids"),
                "cross_pay_tool_overlap": count_duplicated_values("pay_tools"),
            }
        )
        .drop("user_ids", "pay_tools")
    )


def ingest_line_files(raw_df: DataFrame, skip_snapshots: int = 0) -> DataFrame:
    """Parse each business line's latest file, after skipping ``skip_snapshots``, into one row per line and device.

    Files not named ``<date>_<line>.csv`` are ignored. Duplicate devices keep their first row,
    and ``row_cnt`` holds the row count before deduplication.
    """
    parsers = {
        **dict.fromkeys(_LINE_COUNT_COLUMNS, parse_whole_number),
        **dict.fromkeys(_LINE_AMOUNT_COLUMNS, parse_amount),
        "last_order_time": parse_timestamp,
        "user_ids": parse_string_list,
        "pay_tools": parse_string_list,
    }
    dated_df = raw_df.withColumns(
        {
            "snapshot_date": parse_prefix_date(
                F.regexp_extract("file_name", _LINE_FILE_PATTERN, 1)
            ),
            "biz_line": F.regexp_extract("file_name", _LINE_FILE_PATTERN, 2),
            "device_id": cleaned("device_id"),
        }
    ).filter(F.col("snapshot_date").isNotNull())
    snapshot_keys = ["biz_line", "snapshot_date"]
    dedup_keys = ["biz_line", "device_id", "snapshot_date"]
    latest_snapshots = top_n_per_group(
        dated_df.select(snapshot_keys).distinct(),
        ["biz_line"],
        [F.desc("snapshot_date")],
        skip_snapshots + 1,
    )
    return (
        lookup(
            dated_df,
            latest_snapshots.filter(F.col("rank") > skip_snapshots),
            snapshot_keys,
            "left_semi",
        )
        .filter(F.col("device_id").isNotNull())
        .groupBy(dedup_keys)
        .agg(
            F.min_by(F.struct(*parsers), "row_id").alias("row"),
            F.count("*").alias("row_cnt"),
        )
        .withColumns({name: cleaned(F.col("row")[name]) for name in parsers})
        .select(
            *dedup_keys,
            *(parse(F.col(name)).alias(name) for name, parse in parsers.items()),
            "row_cnt",
        )
    )


def _load_line_profiles(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Union the unscreened flight profile with the other lines' latest files, one row per line and device."""
    ingested_profiles = ingest_line_files(
        spark.read.parquet(f"{data_dir}/line_exports.parquet")
    )
    flight_profiles = (
        build_device_profile(spark, data_dir, settings.period(CURRENT))
        .withColumnRenamed(
            "flight_uid_distinct_card_num_cnt", "flight_distinct_traveler_cnt"
        )
        .select(
            "device_id",
            F.lit("flight").alias("biz_line"),
            *(
                F.col(f"flight_{name}").alias(name)
                for name in _LINE_COUNT_COLUMNS + _LINE_AMOUNT_COLUMNS
            ),
            _clean_array_elements(F.col(IDENTITY_LIST_COLUMNS["user"])).alias(
                "user_ids"
            ),
            _clean_array_elements(F.col(IDENTITY_LIST_COLUMNS["pay"])).alias(
                "pay_tools"
            ),
        )
    )
    other_profiles = ingested_profiles.filter(
        F.col("biz_line").isin(sorted(ORDER_COUNT_THRESHOLDS.keys() - {"flight"}))
    )
    return flight_profiles.unionByName(other_profiles.select(flight_profiles.columns))


def find_latest_delivery(
    spark: SparkSession, folder: str, name: str, skip: int = 0
) -> str:
    """Return the path of the latest delivery of ``name``, after skipping the ``skip`` most recent dates."""
    deliveries = list_deliveries_by_date(spark, folder, name)
    if skip >= len(deliveries):
        raise MissingOutputError(
            f"{folder} holds {len(deliveries)} dated deliveries of {name}"
        )
    return deliveries[sorted(deliveries, reverse=True)[skip]]


def list_deliveries_by_date(
    spark: SparkSession, folder: str, name: str
) -> dict[date, str]:
    """Return the delivery paths of ``name`` by date, ignoring invalid dates and folders still being written."""
    deliveries = {}
    for entry in list_names(spark, folder):
        match = re.fullmatch(
            rf"({_DATE_PREFIX_PATTERN})_{re.escape(name)}(?:\.csv)?", entry
        )
        if not match or "_temporary" in list_names(spark, f"{folder}/{entry}"):
            continue
        try:
            day = date.fromisoformat(
                match[1] if "-" in match[1] else "20" + match[1].replace(".", "-")
            )
        except ValueError:
            continue
        deliveries[day] = f"{folder}/{entry}"
    return deliveries


def parse_whole_number(text: Column) -> Column:
    """Parse a bigint. ``6.0`` becomes 6, while ``6.5``, ``1e3`` and out-of-range values become null."""
    return F.regexp_extract(text, r"\A(-?[0-9]+)(?:\.0+)?\z", 1).try_cast("bigint")


def parse_amount(text: Column) -> Column:
    """Parse a monetary amount, rounding half up. Digits after the third decimal cannot affect this and are ignored."""
    truncated = F.regexp_extract(text, r"\A-?[0-9]+(?:\.[0-9]{1,3})?", 0)
    return F.when(text.rlike(r"\A-?[0-9]+(?:\.[0-9]+)?\z"), truncated.try_cast(MONEY))


def parse_real_number(text: Column) -> Column:
    """Parse a finite double in plain or scientific notation."""
    number = text.try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ``YYYY-MM-DD HH:MM:SS`` timestamp with optional fractional seconds."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_prefix_date(text: Column) -> Column:
    """Parse a file name's date prefix, reading two-digit years as 20YY. Invalid dates become null."""
    return F.regexp_replace(text, r"\A([0-9]{2})\.([0-9]{2})\.", "20$1-$2-").try_cast(
        "date"
    )


def parse_string_list(text: Column) -> Column:
    """Parse a list literal such as ``["a", 'b']`` into an array of cleaned elements, or null if none remain.

    Malformed input (``[a,b]``, a bare value, a truncated list) falls back to splitting on commas.
    """
    json_elements = F.when(
        text.rlike(_QUOTED_LIST_PATTERN),
        F.from_json(text, TEXT_ARRAY, {"allowUnquotedControlChars": "true"}),
    )
    tokens = F.split(F.btrim(text, F.lit("[]")), ",")
    fallback_elements = F.transform(
        tokens, lambda token: F.btrim(token, F.lit(WHITESPACE_CHARS + "\"'"))
    )
    return F.nullif(
        _clean_array_elements(F.coalesce(json_elements, fallback_elements)),
        F.array().cast(TEXT_ARRAY),
    )


def _clean_array_elements(array: Column) -> Column:
    """Clean each array element and drop nulls, preserving order and duplicates."""
    return F.filter(
        F.transform(array, lambda element: cleaned(element)),
        lambda element: element.isNotNull(),
    )
