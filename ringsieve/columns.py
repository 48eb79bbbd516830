"""Warehouse code values and column expressions for identifier cleaning and local timestamp arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel values of `uid` that indicate a missing device.
MISSING_DEVICE_IDS = ["", " ", "null", "NULL"]

# Placeholder strings treated as null (case-insensitive).
NULL_PLACEHOLDERS = ["", "null", "nan", "none", "n/a", "na"]

# Order status codes.
CANCELLED_STATUSES = [12, 90, 91]
REFUNDED_STATUSES = [39, 95, 93, 31, 30]
REBOOKED_STATUSES = [40, 42]

# Value of `is_scalper` ("yes") for orders that the site attributes to a ticket scalper.
SCALPER_FLAG_VALUE = "是"

# Operation types of the payment ledger.
LEDGER_CHARGE = "扣款"
LEDGER_REFUND = "退款"

# Risk tiers, from highest to lowest risk.
RISK_TIERS = ["high", "medium", "suspected", "normal"]

FIRST_HOUR_OF_DAY = 7
WEEKEND_DAYS = [1, 7]
PRICE_BAND_WIDTH = 50

# The characters with the Unicode White_Space property.
WHITESPACE_CHARS = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

_PLACEHOLDER_PATTERN = rf"(?i)\A(?:{'|'.join(NULL_PLACEHOLDERS)})\z"
_MAX_PLACEHOLDER_LENGTH = max(map(len, NULL_PLACEHOLDERS))
_MAX_INVALID_ADDRESS_LENGTH = 3


def cleaned(text: Column | str) -> Column:
    """Trim surrounding whitespace and convert placeholders such as ``N/A`` to null."""
    trimmed = F.btrim(text, F.lit(WHITESPACE_CHARS))
    return F.when(
        (F.octet_length(trimmed) > _MAX_PLACEHOLDER_LENGTH)
        | ~trimmed.rlike(_PLACEHOLDER_PATTERN),
        trimmed,
    )


def valid_ip(ip: Column | str) -> Column:
    """Return the cleaned IP address, or null if it is too short to be valid (``-``, ``0``)."""
    return F.when(
        F.length(F.btrim(ip, F.lit(WHITESPACE_CHARS))) > _MAX_INVALID_ADDRESS_LENGTH,
        cleaned(ip),
    )


def risk_band(score: Column) -> Column:
    """Bucket a 0-100 score into a low, medium or high risk band."""
    return F.when(score < 30, "low").when(score < 70, "medium").otherwise("high")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return ``end_col - start_col`` in fractional seconds, independent of the session time zone."""
    return (F.col(end_col) - F.col(start_col)).cast("decimal(18,6)").cast("double")


def epoch_micros(time_col: str) -> Column:
    """Return wall-clock microseconds since 1970-01-01, independent of the session time zone."""
    since_epoch = F.col(time_col) - F.lit("1970-01-01").cast("timestamp_ntz")
    return (since_epoch.cast("decimal(18,6)") * 1_000_000).cast("long")
