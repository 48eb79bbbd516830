"""Read and write UTF-8 CSV with headers for other teams. Types are never inferred, and invalid values become null."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from ringsieve.sources.schemas import require_columns

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Matches a line that is a complete record: every quote opens or closes a field, or is escaped by doubling.
# Whitespace-only lines do not match, because Spark would skip them when multiLine is disabled.
_CELL_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'
_COMPLETE_RECORD_PATTERN = (
    rf"\A(?![\x00-\x20]++\z){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"
)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new CSV directory. It round-trips through :func:`read_csv`, except that ``''`` becomes null."""
    string_cols = {
        field.name: (
            F.to_json(field.name)
            if isinstance(field.dataType, ArrayType)
            else F.col(field.name).cast("string")
        )
        for field in df.schema
    }
    df.withColumns(string_cols).write.csv(path, quoteAll=True, **CSV_DIALECT)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    legacy_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a CSV file or directory, requiring all ``schema`` columns. ``legacy_names`` maps columns to old headers."""
    df = read_csv_table(spark, path)
    df = df.withColumnsRenamed(
        {old: new for new, old in (legacy_names or {}).items() if new not in df.columns}
    )
    require_columns(path, df.columns, schema.names)
    return cast_string_columns(df, schema)


def read_csv_table(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Read a CSV file or directory as string columns named by its header, ignoring any byte-order mark.

    ``columns`` selects columns, skipping any missing from the header, and ``limit`` keeps only the first rows.
    An initial scan checks that no line has an unclosed quote, in which case files can be split across tasks.
    Otherwise fields may contain line breaks, so ``multiLine`` is enabled and each file is read by one task.
    Setting ``limit`` skips the scan.
    """
    is_splittable = (
        limit is None
        and spark.read.text(path)
        .filter(~F.col("value").rlike(_COMPLETE_RECORD_PATTERN))
        .isEmpty()
    )
    df = spark.read.csv(path, multiLine=not is_splittable, **CSV_DIALECT)
    df = df.toDF(*(name.lstrip(BYTE_ORDER_MARK).strip('"') for name in df.columns))
    if columns is not None:
        df = df.select([name for name in columns if name in df.columns])
    return df if limit is None else df.limit(limit)


def cast_string_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to the types in ``schema``, parsing arrays from JSON. Missing columns become null."""

    def cast_field(field: StructField) -> Column:
        if field.name not in df.columns:
            return F.lit(None).cast(field.dataType)
        if isinstance(field.dataType, ArrayType):
            return F.from_json(field.name, field.dataType)
        return F.col(field.name).try_cast(field.dataType)

    return df.select(*(cast_field(field).alias(field.name) for field in schema))
