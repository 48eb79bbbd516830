"""Skew-safe ranks, quantiles, running totals and consecutive pairs that never sort a large group in a single task.

A window partitioned by a key sends all rows of that key to one task. These operators split each group
into *blocks* (contiguous ranges of the sort order), compute within each block, and combine the results using
one or two rows per block. When the skewed keys are known, only their groups need to be split.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringsieve.operators.crowds import SkewedKeys
from ringsieve.session import materialize

Order = Sequence[Column | str]

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_TOP_ROW_SALTS = 256


def _assign_blocks(
    rows: DataFrame, keys: Sequence[str], order_by: Order, block_expr: Column | None
) -> DataFrame:
    if block_expr is not None:
        return rows.withColumn("_block", block_expr)
    # Range boundaries come from sampling, so materialize the result to keep block IDs stable downstream.
    return materialize(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "_block", F.spark_partition_id()
        )
    )


def add_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    weight_cols: Sequence[str],
    block_expr: Column | None = None,
) -> DataFrame:
    """Add ``<weight>_running`` (including the current row) and ``<weight>_total`` within each group of non-null keys.

    ``block_expr`` must be non-decreasing in ``order_by``. By default, blocks are equal-sized ranges of the sort order.
    """
    blocked_df = _assign_blocks(rows, keys, order_by, block_expr)
    block_keys = [*keys, "_block"]
    group_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        blocked_df.groupBy(*block_keys)
        .agg(*(F.sum(name).alias(name) for name in weight_cols))
        .select(
            *block_keys,
            *(
                F.coalesce(F.sum(name).over(preceding_blocks), F.lit(0)).alias(
                    f"_{name}_offset"
                )
                for name in weight_cols
            ),
            *(
                F.sum(name).over(all_blocks).alias(f"{name}_total")
                for name in weight_cols
            ),
        )
    )
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return blocked_df.join(offsets_df, block_keys).select(
        *rows.columns,
        *(
            (F.sum(name).over(running_window) + F.col(f"_{name}_offset")).alias(
                f"{name}_running"
            )
            for name in weight_cols
        ),
        *(f"{name}_total" for name in weight_cols),
    )


def rank_within_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    rank_col: str,
    total_col: str,
    block_expr: Column | None = None,
) -> DataFrame:
    """Add the 1-based row number within each group as ``rank_col`` and the group size as ``total_col``."""
    counted_df = add_running_totals(
        rows.withColumn("_row", F.lit(1)), keys, order_by, ["_row"], block_expr
    )
    return counted_df.drop("_row").withColumnsRenamed(
        {"_row_running": rank_col, "_row_total": total_col}
    )


def exact_quantile(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    share: float,
    name: str,
    crowds: SkewedKeys | None = None,
) -> DataFrame:
    """Return the linearly interpolated quantile of each group's non-null values, omitting groups that have none.

    Spark's ``percentile`` collects a group's values in one task. This instead counts each distinct value, ranks the
    values in narrow log-scale buckets, and interpolates between the two around the quantile position. If ``crowds``
    gives the skewed values of one of the keys, all other groups are small enough to sort in a single task.
    """
    if crowds is not None:
        kwargs = {"keys": keys, "value": value, "share": share, "name": name}
        return crowds.apart(
            partial(_small_group_quantile, **kwargs),
            partial(exact_quantile, **kwargs),
            rows,
        )
    counts_df = (
        rows.filter(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count("*").alias("n"))
    )
    magnitude = F.coalesce(F.floor(F.log1p(F.abs(value)) * 4096), F.lit(0))
    block_expr = F.when(F.col(value) < 0, -magnitude).otherwise(magnitude)
    position = (F.col("n_total") - 1) * float(share)
    return (
        add_running_totals(counts_df, keys, [value], ["n"], block_expr)
        .filter(
            (F.col("n_running") > F.floor(position))
            & (F.col("n_running") - F.col("n") <= F.ceil(position))
        )
        .groupBy(*keys)
        .agg(
            (
                F.min(value)
                + (F.max(value) - F.min(value)) * F.max(position - F.floor(position))
            ).alias(name)
        )
    )


def _small_group_quantile(
    rows: DataFrame, keys: Sequence[str], value: str, share: float, name: str
) -> DataFrame:
    non_null_df = rows.filter(F.col(value).isNotNull()).dropna(subset=list(keys))
    sorted_df = non_null_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(value)).alias("_values")
    )
    position = (F.size("_values") - 1) * float(share)
    lower, upper = (
        F.get("_values", round_fn(position).cast("int"))
        for round_fn in (F.floor, F.ceil)
    )
    return sorted_df.select(
        *keys, (lower + (upper - lower) * (position - F.floor(position))).alias(name)
    )


def add_row_numbers(
    rows: DataFrame, order_by: Order, name: str, start: int = 1
) -> DataFrame:
    """Add consecutive global row numbers using a distributed sort and per-partition offsets."""
    sorted_df = materialize(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_part": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
        )
    )
    offsets, next_row_number = {}, start
    for partition_id, min_id, row_count in sorted(
        sorted_df.groupBy("_part").agg(F.min("_place"), F.count("*")).collect()
    ):
        offsets[partition_id] = next_row_number - min_id
        next_row_number += row_count
    offset_array = F.lit(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    return sorted_df.withColumn(
        name, F.col("_place") + F.get(offset_array, F.col("_part"))
    ).drop("_part", "_place")


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, ranked from 1.

    Spark applies a small rank limit on the map side, so a hot key shuffles at most ``limit`` rows per
    input partition. Above Spark's threshold for that optimization, a salted pass shrinks the groups first.
    """

    def take_top_n(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        ranked_df = df.withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by)),
        )
        return ranked_df.filter(F.col(rank_col) <= limit)

    if limit > int(rows.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        rows = take_top_n(
            rows, *keys, F.pmod(F.xxhash64(*rows.columns), F.lit(_TOP_ROW_SALTS))
        )
    return take_top_n(rows, *keys)


def collect_smallest_values(
    rows: DataFrame, keys: Sequence[str], value: str, limit: int, name: str
) -> DataFrame:
    """Collect the ``limit`` smallest values of each group into an ascending array."""
    smallest_df = top_n_per_group(
        rows.select(*keys, value), keys, [F.asc_nulls_last(value)], limit
    )
    return smallest_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(value)).alias(name)
    )


def pair_consecutive_values(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    block_expr: Column | None = None,
    crowds: SkewedKeys | None = None,
) -> DataFrame:
    """Return each pair of consecutive values within a group as ``earlier`` and ``later``.

    ``value`` must not be null and ``order_by`` must be unique within a group. If ``crowds`` gives the skewed values
    of one of the keys, all other groups are small enough to sort in a single task.
    """
    if crowds is not None:
        previous_value = (
            F.lag(value)
            .over(Window.partitionBy(*keys).orderBy(*order_by))
            .alias("earlier")
        )
        pairs_df = crowds.apart(
            lambda unskewed_df: unskewed_df.select(
                *keys, previous_value, F.col(value).alias("later")
            ),
            lambda skewed_df: pair_consecutive_values(
                skewed_df, keys, order_by, value, block_expr
            ),
            rows,
        )
        return pairs_df.filter(F.col("earlier").isNotNull())
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    pairs_df = _assign_blocks(rows, keys, order_by, block_expr).select(
        *keys,
        *order_by,
        F.lag(value).over(block_window).alias("earlier"),
        F.col(value).alias("later"),
        F.lead(value).over(block_window).isNull().alias("_ends_block"),
    )
    boundary_pairs_df = (
        pairs_df.filter(F.col("earlier").isNull() | F.col("_ends_block"))
        .withColumn(
            "_before", F.lag("later").over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        .filter(F.col("earlier").isNull())
        .select(*keys, F.col("_before").alias("earlier"), "later")
    )
    return (
        pairs_df.select(*keys, "earlier", "later")
        .unionByName(boundary_pairs_df)
        .filter(F.col("earlier").isNotNull())
    )
