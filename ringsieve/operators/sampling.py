"""Deterministic splits and partitioning that depend only on the keys and seed, not on input order or partitioning."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringsieve.operators.ordering import rank_within_groups
from ringsieve.session import materialize

ROWS_PER_TRAINING_TASK = 20_000
MIN_TRAINING_TASKS = 4
_BLOCK_BITS = 12


def stratified_holdout(
    df: DataFrame, key_col: str, label_col: str, percent: int, seed: int
) -> DataFrame:
    """Add a ``held_out`` flag that is true for exactly ``percent`` percent of each class, rounded half up."""
    hashed_df = df.withColumn(
        "_lot", F.xxhash64(F.lit(seed).cast("long"), F.lit("holdout"), key_col)
    )
    ranked_df = rank_within_groups(
        hashed_df,
        [label_col],
        ["_lot", key_col],
        "_rank",
        "_size",
        F.shiftright("_lot", 64 - _BLOCK_BITS),
    )
    return ranked_df.select(
        *df.columns,
        (100 * F.col("_rank") <= F.col("_size") * percent + 50).alias("held_out"),
    )


def repartition_deterministically(
    df: DataFrame, key_col: str, num_partitions: int | None = None
) -> DataFrame:
    """Repartition and sort by key, then materialize, so that the layout depends only on the keys.

    MLlib seeds its random sampling per partition, so a fit is reproducible only with a deterministic layout.
    By default, the number of partitions scales with the row count.
    """
    if num_partitions is None:
        df = materialize(df)
        num_partitions = max(
            math.ceil(df.count() / ROWS_PER_TRAINING_TASK), MIN_TRAINING_TASKS
        )
    return materialize(
        df.repartition(num_partitions, key_col).sortWithinPartitions(key_col)
    )
