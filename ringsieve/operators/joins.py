"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringsieve.session import materialize, spool

ROWS_PER_TILE = 1024
MAX_BROADCAST_ROWS = 500_000

# The Bloom filter has at most 2^18 blocks of four 64-bit words (8 MB), regardless of the number of keys.
_BLOOM_BLOCK_BITS = 18
_BLOOM_WORDS = 4


def broadcast_if_small(
    table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a materialized table of a few fixed-width columns if it has at most ``max_rows`` rows.

    Broadcasting avoids shuffling the other side, which may be the full text corpus. Larger tables use a shuffle join.
    """
    return F.broadcast(table) if table.count() <= max_rows else table


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, on: str, stored: bool = True
) -> DataFrame:
    """Filter ``df`` to rows whose key is in ``keys_df``, plus some false positives, without shuffling ``df``.

    Uses a blocked Bloom filter (Putze, Sanders and Singler, 2007), so follow it with an exact join or filter. Only the
    key is tested, so a key keeps all of its rows or none. With ten million keys, the false positive rate is about 4%.
    If ``stored`` is true, the filter is materialized for reuse; otherwise it is built within the query that uses it.
    """
    key_hash = F.xxhash64(F.col(on).cast("string"))
    block_id = F.shiftrightunsigned(key_hash, 64 - _BLOOM_BLOCK_BITS)
    offsets = {
        f"_word_{word}": F.shiftright(key_hash, 6 * word).bitwiseAND(63).cast("int")
        for word in range(_BLOOM_WORDS)
    }
    masks = {
        word: F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for word, offset in offsets.items()
    }
    blocks = keys_df.groupBy(block_id.alias("_sieve_block")).agg(
        *(F.bit_or(mask).alias(word) for word, mask in masks.items())
    )
    might_contain = F.col("_sieve_block") == block_id
    for word, offset in offsets.items():
        might_contain &= F.bit_get(word, offset) > 0
    return df.join(
        F.broadcast(materialize(blocks) if stored else blocks),
        might_contain,
        "left_semi",
    )


def lookup(
    facts: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    spread_by: str | None = None,
) -> DataFrame:
    """Join skewed ``facts`` to a lookup ``table`` with one or a few rows per key.

    Adaptive query execution (AQE) splits a skewed join partition only when both sides come directly from a shuffle.
    A table that was just aggregated by the join key does not, because the join would reuse its partitioning.
    Adding a hash of the key to the join keys forces a shuffle on both sides, so hot keys can be split.
    Spark still broadcasts ``table`` if it is small enough.

    Facts with a null key never match; the ``spread_by`` column salts them across all partitions.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_str = F.col(join_keys[0]).cast("string")
    fact_key_str = (
        F.coalesce(key_str, F.col(spread_by).cast("string")) if spread_by else key_str
    )
    left = facts.withColumn("_route", F.hash(fact_key_str))
    right = table.withColumn("_route", F.hash(key_str))
    return left.join(right, [*join_keys, "_route"], how).drop("_route")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    how: str = "inner",
    tile_rows: int = ROWS_PER_TILE,
) -> DataFrame:
    """Run a many-to-many inner or left join, salting both sides to split each skewed key into tiles.

    Such a key has a small input but a large output, so AQE does not detect it as skewed.
    Each side is hashed into salt buckets (strips) of about ``tile_rows`` rows, and each pair of buckets (a tile) gets
    its own join key. Both inputs are read twice and should be materialized.
    """
    tagged_keys = left.select(on, F.lit(True).alias("is_left")).union(
        right.select(on, F.lit(False))
    )
    skewed_keys = spool(
        tagged_keys.groupBy(on)
        .agg(
            F.ceil(F.count_if("is_left") / tile_rows).alias("_left_strips"),
            F.ceil(F.count_if(~F.col("is_left")) / tile_rows).alias("_right_strips"),
        )
        .filter(F.col("_left_strips") * F.col("_right_strips") > 1)
    )

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        row_hash = F.xxhash64(*df.columns)
        return (
            lookup(df.withColumn("_lot", row_hash), skewed_keys, on, spread_by="_lot")
            .fillna(1, ["_left_strips", "_right_strips"])
            .withColumn(
                f"_{side}_strip",
                F.when(F.col(on).isNull(), row_hash).otherwise(
                    F.pmod(row_hash, f"_{side}_strips")
                ),
            )
            .withColumn(
                f"_{other_side}_strip",
                F.explode(F.sequence(F.lit(0), F.col(f"_{other_side}_strips") - 1)),
            )
            .drop("_lot", f"_{side}_strips")
        )

    salt_cols = ["_left_strip", "_right_strip"]
    # Force a sort-merge join: the planner's size estimate ignores replicated rows, so neither side is safe to broadcast.
    salted_right = salt_and_replicate(right, "right", "left").hint("merge")
    joined = salt_and_replicate(left, "left", "right").join(
        salted_right, [on, *salt_cols], how
    )
    # Drop unmatched replicas: if one of several right buckets is empty, the left row has its matches in the others.
    is_matched = F.col("_left_strips").isNotNull()
    return joined.filter(is_matched | (F.col("_right_strips") == 1)).drop(
        *salt_cols, "_left_strips", "_right_strips"
    )
