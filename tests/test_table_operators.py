"""Check join, ranking, quantile and sampling operators against plain Python on data with one hot key."""

import random
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F
from ringsieve.operators.joins import lookup, tiled_join
from ringsieve.operators.ordering import (
    pair_consecutive_values,
    exact_quantile,
    add_row_numbers,
    add_running_totals,
    top_n_per_group,
)
from ringsieve.operators.sampling import (
    repartition_deterministically,
    stratified_holdout,
)
from ringsieve.session import spool, temporary_spools
from tests.support import configured, make_df, collect_by_key, get_physical_plan

SKEWED_ROWS = [("hot" if i % 3 else f"key{i % 7}", i, i % 5 + 1) for i in range(600)]


@pytest.fixture
def skewed(spark):
    return make_df(
        spark,
        random.Random(1).sample(SKEWED_ROWS, len(SKEWED_ROWS)),
        "key string, place long, weight long",
    )


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(values)
    return groups


def test_lookup_triggers_aqe_skew_join_where_plain_join_does_not(spark):
    facts_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, id, 0) AS key", "md5(string(id)) AS payload"
    )
    totals_df = facts_df.groupBy("key").count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with configured(spark, skew_join_conf):
        plain_join_df = facts_df.join(totals_df, "key", "left")
        skew_join_df = lookup(facts_df, totals_df, "key")
        assert plain_join_df.toArrow().sort_by(
            "payload"
        ) == skew_join_df.toArrow().sort_by("payload")
    assert "skew=true" in get_physical_plan(skew_join_df)
    assert "skew=true" not in get_physical_plan(plain_join_df)


def test_lookup_keeps_rows_with_null_join_key_unmatched(spark):
    facts_df = make_df(
        spark, [("a", "1"), (None, "a"), ("b", "3")], "key string, id string"
    )
    lookup_df = make_df(spark, [("a", 1), (None, 2)], "key string, value int")
    assert {
        row.id: row.value
        for row in lookup(facts_df, lookup_df, "key", spread_by="id").collect()
    } == {
        "1": 1,
        "a": None,
        "3": None,
    }


@pytest.mark.parametrize("how", ["inner", "left"])
def test_tiled_join_returns_each_match_once(spark, skewed, how):
    unmatched_df = make_df(
        spark, [(None, 1), (None, 2), ("unknown", 3)], "key string, place long"
    )
    left_df = skewed.filter(F.col("place") < 90).drop("weight").union(unmatched_df)
    right_df = skewed.drop("place")
    assert Counter(tiled_join(left_df, right_df, "key", how, 16).collect()) == Counter(
        left_df.join(right_df, "key", how).collect()
    )


@pytest.mark.parametrize("block", [None, "place DIV 25"])
def test_running_totals_span_block_boundaries(skewed, block):
    result_df = add_running_totals(
        skewed, ["key"], ["place"], ["weight"], F.expr(block) if block else None
    )
    expected = {
        position: (running_total, sum(weight for _, weight in rows))
        for rows in group_by_key(SKEWED_ROWS).values()
        for (position, _), running_total in zip(
            rows, accumulate(weight for _, weight in rows)
        )
    }
    assert {
        row.place: (row.weight_running, row.weight_total) for row in result_df.collect()
    } == expected


@pytest.mark.parametrize("block", [None, "place DIV 25", "place"])
def test_consecutive_value_pairs_span_block_boundaries(skewed, block):
    result_df = pair_consecutive_values(
        skewed, ["key"], ["place"], "place", F.expr(block) if block else None
    )
    expected = [
        (key, a[0], b[0])
        for key, rows in group_by_key(SKEWED_ROWS).items()
        for a, b in zip(rows, rows[1:])
    ]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_row_numbers_have_no_gaps_across_partitions(spark, skewed):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = add_row_numbers(
            skewed, [F.desc("weight"), "place"], "no", start=0
        )
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1
    expected = [
        position
        for _, position, _ in sorted(SKEWED_ROWS, key=lambda row: (-row[2], row[1]))
    ]
    assert sorted((row.no, row.place) for row in numbered_df.collect()) == list(
        enumerate(expected)
    )
    assert add_row_numbers(skewed.limit(0), ["place"], "no").isEmpty()


def test_top_n_per_group_limits_rows_before_the_shuffle(spark, skewed):
    expected = {
        (key, rank, row[0])
        for key, rows in group_by_key(SKEWED_ROWS).items()
        for rank, row in enumerate(rows[:4], 1)
    }
    unsalted_df = top_n_per_group(skewed, ["key"], ["place"], 4)
    with configured(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}):
        salted_df = top_n_per_group(skewed, ["key"], ["place"], 4)
    for result_df in (unsalted_df, salted_df):
        assert {
            (row.key, row.rank, row.place) for row in result_df.collect()
        } == expected
    assert "row_number(), 4, Partial" in get_physical_plan(unsalted_df)


@pytest.mark.parametrize("share", [0.0, 0.1, 0.5, 0.95])
def test_exact_quantile_interpolates_like_numpy(spark, share):
    rng = np.random.default_rng(3)
    values_by_key = {
        "spread": rng.normal(0, 1e4, 500).tolist(),
        "narrow": rng.uniform(0.5, 0.5001, 200).tolist(),
        "ties": [0.0] * 90 + [-0.0] * 10 + [7.0] * 100,
        "single": [-3.5],
    }
    rows = [(key, value) for key, group in values_by_key.items() for value in group] + [
        ("single", None),
        ("none", None),
    ]
    result_df = exact_quantile(
        make_df(spark, rows, "key string, value double"), ["key"], "value", share, "cut"
    )
    assert dict(result_df.collect()) == pytest.approx(
        {key: np.quantile(group, share) for key, group in values_by_key.items()}
    )


def test_stratified_holdout_samples_each_class_rounding_half_up(spark):
    df = make_df(
        spark, [(f"id{i}", int(i < 15)) for i in range(47)], "id string, label int"
    )
    split_df = stratified_holdout(df, "id", "label", 30, seed=42)
    assert Counter(row.label for row in split_df.filter("held_out").collect()) == {
        1: 5,
        0: 10,
    }
    assert collect_by_key(split_df, "id") == collect_by_key(
        stratified_holdout(df.repartition(7), "id", "label", 30, seed=42), "id"
    )


def test_deterministic_repartition_is_independent_of_input_order(skewed):
    assert (
        repartition_deterministically(skewed, "place").collect()
        == repartition_deterministically(
            skewed.repartition(5, "weight"), "place"
        ).collect()
    )


def test_partition_count_uses_explicit_value_or_scales_with_row_count(spark):
    repartitioned_dfs = (
        repartition_deterministically(spark.range(100), "id"),
        repartition_deterministically(spark.range(200_000), "id"),
        repartition_deterministically(spark.range(100), "id", 7),
    )
    assert [df.rdd.getNumPartitions() for df in repartitioned_dfs] == [4, 10, 7]


def test_temporary_spools_remove_only_their_own_tables(spark):
    outer_df = spool(spark.range(3))
    with temporary_spools(spark):
        inner_df = spool(outer_df.filter("id > 0"))
        files = [Path(urlparse(uri).path) for uri in inner_df.inputFiles()]
        assert inner_df.count() == 2 and all(map(Path.exists, files))
    assert not any(map(Path.exists, files))
    assert spool(outer_df).count() == 3
