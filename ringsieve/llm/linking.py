"""Find connected components of similar nodes that share a group, without materializing each group's pairs.

Groups are hash-partitioned into *strips* of about ``strip_weight``. A single-strip group is compared in one task.
Larger groups take two passes. The first compares the members of each strip with each other and with the group's most
central member, which connects a large cluster of near duplicates at linear cost. The second compares only the members
still disconnected from that centre (*loose*, as opposed to *settled*) with all others, in *tiles* of two strips each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringsieve.operators.components import connected_components, union_edges
from ringsieve.operators.joins import lookup
from ringsieve.session import StepTables

STRIP_WEIGHT = 256

# Takes the rows of one or more tiles and returns a vectorized similarity predicate over pairs of row indices.
MatcherFactory = Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]


def link_within_groups(
    memberships: DataFrame,
    features: DataFrame,
    matcher_factory: MatcherFactory,
    strip_weight: int = STRIP_WEIGHT,
) -> DataFrame:
    """Return ``node`` and ``component`` for each node that matches another node in one of its groups.

    ``memberships`` has one row per ``group`` and ``node``, with the node's ``weight`` in a strip and ``centrality``.
    ``features`` has one row per ``node`` with the columns that ``matcher_factory`` reads. Weights and centralities
    only affect performance: the components are the same as from an all-pairs comparison within each group.
    """
    node = F.col("node")
    node_hash = F.xxhash64("node")

    def count_strips(weight: Column) -> Column:
        return F.ceil(F.sum(weight) / strip_weight)

    def find_edges(tiles: DataFrame) -> DataFrame:
        def compare_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _build_spanning_edges(rows, matcher_factory)
                for rows in _rebatch_by_tile(batches, 4 * strip_weight)
            )

        rows = lookup(
            tiles.select("tile", "node", "label", "weight"), features, "node", "inner"
        )
        by_tile = rows.repartition("tile").sortWithinPartitions("tile")
        return by_tile.mapInArrow(compare_batches, "src long, dst long").distinct()

    with StepTables(memberships.sparkSession) as steps:
        groups = memberships.groupBy("group").agg(
            count_strips(F.col("weight")).alias("strips"),
            F.max_by("node", "centrality").alias("centre"),
        )
        memberships = steps.write(lookup(memberships, groups, "group", "inner"))
        all_strips, assigned_strip = F.sequence(F.lit(0), F.col("strips") - 1), F.array(
            F.pmod(node_hash, "strips")
        )
        strips = memberships.withColumn(
            "strip",
            F.explode(
                F.when(node == F.col("centre"), all_strips).otherwise(assigned_strip)
            ),
        )
        components = connected_components(
            find_edges(
                strips.withColumns(
                    {"tile": F.xxhash64("group", "strip"), "label": node}
                )
            )
        )

        large_groups = memberships.filter(F.col("strips") > 1)
        for node_col, label_col in (("node", "label"), ("centre", "centre_label")):
            large_groups = lookup(
                large_groups, components.toDF(node_col, label_col), node_col
            ).withColumn(label_col, F.coalesce(label_col, node_col))
        large_groups, is_disconnected = steps.write(large_groups), F.col(
            "label"
        ) != F.col("centre_label")
        if large_groups.filter(is_disconnected).isEmpty():
            return components

        disconnected_strips = F.col("loose_strips")
        connected_strips = F.col("settled_strips")
        strip_counts = large_groups.groupBy("group").agg(
            count_strips(F.when(is_disconnected, F.col("weight"))).alias(
                "loose_strips"
            ),
            count_strips(F.when(~is_disconnected, F.col("weight"))).alias(
                "settled_strips"
            ),
        )
        assigned_strip = F.when(
            is_disconnected, F.pmod(node_hash, disconnected_strips)
        ).otherwise(disconnected_strips + F.pmod(node_hash, connected_strips))
        max_partner_strip = (
            F.when(is_disconnected, disconnected_strips + connected_strips).otherwise(
                disconnected_strips
            )
            - 1
        )
        tiles = (
            lookup(
                large_groups,
                strip_counts.filter(disconnected_strips > 0),
                "group",
                "inner",
            )
            .withColumn("partner", F.explode(F.sequence(F.lit(0), max_partner_strip)))
            .withColumn(
                "tile",
                F.xxhash64(
                    "group",
                    F.least(assigned_strip, "partner"),
                    F.greatest(assigned_strip, "partner"),
                ),
            )
        )
        return connected_components(find_edges(tiles).union(components))


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], target_weight: int
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``tile`` into tables of about ``target_weight`` each, without splitting a tile."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending, batch]).combine_chunks()
        tile_starts = np.unique(rows["tile"].to_numpy(), return_index=True)[1]
        batch_ids = rows["weight"].to_numpy().cumsum()[tile_starts] // target_weight
        boundaries = tile_starts[np.unique(batch_ids, return_index=True)[1]]
        yield from (
            rows.slice(start, end - start)
            for start, end in zip(boundaries, boundaries[1:])
        )
        pending = rows.slice(boundaries[-1]).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _build_spanning_edges(
    rows: pa.Table, matcher_factory: MatcherFactory
) -> pa.RecordBatch:
    """Return edges from each ``label`` to the smallest in its component. Already connected rows are not compared."""
    tiles = rows["tile"].to_numpy()
    are_similar = matcher_factory(rows)
    labels, label_indices = np.unique(rows["label"].to_numpy(), return_inverse=True)
    root = np.arange(len(labels))
    left, offset = np.arange(len(tiles)), 0
    while len(left):
        offset += 1
        left = left[left + offset < len(tiles)]
        left = left[tiles[left] == tiles[left + offset]]
        disconnected = left[
            root[label_indices[left]] != root[label_indices[left + offset]]
        ]
        matched = disconnected[are_similar(disconnected, disconnected + offset)]
        root = union_edges(
            root, label_indices[matched], label_indices[matched + offset]
        )
    non_roots = np.flatnonzero(root != np.arange(len(labels)))
    return pa.record_batch({"src": labels[non_roots], "dst": labels[root[non_roots]]})
