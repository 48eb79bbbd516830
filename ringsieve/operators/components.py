"""Connected components of an undirected graph with string or numeric node ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringsieve.operators.joins import lookup
from ringsieve.session import StepTables, materialize

MAX_EDGES_PER_TASK = 1_000_000
MAX_CONTRACTIONS = 200


class ConvergenceError(RuntimeError):
    """Raised when an iterative job reaches its iteration limit, since the unconverged result would be incorrect."""


def symmetrize_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Emit each ``(src, dst)`` edge in both directions, in a single pass over the edges."""
    reversed_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.select(
        F.inline(F.array(F.struct("src", "dst"), reversed_edge)), *extra_cols
    )


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` of the ``(src, dst)`` edges with its ``component``, the smallest node connected to it.

    Each partition first reduces its edges to star graphs. The graph is then halved repeatedly by randomised
    contraction (Bögeholz, Brand and Todor, 2020), which needs only aggregations and many-to-one joins and is not
    slowed by long chains or hubs. Once at most ``max_task_edges`` edges remain, they are merged in a single task.
    """
    schema = "src {0}, dst {0}".format(edges.schema["src"].dataType.simpleString())
    remaining_edges = materialize(
        edges.select("src", "dst").mapInArrow(_reduce_to_star_edges, schema)
    )
    with StepTables(edges.sparkSession) as steps:
        contractions = []
        while remaining_edges.count() > max_task_edges:
            if len(contractions) == MAX_CONTRACTIONS:
                raise ConvergenceError(
                    f"components not found within {MAX_CONTRACTIONS} contractions"
                )
            leaders = steps.write(
                _elect_leaders(remaining_edges, seed=len(contractions))
            )
            remaining_edges = steps.write(
                relabel_edges(remaining_edges, leaders).distinct(),
                replacing=remaining_edges,
            )
            contractions.append(leaders)

        labels = (
            remaining_edges.coalesce(1)
            .mapInArrow(_reduce_to_star_edges, schema)
            .toDF("node", "leader")
        )
        if not contractions:
            return materialize(labels.toDF("node", "component"))
        for leaders in reversed(contractions):
            labels = steps.write(
                compress_leader_paths(leaders, labels), replacing=labels
            )
        component_ids = labels.groupBy("leader").agg(F.min("node").alias("component"))
        return materialize(
            lookup(labels, component_ids, "leader", "inner").select("node", "component")
        )


def find_components_with_min_size(edges: DataFrame, min_size: int) -> DataFrame:
    """Return ``node``, ``component`` and ``size`` for components with at least ``min_size`` nodes."""
    members = connected_components(edges)
    sizes = (
        members.groupBy("component")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_size)
    )
    return lookup(members, sizes, "component", "inner").select(
        "node", "component", "size"
    )


def relabel_edges(edges: DataFrame, leaders: DataFrame, *extra_cols: str) -> DataFrame:
    """Map endpoints through ``leaders`` (``node``, ``leader``), dropping self-loops and ordering as ``src < dst``."""
    for endpoint in ("src", "dst"):
        edges = lookup(
            edges,
            leaders.select("node", "leader").toDF(endpoint, f"{endpoint}_leader"),
            endpoint,
            "inner",
        )
    pair = F.col("src_leader"), F.col("dst_leader")
    return edges.filter(pair[0] != pair[1]).select(
        F.least(*pair).alias("src"), F.greatest(*pair).alias("dst"), *extra_cols
    )


def compress_leader_paths(leaders: DataFrame, parent_leaders: DataFrame) -> DataFrame:
    """Replace each node's leader with that leader's own leader from ``parent_leaders``, if it has one."""
    parents = parent_leaders.select("node", "leader").toDF("leader", "superior")
    return lookup(leaders, parents, "leader").select(
        "node", F.coalesce("superior", "leader").alias("leader")
    )


def union_edges(root: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge edges into a union-find forest in which ``root[i]`` is the smallest node index connected to ``i``."""
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a leader: the node with the lowest seeded hash among itself and its neighbours."""
    candidates = [
        F.struct(F.xxhash64(F.lit(seed), col).alias("lot"), F.col(col).alias("node"))
        for col in ("src", "dst")
    ]
    by_node = symmetrize_edges(edges).groupBy(F.col("src").alias("node"))
    return by_node.agg(F.min(F.least(*candidates))["node"].alias("leader"))


def _reduce_to_star_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each node to the smallest node in its local component."""
    non_empty_batches = [batch for batch in batches if batch.num_rows]
    if not non_empty_batches:
        return
    endpoints = pa.chunked_array(
        [batch[col] for col in ("src", "dst") for batch in non_empty_batches]
    )
    nodes = pc.unique(endpoints).sort()
    src, dst = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
    yield pa.record_batch(
        [nodes, nodes.take(union_edges(np.arange(len(nodes)), src, dst))],
        names=["src", "dst"],
    )
