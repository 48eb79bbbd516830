"""Build a prefix trie of conversations to find shared prefixes and measure the savings from deduplicating them.

Each turn is represented by a 128-bit id and each conversation by the *path* of its turn ids, so no text is shuffled.
A node's conversations are contiguous in sorted order, so the paths are range-partitioned and each resulting *shard*
builds its own part of the trie:

1. The paths are encoded as padded matrices of integer turn codes and sorted with ``lexsort``.
2. Differences between adjacent rows, OR-accumulated along the columns, mark where each node starts.
3. Every node metric is a sum or minimum over the node's rows, which ``reduceat`` computes for all depths at once.

A node that spans a shard boundary, such as the root or a very common prefix, produces one fragment in each of its
shards. Each shard receives the boundary paths of its neighbours, so the fragments can be merged by summing.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringsieve.operators.joins import lookup
from ringsieve.operators.ordering import rank_within_groups
from ringsieve.session import StepTables, spool

TURNS_PER_SHARD = 500_000

# A node is keyed by its minimum conversation id and its depth.
NODE_KEY_COLUMNS = ["conv_id", "depth"]
NODE_METRIC_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]

_ID_BYTES = 16
_INITIAL_BAND_WIDTH = 8
_FRAGMENT_SCHEMA = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ended array<long>, seam binary, parent_seam binary"
)


@dataclass(frozen=True)
class PrefixTrie:
    """A prefix trie stored as two DataFrames.

    Attributes:
        nodes: One row per node with ``conv_id`` (its minimum conversation id), ``depth``, ``parent_conv_id`` (null
            at the root), ``n_convs``, ``n_children``, and the subtree totals ``n_leaves`` and ``saved_tokens``. The
            latter is the UTF-8 bytes of text saved by storing each turn once instead of once per conversation.
        endings: The conversations that end at each node, as ``conv_id``, ``depth`` and ``ended``, a sorted run of ids.
            A node has one run per shard, and its runs do not overlap.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_ending_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a hash of the sorted, comma-joined ids of conversations ending there.

        SHA-256 is sequential, so all runs of a node are streamed through a single task, one batch at a time.
        """
        digests = (
            self.endings.repartition(*NODE_KEY_COLUMNS)
            .sortWithinPartitions(*NODE_KEY_COLUMNS, F.get("ended", 0))
            .select(
                *NODE_KEY_COLUMNS,
                F.array_join(F.col("ended").cast("array<string>"), ",")
                .cast("binary")
                .alias("ids"),
            )
            .mapInArrow(_hash_runs, "conv_id long, depth long, ends_sha256 string")
        )
        return self.nodes.join(digests, NODE_KEY_COLUMNS, "left").fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        )

    def node_turns(self, turns: DataFrame) -> DataFrame:
        """Return ``conv_id``, ``depth``, ``role`` and ``text`` for every non-root node.

        ``turns`` must be the input the trie was built from. Each shared turn appears once in the result. Together with
        ``nodes`` and ``endings`` it can reconstruct every conversation, with null roles and texts as empty strings.
        The distributed sort that ranks the turns uses their ids, so each text is shuffled only once.
        """
        turns_with_ids = _with_turn_ids(turns)
        ranked = rank_within_groups(
            turns_with_ids.select("conv_id", "turn", "id"),
            ["conv_id"],
            ["turn", "id"],
            "depth",
            "turns",
        )
        texts = turns_with_ids.drop("turn").dropDuplicates(["conv_id", "id"])
        return (
            ranked.join(self.nodes, NODE_KEY_COLUMNS, "left_semi")
            .join(texts, ["conv_id", "id"])
            .select(*NODE_KEY_COLUMNS, "role", "text")
        )


def conversation_trie(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one trie node, with its metrics, for each distinct conversation prefix.

    If ``output_dir`` is set, write ``nodes``, ``endings`` and ``turns``, which together store all conversations
    with shared turns deduplicated.
    """
    turns = spark.read.parquet(f"{data_dir}/conversations.parquet")
    trie = build_prefix_trie(turns)
    if output_dir is None:
        return trie.nodes
    trie.node_turns(turns).write.parquet(f"{output_dir}/turns")
    trie.endings.write.parquet(f"{output_dir}/endings")
    trie.nodes.write.parquet(f"{output_dir}/nodes")
    return spark.read.parquet(f"{output_dir}/nodes")


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    turns_per_shard: int = TURNS_PER_SHARD,
) -> PrefixTrie:
    """Build a trie from ``(conv_id, turn, role, text)`` rows. ``conversations`` may add ids that have no turns.

    Turns are ordered by ``turn``, nulls first, with ties broken by a hash of role and text. A duplicate row counts as
    another turn. A null role or text is treated as empty, and texts are hashed in full regardless of length. Rows with
    a null ``conv_id`` are dropped, other columns are ignored, and empty input yields no nodes, not even a root.
    ``turns_per_shard``, the average shard size, affects the execution plan, never the result.
    """
    spark = turns.sparkSession
    with StepTables(spark) as steps:
        paths = steps.write(_build_conversation_paths(turns, conversations))
        num_cells = paths.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
        num_shards = max(
            math.ceil(num_cells / turns_per_shard),
            spark.sparkContext.defaultParallelism,
        )
        # Include conv_id in the range key so that duplicate conversations can span shards instead of causing skew.
        partitioned = paths.repartitionByRange(
            num_shards, "path", "conv_id"
        ).withColumn("shard", F.spark_partition_id())
        paths = steps.write(partitioned, replacing=paths)

        shard_window = Window.orderBy("border")
        borders = (
            paths.groupBy(F.col("shard").alias("border"))
            .agg(F.min("path").alias("first"), F.max("path").alias("last"))
            .select(
                "border",
                F.lag("last").over(shard_window),
                F.lead("first").over(shard_window),
            )
            .toDF("border", "before", "after")
        )
        by_shard = paths.groupBy("shard").cogroup(borders.groupBy("border"))
        return _merge_fragments(
            spool(by_shard.applyInArrow(_build_shard_fragments, _FRAGMENT_SCHEMA))
        )


def _with_turn_ids(turns: DataFrame) -> DataFrame:
    """Add an ``id`` hashed from role and text, treating nulls as empty. Drop turns with a null ``conv_id``."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    turn_id = F.substring(
        F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256),
        1,
        2 * _ID_BYTES,
    )
    valid_turns = turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), "turn", role, text, turn_id
    )
    return valid_turns.toDF("conv_id", "turn", "role", "text", "id")


def _build_conversation_paths(
    turns: DataFrame, conversations: DataFrame | None
) -> DataFrame:
    """Return one row per conversation with its concatenated turn ids (``path``) and text byte lengths (``sizes``)."""
    step = F.struct("turn", "id", F.octet_length("text").alias("size"))
    steps = _with_turn_ids(turns).select("conv_id", step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select("conv_id"), allowMissingColumns=True
        )
    return (
        steps.filter(F.col("conv_id").isNotNull())
        .groupBy(F.col("conv_id").cast("long").alias("conv_id"))
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
        .select(
            "conv_id",
            F.unhex(F.array_join("steps.id", "")).alias("path"),
            F.col("steps.size").alias("sizes"),
        )
    )


def _merge_fragments(fragments: DataFrame) -> PrefixTrie:
    """Aggregate fragments by ``seam`` and propagate each merged node's ``conv_id`` to its children and endings."""
    is_complete = F.col("seam").isNull()
    merged = spool(
        fragments.filter(~is_complete)
        .groupBy("seam", "parent_seam", "depth")
        .agg(
            F.min("conv_id").alias("conv_id"),
            *(F.sum(name).alias(name) for name in NODE_METRIC_COLUMNS),
        )
    )

    def resolve_node_ids(df: DataFrame, join_key: str, id_column: str) -> DataFrame:
        joined = lookup(
            df,
            merged.select("seam", "conv_id").toDF(join_key, "final_name"),
            join_key,
            spread_by="conv_id",
        )
        return joined.withColumn(id_column, F.coalesce("final_name", id_column))

    nodes = fragments.filter(is_complete).unionByName(merged, allowMissingColumns=True)
    return PrefixTrie(
        resolve_node_ids(nodes, "parent_seam", "parent_conv_id").select(
            *NODE_KEY_COLUMNS, "parent_conv_id", *NODE_METRIC_COLUMNS
        ),
        resolve_node_ids(
            fragments.filter(F.size("ended") > 0), "seam", "conv_id"
        ).select(*NODE_KEY_COLUMNS, "ended"),
    )


def sort_paths(
    turn_codes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order of the paths and the longest common prefix (LCP) length of each with the previous.

    ``turn_codes`` holds the concatenated paths as positive integers. Columns are processed in bands that double in
    width, each including only the rows long enough to reach it. Padding therefore at most doubles a long path, and
    one very long conversation does not widen the matrix for all the others.
    """
    padded = np.append(turn_codes, 0)
    offsets = lengths.cumsum() - lengths
    order = np.arange(len(lengths))
    lcp = np.zeros(len(lengths), np.int64)
    band_start, band_end = 0, _INITIAL_BAND_WIDTH
    while len(active := np.flatnonzero(lengths[order] >= band_start)):
        rows = order[active]
        columns = np.arange(band_start, band_end)
        matrix = padded[
            np.where(columns < lengths[rows, None], offsets[rows, None] + columns, -1)
        ]
        has_diverged = lcp[active] < band_start
        band_order = np.lexsort(np.vstack([matrix.T[::-1], has_diverged.cumsum()]))
        order[active], matrix = rows[band_order], matrix[band_order]

        changes = (
            (np.diff(matrix, axis=0, prepend=0) != 0)
            | (matrix == 0)
            | has_diverged[:, None]
        )
        node_starts = np.logical_or.accumulate(changes, axis=1)
        lcp[active] += (~node_starts).sum(axis=1)
        band_start, band_end = band_end, 2 * band_end
    return order, lcp


def _build_shard_fragments(shard: pa.Table, border: pa.Table) -> pa.Table:
    """Build the nodes of one shard. Nodes that cross its ``border`` get a merge key, ``seam``: their prefix hash."""
    shard = shard.sort_by("conv_id")
    turn_ids = np.frombuffer(b"".join(shard["path"].to_pylist()), f"S{_ID_BYTES}")
    lengths = pc.list_value_length(shard["sizes"]).to_numpy().astype(np.int64)
    order, lcp = sort_paths(np.unique(turn_ids, return_inverse=True)[1] + 1, lengths)
    shard, lengths = shard.take(order), lengths[order]

    # `lcp[i]` is the common prefix length of rows i - 1 and i. It is -1 where there is no adjacent shard, since not
    # even the root is shared.
    lcp = np.append(lcp, 0)
    for boundary, side in ((0, "before"), (-1, "after")):
        boundary_path = shard["path"][boundary].as_py()
        adjacent_path = border[side][0].as_py()
        lcp[boundary] = (
            -1
            if adjacent_path is None
            else len(commonprefix([boundary_path, adjacent_path])) // _ID_BYTES
        )

    # Expand to one cell per (row, depth). In column-major order, the cells of each node are contiguous.
    row_offsets = (lengths + 1).cumsum() - (lengths + 1)
    row = np.repeat(np.arange(len(lengths)), lengths + 1)
    depth = np.arange(len(row)) - row_offsets[row]
    by_column = np.argsort(depth, kind="stable")
    is_start = ((depth > lcp[row]) | (row == 0))[by_column]
    starts = np.flatnonzero(is_start)
    node = np.empty_like(row)
    node[by_column] = is_start.cumsum() - 1

    def sum_by_node(cell_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(cell_values[by_column], starts, dtype=np.int64)

    sizes = np.zeros_like(row)
    sizes[depth > 0] = pc.list_flatten(shard["sizes"]).to_numpy()
    cumulative_sizes = sizes.cumsum()
    duplicate_bytes = np.where(
        depth <= lcp[row],
        cumulative_sizes[row_offsets[row] + lcp[row]] - cumulative_sizes + sizes,
        0,
    )
    conv_ids = shard["conv_id"].to_numpy()[row[by_column]]
    is_end = depth == lengths[row]
    min_conv_ids = np.minimum.reduceat(conv_ids, starts)

    merge_keys = np.full(len(starts), None)
    for boundary in (0, -1):
        path = shard["path"][boundary].as_py()
        prefix_hash = hashlib.blake2b(digest_size=_ID_BYTES)
        for turn in range(lcp[boundary] + 1):
            merge_keys[node[row_offsets[boundary] + turn]] = prefix_hash.digest()
            prefix_hash.update(path[turn * _ID_BYTES : (turn + 1) * _ID_BYTES])

    node_depth = depth[by_column[starts]]
    parent = node[by_column[starts] - 1]
    return pa.table(
        {
            "conv_id": min_conv_ids,
            "depth": node_depth,
            "parent_conv_id": pa.array(min_conv_ids[parent], mask=node_depth == 0),
            "n_convs": np.diff(starts, append=len(row)),
            "n_children": sum_by_node(~is_end & (lcp[row] <= depth)),
            "n_leaves": sum_by_node(lcp[row + 1] < lengths[row]),
            "saved_tokens": sum_by_node(duplicate_bytes),
            "ended": pa.ListArray.from_arrays(
                np.append(0, sum_by_node(is_end).cumsum()), conv_ids[is_end[by_column]]
            ),
            "seam": pa.array(merge_keys, pa.binary()),
            "parent_seam": pa.array(
                merge_keys[parent], pa.binary(), mask=node_depth == 0
            ),
        }
    )


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute one SHA-256 digest per node over its sorted runs of ``ids``."""

    def iter_digests() -> Iterator[dict]:
        runs = (run for batch in batches for run in batch.to_pylist())
        for node_key, node_runs in groupby(runs, itemgetter(*NODE_KEY_COLUMNS)):
            digest = hashlib.sha256(next(node_runs)["ids"])
            for run in node_runs:
                digest.update(b"," + run["ids"])
            yield {
                **dict(zip(NODE_KEY_COLUMNS, node_key)),
                "ends_sha256": digest.hexdigest(),
            }

    rows = iter_digests()
    while batch_rows := list(islice(rows, 10_000)):
        yield pa.RecordBatch.from_pylist(batch_rows)
