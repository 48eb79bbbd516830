"""K shortest simple paths between many node pairs, ordered by length and then lexicographically.

Each path is found by bidirectional breadth-first search. A side that reaches a hub pauses while the other advances, so
two sides that meet at a hub never expand it. Further paths come from *spur searches*, which deviate from a known path
at one of its nodes (Yen, 1971; Lawler, 1972). A table of distances to each target guides them: it prunes nodes that
cannot lead to a short enough path, and ends a search early once the precomputed shortest path is valid for it.

The arcs are partitioned and sorted by node once, so each hop shuffles only the frontiers of the active searches.

Every hop of every spur search still costs a shuffle. Paths never leave their connected component, so only components
too large for one task are searched this way. The rest are hashed into *blocks* with their queries in a single shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringsieve.operators.components import symmetrize_edges
from ringsieve.operators.joins import lookup
from ringsieve.operators.local_paths import find_block_paths
from ringsieve.operators.ordering import top_n_per_group
from ringsieve.session import SMALL_LOOP_MAX_ROWS, LoopTables

# A frontier with up to this many arcs is always expanded. A hub's arcs are salted into slices of this size.
WIDE_FRONTIER_THRESHOLD = 256
# A wider frontier pauses if it has more than this many times the arcs of the opposite one. Frontiers of similar width,
# as along a chain of dense rings, both expand, which halves the number of iterations for little extra work.
FRONTIER_IMBALANCE_RATIO = 4
# Maximum number of edges in a component that is searched within a single task.
MAX_EDGES_PER_TASK = 1_000_000

_EDGES_PER_BLOCK = 50_000
_QUERIES_PER_BLOCK = 256
# A component's queries are spread over at most this many blocks, so the replicated data grows only with its size.
_MAX_REPLICAS = 16

_QUERY_KEY = ["source", "target"]
# A search finds the best path of at most `most_nodes` nodes that starts with `root` and whose next node is not `barred`.
# `horizon` is a lower bound on the distance to the target for nodes missing from the distance table.
_SEARCH_KEY = [*_QUERY_KEY, "root", "barred", "most_nodes", "horizon"]

# Each search direction keeps its frontier (`age` 0), with the smallest `path` to every node on it, and the previous
# layer (`age` 1); in an undirected graph no edge reaches an older layer. A completed search is a single row of age -1.
_INITIAL_FRONTIERS_SQL = """
SELECT *, 0 AS age, inline(array(named_struct('forward', true, 'node', element_at(root, -1), 'path', root),
                                 named_struct('forward', false, 'node', target, 'path', array(target))))
FROM {searches}
"""

# Select the searches that have an `answer` or may still find one, and decide which directions to expand. The best
# `guess` from the distance table is optimal, so it is the answer unless it revisits its root or takes a barred node.
_SEARCH_STATUS_SQL = """
WITH by_node AS (
    SELECT {search},
           min(path) FILTER (WHERE forward) AS head,
           min(path) FILTER (WHERE NOT forward) AS tail,
           concat(head, slice(tail, 2, array_size(tail))) AS meeting,
           min(concat(path, way)) FILTER (WHERE forward AND age = 0) AS guess,
           sum(degree) FILTER (WHERE forward AND age = 0) AS ahead,
           sum(degree) FILTER (WHERE NOT forward AND age = 0) AS behind
    FROM {layers} GROUP BY {search}, node
), by_search AS (
    SELECT {search},
           min_by(meeting, (array_size(meeting), meeting)) FILTER (WHERE meeting IS NOT NULL) AS meeting,
           min_by(guess, (array_size(guess), guess)) FILTER (WHERE guess IS NOT NULL) AS guess,
           sum(ahead) AS ahead, sum(behind) AS behind, max(array_size(head)) + max(array_size(tail)) AS least_nodes
    FROM by_node GROUP BY {search}
), decided AS (
    SELECT *, array_distinct(guess) = guess AND NOT array_contains(barred, get(guess, size(root))) AS is_allowed,
           coalesce(meeting, if(is_allowed, guess, NULL)) AS answer
    FROM by_search
)
SELECT {search}, answer,
       answer IS NULL AND ahead <= greatest({lopsided} * behind, {wide}) AS go_forward,
       answer IS NULL AND behind <= greatest({lopsided} * ahead, {wide}) AS go_backward
FROM decided
WHERE answer IS NOT NULL OR (ahead + behind IS NOT NULL AND least_nodes <= most_nodes)
"""

_NEXT_LAYERS_SQL = """
SELECT {search}, forward, node, degree, min(path) AS path, max(age) AS age
FROM (SELECT {search}, forward OR answer IS NOT NULL AS forward,
             if(answer IS NULL, coalesce(next, node), target) AS node,
             if(answer IS NULL, coalesce(next_degree, degree), 0) AS degree,
             CASE WHEN next IS NULL THEN coalesce(answer, path)
                  WHEN forward THEN concat(path, array(next))
                  ELSE concat(array(next), path) END AS path,
             CASE WHEN answer IS NOT NULL THEN -1 WHEN next IS NULL THEN age + int(goes) ELSE 0 END AS age
      FROM {stepped}
      WHERE next IS NULL
         OR NOT (if(next = element_at(root, -1), array_contains(barred, node), array_contains(root, next))
                 OR node = element_at(root, -1) AND array_contains(barred, next)))
GROUP BY {search}, forward, node, degree
"""


def k_shortest_paths(
    edges: DataFrame,
    queries: DataFrame,
    max_paths: int,
    max_hops: int,
    *,
    wide_frontier: int = WIDE_FRONTIER_THRESHOLD,
    small_rows: int = SMALL_LOOP_MAX_ROWS,
    task_edges: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Find up to ``max_paths`` paths of at most ``max_hops`` edges for each query.

    ``edges`` has distinct ``src``, ``dst`` and ``component``; ``queries`` has ``source``, ``target``
    and the ``component`` that contains both. The result has ``source``, ``target``, ``path_no`` and ``path``.
    The keyword arguments affect only the execution plan, never the result.
    """
    with LoopTables(edges.sparkSession, small_rows) as steps:
        edges = steps.write(edges.select("component", "src", "dst"))
        distinct_queries = steps.write(
            queries.select("component", *_QUERY_KEY).distinct()
        )
        nontrivial_queries = distinct_queries.filter(F.col("source") != F.col("target"))
        pruned_edges = steps.write(_prune_edges(edges, nontrivial_queries), edges)
        rows = pruned_edges.withColumn("is_question", F.lit(False)).union(
            nontrivial_queries.withColumn("is_question", F.lit(True))
        )

        # Only components that are too large for one task, or have many queries, need a row in the lookup table.
        is_large = F.count_if(~F.col("is_question")) > task_edges
        num_replicas = F.least(
            F.ceil(F.count_if("is_question") / _QUERIES_PER_BLOCK), F.lit(_MAX_REPLICAS)
        )
        skewed_components = rows.groupBy("component").agg(
            is_large.alias("is_large"), num_replicas.alias("copies")
        )
        skewed_components = steps.write(
            skewed_components.filter("is_large OR copies > 1"),
            large=F.count_if("is_large"),
        )
        rows = lookup(rows, skewed_components, "component").fillna(
            {"is_large": False, "copies": 1}
        )

        num_blocks = (
            steps.measures[pruned_edges]["rows"] // _EDGES_PER_BLOCK
            + steps.measures[distinct_queries]["rows"] // _QUERIES_PER_BLOCK
            + 1
        )
        paths = steps.write(
            _find_paths_by_block(
                rows.filter("NOT is_large"), num_blocks, max_paths, max_hops
            )
        )
        if steps.measures[skewed_components]["large"]:
            edges = steps.write(
                rows.filter("is_large AND NOT is_question").select("src", "dst")
            )
            nontrivial_queries = steps.write(
                rows.filter("is_large AND is_question")
                .select("src", "dst")
                .toDF(*_QUERY_KEY),
                pruned_edges,
            )
            paths = paths.union(
                _find_paths_by_hop(
                    steps, edges, nontrivial_queries, max_paths, max_hops, wide_frontier
                )
            )

        trivial_paths = distinct_queries.filter(
            F.col("source") == F.col("target")
        ).select(*_QUERY_KEY, F.lit(1), F.array("source"))
        return steps.result(paths.union(trivial_paths))


def _find_paths_by_block(
    rows: DataFrame, num_blocks: int, max_paths: int, max_hops: int
) -> DataFrame:
    """Hash components into blocks and search each locally. Replicas go to different blocks and split the queries."""
    assigned_replica = F.array(F.pmod(F.xxhash64("src", "dst"), "copies"))
    all_replicas = F.expr("sequence(0, copies - 1)")
    block_id = F.pmod(F.hash("component") + F.col("copy"), F.lit(num_blocks)).alias(
        "block"
    )
    return (
        rows.withColumn(
            "copy",
            F.explode(
                F.when(F.col("is_question"), assigned_replica).otherwise(all_replicas)
            ),
        )
        .select(block_id, "src", "dst", "is_question")
        .repartition(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(
            lambda table: find_block_paths(table, max_paths, max_hops),
            "path_no int, path array<string>",
        )
        .selectExpr(
            "path[0] AS source", "element_at(path, -1) AS target", "path_no", "path"
        )
    )


def _find_paths_by_hop(
    steps: LoopTables,
    edges: DataFrame,
    queries: DataFrame,
    max_paths: int,
    max_hops: int,
    wide_frontier: int,
) -> DataFrame:
    """Search a graph that is too large for one task, using one round of joins per hop."""
    empty_array = F.array().cast("array<string>")
    root_length = F.col("kept")
    path_no = F.col("path_no")
    with partitioned_graph(steps, edges, wide_frontier) as graph:
        distances = (
            graph.distances(steps, queries.select("target"), max_hops)
            if max_paths > 1
            else None
        )
        searches = queries.withColumn("horizon", F.lit(0))
        if distances is not None:
            searches = lookup(queries, graph.horizons(distances), "target").fillna(
                max_hops + 1, "horizon"
            )
        searches = searches.select(
            *_QUERY_KEY, F.array("source"), empty_array, F.lit(max_hops + 1), "horizon"
        )

        # The n-th best path deviates from a better one, so it is found within n iterations.
        previous_paths, is_forkable = [], F.col("is_new") & (path_no < max_paths)
        while True:
            with steps.nested() as hop_tables:
                new_paths = graph.search(
                    hop_tables, searches.toDF(*_SEARCH_KEY), distances
                ).withColumn("is_new", F.lit(True))
                candidate_paths = reduce(
                    DataFrame.unionByName, previous_paths, new_paths
                )
                ranked_paths = top_n_per_group(
                    candidate_paths,
                    _QUERY_KEY,
                    [F.size("path"), "path"],
                    max_paths,
                    "path_no",
                )
                best_paths = steps.write(ranked_paths, forkable=F.count_if(is_forkable))
            if not steps.measures[best_paths]["forkable"]:
                return best_paths.select(*_QUERY_KEY, "path_no", "path")
            previous_paths = [
                best_paths.drop("path_no").withColumn("is_new", F.lit(False))
            ]
            kth_path_length = F.max(F.when(path_no == max_paths, F.size("path"))).over(
                Window.partitionBy(*_QUERY_KEY)
            )
            inherited_exclusions = F.when(
                root_length == F.size("root"), F.col("barred")
            ).otherwise(empty_array)
            excluded_nodes = F.array_append(
                inherited_exclusions, F.get("path", root_length)
            )
            searches = (
                best_paths.withColumn(
                    "most_nodes", F.coalesce(kth_path_length, F.lit(max_hops + 1))
                )
                .filter(is_forkable)
                .withColumn(
                    "kept", F.explode(F.sequence(F.size("root"), F.size("path") - 1))
                )
                .select(
                    *_QUERY_KEY,
                    F.slice("path", 1, root_length),
                    excluded_nodes,
                    "most_nodes",
                    "horizon",
                )
            )


def _prune_edges(edges: DataFrame, queries: DataFrame) -> DataFrame:
    """Drop components with no queries, and edges to leaf nodes that are not a query's source or target."""
    queried_components = queries.select("component").distinct()
    relevant_edges = lookup(edges, queried_components, "component", "left_semi")
    retained_nodes = (
        relevant_edges.select("src", "dst")
        .union(queries.select("source", "target"))
        .select(F.explode(F.array("src", "dst")).alias("node"))
        .groupBy("node")
        .count()
        .filter(F.col("count") > 1)
    )
    for endpoint in ("src", "dst"):
        relevant_edges = lookup(
            relevant_edges,
            retained_nodes.select(F.col("node").alias(endpoint)),
            endpoint,
            "left_semi",
        )
    return relevant_edges.select("component", "src", "dst")


@contextmanager
def partitioned_graph(
    steps: LoopTables, edges: DataFrame, wide_frontier: int
) -> Iterator[PartitionedGraph]:
    """Yield the graph of ``edges``, cached until the context exits. Lost partitions are rebuilt from the stored table."""
    degrees = steps.write(
        symmetrize_edges(edges).groupBy("src").count().toDF("node", "degree")
    )
    arcs = lookup(
        symmetrize_edges(edges).toDF("node", "next"),
        degrees.toDF("next", "next_degree"),
        "next",
        "inner",
    )
    slice_id = F.pmod(
        F.xxhash64("next"), F.ceil(F.col("degree") / wide_frontier)
    ).alias("slice")
    arcs = steps.write(
        lookup(arcs, degrees, "node", "inner").select(
            "node", slice_id, "next", "next_degree"
        )
    )

    num_partitions = int(arcs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    arcs = (
        arcs.repartition(num_partitions, "node", "slice")
        .sortWithinPartitions("node", "slice")
        .persist()
    )
    try:
        # The planner only sees the partitioning of a cache once it has been materialized.
        arcs.count()
        yield PartitionedGraph(arcs, degrees, wide_frontier)
    finally:
        arcs.unpersist()


@dataclass(frozen=True)
class PartitionedGraph:
    """A graph stored as node ``degrees`` and ``arcs`` (``node`` to ``next``) partitioned by node and ``slice``."""

    arcs: DataFrame
    degrees: DataFrame
    wide_frontier: int

    def hop(self, layers: DataFrame, should_expand: Column) -> DataFrame:
        """Return every row of ``layers`` with a null ``next``, plus one row per arc where ``should_expand`` is true."""
        num_slices = F.when(
            should_expand, F.ceil(F.col("degree") / self.wide_frontier)
        ).otherwise(0)
        return layers.withColumn(
            "slice", F.explode(F.sequence(F.lit(-1), num_slices - 1))
        ).join(self.arcs, ["node", "slice"], "left")

    def distances(
        self, steps: LoopTables, targets: DataFrame, max_hops: int
    ) -> DataFrame:
        """Compute the best path (``way``) to each ``target`` from each nearby ``node``, up to its first wide layer."""
        with steps.nested() as hop_tables:
            start_nodes = targets.distinct().select(
                "target", F.col("target").alias("node")
            )
            start_nodes = start_nodes.join(self.degrees, "node").withColumn(
                "way", F.array().cast("array<string>")
            )
            layers = [
                hop_tables.write(start_nodes.select("target", "node", "degree", "way"))
            ]
            for _ in range(max_hops):
                widths = (
                    layers[-1].groupBy("target").agg(F.sum("degree").alias("width"))
                )
                frontier = lookup(
                    layers[-1],
                    widths.filter(F.col("width") <= self.wide_frontier),
                    "target",
                    "left_semi",
                )
                next_layer = (
                    self.hop(frontier, F.lit(True))
                    .filter(F.col("next").isNotNull())
                    .groupBy("target", "next", "next_degree")
                    .agg(F.min(F.array_prepend("way", F.col("node"))))
                    .toDF(*layers[0].columns)
                )
                visited = reduce(DataFrame.union, layers[-2:])
                layers.append(
                    hop_tables.write(
                        next_layer.join(visited, ["target", "node"], "left_anti")
                    )
                )
                if not hop_tables.measures[layers[-1]]["rows"]:
                    break
            return steps.write(reduce(DataFrame.union, layers))

    def horizons(self, distances: DataFrame) -> DataFrame:
        """Return the minimum distance of unvisited nodes for each target whose ``distances`` stop at a wide layer."""
        layers = distances.groupBy("target", (F.size("way") + 1).alias("horizon")).agg(
            F.sum("degree").alias("width")
        )
        return layers.filter(F.col("width") > self.wide_frontier).drop("width")

    def search(
        self, steps: LoopTables, searches: DataFrame, distances: DataFrame | None
    ) -> DataFrame:
        """Return the best ``path`` for every search that has one. Each iteration writes one table."""
        layers = lookup(
            steps.sql(_INITIAL_FRONTIERS_SQL, searches=searches),
            self.degrees,
            "node",
            "inner",
        )
        results = []
        while True:
            layers = steps.write(
                _prune_by_target_distance(layers, distances),
                open=F.expr("count_if(age >= 0)"),
            )
            results.append(layers.filter("age < 0"))
            if not steps.measures[layers]["open"]:
                return reduce(DataFrame.unionByName, reversed(results)).select(
                    *_SEARCH_KEY, "path"
                )
            layers = layers.filter("age >= 0")
            status = steps.sql(
                _with_search_key(_SEARCH_STATUS_SQL),
                layers=layers,
                wide=self.wide_frontier,
                lopsided=FRONTIER_IMBALANCE_RATIO,
            )
            layers = lookup(layers, status, _SEARCH_KEY, "inner")
            layers = layers.withColumn(
                "goes", F.expr("if(forward, go_forward, go_backward)")
            )
            expanded = self.hop(layers, F.expr("goes AND age = 0"))
            layers = steps.sql(
                _with_search_key(_NEXT_LAYERS_SQL), stepped=expanded
            ).filter("age < 2")


def _with_search_key(sql_template: str) -> str:
    return sql_template.replace("{search}", ", ".join(_SEARCH_KEY))


def _prune_by_target_distance(
    layers: DataFrame, distances: DataFrame | None
) -> DataFrame:
    """Add each node's best path to the target (``way``), and drop nodes that cannot meet the path length limit."""
    if distances is None:
        layers = layers.selectExpr("*", "CAST(NULL AS array<string>) AS way")
    else:
        layers = lookup(layers, distances.drop("degree"), ["node", "target"])
    return layers.filter(
        "size(path) + if(forward, coalesce(array_size(way), horizon), 0) <= most_nodes"
    )
