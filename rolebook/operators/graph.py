"""Connected components and shortest distances for graphs of any size, with string node ids."""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, expr, lit, size

from rolebook.functions import kernels
from rolebook.functions.frames import union_all
from rolebook.operators.skew import skew_join
from rolebook.session import max_group_rows
from rolebook.workspace import materialize

_INITIAL_JOIN_HOPS = 8


def star_edges(groups: DataFrame) -> DataFrame:
    """Build edges (a, b) from the first of each group's ``members`` to all of them: one per member, not per pair."""
    return groups.selectExpr("members[0] AS a", "explode(members) AS b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge (a, b) to another node with its ``component``, a representative node.

    Each iteration ranks the nodes by a reseeded hash, and every task contracts the components within its block of
    edges to their lowest-ranked node. If a node gets different roots in different blocks, edges between those roots
    go into the next iteration. A constant fraction of nodes is eliminated each time, so even long chains converge fast.
    """
    find_local_roots = partial(
        kernels.local_roots, rows_per_block=max_group_rows(edges.sparkSession)
    )
    label_mappings = []
    for iteration in count():
        endpoints = (
            f"named_struct('rank', xxhash64({iteration}, {column}), 'node', {column})"
            for column in "ab"
        )
        ranked = edges.filter("a != b").selectExpr(
            f"sort_array(array({', '.join(endpoints)})) AS ends"
        )
        directed = ranked.selectExpr(
            "ends[1].node AS high",
            "ends[0].node AS low",
            "ends[1].rank AS high_rank",
            "ends[0].rank AS low_rank",
        )
        # Rebalancing splits a high-degree node across several tasks; the result is correct for any partitioning.
        blocks = directed.hint("rebalance", "high_rank").sortWithinPartitions(
            "high_rank"
        )
        # A node has at most one root per block.
        roots = (
            blocks.mapInArrow(find_local_roots, "node string, root string")
            .groupBy("node")
            .agg(collect_set("root"))
        )
        roots = materialize(roots.toDF("node", "roots"), "component_roots")
        label_mappings.append(roots.selectExpr("node", "array_min(roots) AS component"))
        conflicts = roots.filter("size(roots) > 1")
        if conflicts.isEmpty():
            break
        edges = conflicts.selectExpr(
            "array_min(roots) AS a", "explode(roots) AS b"
        ).distinct()

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        joined = mapping.join(labels.toDF("component", "final"), "component", "left")
        labels = joined.selectExpr("node", "coalesce(final, component) AS component")
    return labels


def shortest_distances(groups: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its minimum ``hops`` to an origin and the smallest such ``origin``.

    A group's ``members`` are bounded in number and one hop apart. Join-based BFS needs one pass over the graph per
    hop, so the graph is first split into components: those without an origin are skipped, small ones are searched
    within a task, and only large ones use joins. After some hops, the unvisited remainder is split again.
    """
    results, hops = [], 0
    frontier = origins.selectExpr("node", "node AS origin").distinct()
    while True:
        distances, large_components = _bfs_small_components(groups, frontier)
        results.append(distances.withColumn("hops", col("hops") + hops))
        if large_components is None:
            return union_all(results)
        *visited_levels, frontier = _bfs_with_joins(
            large_components, max(hops, _INITIAL_JOIN_HOPS)
        )
        results += [
            level.withColumn("hops", lit(hops + depth))
            for depth, level in enumerate(visited_levels)
        ]
        if frontier.isEmpty():
            return union_all(results)
        groups, hops = _filter_unvisited_groups(
            large_components, union_all(visited_levels)
        ), hops + len(visited_levels)


def _bfs_small_components(
    groups: DataFrame, frontier: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Return the distances within small components, and the rows of the large components (``None`` if there are none).

    Each such row is either a group or a frontier node, represented as a single-member group with an ``origin``.
    """
    graph = union_all(
        [
            groups.select("members"),
            frontier.selectExpr("array(node) AS members", "origin"),
        ]
    )
    components = connected_components(star_edges(groups))
    labelled = graph.withColumn("node", expr("members[0]")).join(
        components, "node", "left"
    )
    graph = materialize(
        labelled.selectExpr(
            "coalesce(component, node) AS component", "members", "origin"
        ),
        "groups",
    )

    reachable = (
        graph.groupBy("component")
        .agg(F.sum(size("members")).alias("size"), F.count("origin").alias("starts"))
        .filter("starts > 0")
    )
    is_small = col("size") <= max_group_rows(graph.sparkSession)
    start_node = expr("nvl2(origin, struct(members[0] AS node, origin), NULL)")
    distances = (
        skew_join(graph, reachable.filter(is_small), ["component"], "left_semi")
        .groupBy("component")
        .agg(
            collect_list("members").alias("groups"),
            collect_list(start_node).alias("starts"),
        )
        .mapInArrow(kernels.local_distances, "node string, hops int, origin string")
    )
    if reachable.filter(~is_small).isEmpty():
        return distances, None
    return distances, materialize(
        skew_join(graph, reachable.filter(~is_small), ["component"], "left_semi"),
        "large_components",
    )


def _bfs_with_joins(graph: DataFrame, max_hops: int) -> list[DataFrame]:
    """Return the nodes and origins of each BFS level from the frontier, stopping at an empty level or ``max_hops``."""
    adjacency = graph.filter("origin IS NULL").selectExpr(
        "explode(members) AS node", "members"
    )
    levels = [
        graph.filter("origin IS NOT NULL").selectExpr("members[0] AS node", "origin")
    ]
    while len(levels) <= max_hops and not levels[-1].isEmpty():
        candidates = adjacency.join(levels[-1], "node").selectExpr(
            "explode(members) AS node", "origin"
        )
        neighbours = candidates.groupBy("node").agg(F.min("origin").alias("origin"))
        # The graph is undirected, so any visited neighbour of the last level is in one of the last two levels.
        levels.append(
            materialize(
                neighbours.join(union_all(levels[-2:]), "node", "left_anti"),
                "search_level",
            )
        )
    return levels


def _filter_unvisited_groups(graph: DataFrame, visited: DataFrame) -> DataFrame:
    """Return the groups that have no visited members."""
    memberships = graph.selectExpr("explode(members) AS node", "members")
    flagged = memberships.join(
        visited.selectExpr("node", "true AS is_passed"), "node", "left"
    )
    unvisited = (
        flagged.groupBy("members")
        .agg(F.count("is_passed").alias("passed"))
        .filter("passed = 0")
    )
    return materialize(unvisited.select("members"), "remaining_groups")
