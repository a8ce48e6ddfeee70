"""Shortest paths, root finding and connected components using iterative path-doubling joins.

A path of a million edges takes about twenty iterations. Each iteration is written to shared
storage, so query plans stay short and losing an executor costs at most part of one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallylake.operators.frames import run_with_metric
from tallylake.operators.joins import lookup
from tallylake.sources.storage import scratch_table


def shortest_distances(edges: DataFrame) -> DataFrame:
    """Return the shortest ``distance`` from each ``source`` to every other reachable ``target``.

    Once all distances up to n are known, any longer shortest path of up to 2n edges is a known
    path of exactly n edges followed by another known path. Cycles are allowed.
    """
    distances, frontier_size = run_with_metric(_init_distances(edges), scratch_table)
    depth = 1
    while frontier_size:
        frontier = distances.filter(col("distance") == depth).selectExpr(
            "source", "target AS via"
        )
        extensions = distances.selectExpr(
            "source AS via", "target", f"distance + {depth} AS distance"
        )
        depth *= 2
        distances, frontier_size = _merge_shortest_paths(
            distances, frontier.join(extensions, "via").drop("via"), depth
        )
    return distances


def distances_from(edges: DataFrame, start_node: object) -> DataFrame:
    """Return the rows of ``shortest_distances`` for a single source node.

    Uses breadth-first search, which advances only one hop per iteration but visits only the
    nodes reachable from ``start_node``.
    """
    unit_edges = scratch_table(_init_distances(edges))
    distances, frontier_size = run_with_metric(
        unit_edges.filter(col("source") == start_node), scratch_table
    )
    depth = 1
    while frontier_size:
        frontier = distances.filter(col("distance") == depth).selectExpr(
            "target AS source"
        )
        depth += 1
        outgoing_edges = lookup(unit_edges, frontier, "source", "left_semi")
        new_paths = outgoing_edges.withColumns(
            {"source": lit(start_node), "distance": lit(depth)}
        )
        distances, frontier_size = _merge_shortest_paths(distances, new_paths, depth)
    return distances


def _merge_shortest_paths(
    distances: DataFrame, new_paths: DataFrame, depth: int
) -> tuple[DataFrame, int]:
    """Return the minimum distance per node pair and the number of pairs at distance ``depth``."""
    shortest = (
        distances.unionByName(new_paths.filter("source <> target"))
        .groupBy("source", "target")
        .agg(F.min("distance").alias("distance"))
    )
    return run_with_metric(shortest, scratch_table, count_if(col("distance") == depth))


def _init_distances(edges: DataFrame) -> DataFrame:
    pairs = edges.select("source", "target").filter("source <> target").distinct()
    return pairs.withColumn("distance", lit(1))


def find_roots(pointers: DataFrame) -> DataFrame:
    """Find the root of each ``node`` by pointer jumping along its single, non-null ``target``.

    Returns:
        ``node``, its root (a node with no target) as ``end``, and the number of ``steps`` to
        the root. Both are null for a node whose path leads into a cycle.
    """
    initial_state = pointers.selectExpr(
        "node", "target", "1L AS steps", "CAST(NULL AS INT) AS ended_in"
    )
    state, updated_count = run_with_metric(initial_state, scratch_table)
    iteration = 0
    # Each iteration resolves at least the unresolved node nearest the root of every acyclic path.
    while updated_count:
        iteration += 1
        successors = state.select(
            col("node").alias("target"), struct(state["*"]).alias("ahead")
        )
        reaches_root = col("ahead").isNull() | col("ahead.ended_in").isNotNull()
        advanced = lookup(
            state.filter("ended_in IS NULL"), successors, "target"
        ).select(
            "node",
            coalesce("ahead.target", "target").alias("target"),
            (col("steps") + zeroifnull("ahead.steps")).alias("steps"),
            when(reaches_root, iteration).alias("ended_in"),
        )
        state, updated_count = run_with_metric(
            advanced.unionByName(state.filter("ended_in IS NOT NULL")).hint(
                "rebalance"
            ),
            scratch_table,
            count_if(col("ended_in") == iteration),
        )
    is_resolved = col("ended_in").isNotNull()
    return state.select(
        "node",
        when(is_resolved, col("target")).alias("end"),
        when(is_resolved, col("steps")).alias("steps"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its connected component, as ``least``.

    Edges between ``a`` and ``b`` are undirected. The minimum nodes themselves get no row.
    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), each as a grouped minimum and a join, so a node's adjacency
    list is never collected.
    """
    links = scratch_table(
        edges.filter("a <> b")
        .select(greatest("a", "b").alias("node"), least("a", "b").alias("least"))
        .distinct()
    )
    while not _is_star_forest(links):
        links = scratch_table(_small_star(_large_star(links)))
    return links


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy("node").agg(F.min("least").alias("lowest"))
    joined = lookup(edges, min_neighbours.withColumnRenamed("node", "least"), "least")
    return joined.select("node", coalesce("lowest", "least").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("least").alias("lowest"))
    larger_node = when(col("least") == col("lowest"), col("node")).otherwise(
        col("least")
    )
    joined = lookup(edges, min_neighbours, "node", "inner")
    return joined.select(
        larger_node.alias("node"), col("lowest").alias("least")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.unpivot([], ["node", "least"], "role", "id")
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("links"), bool_or(col("role") == "node").alias("has_lower")
    )
    return degrees.filter("has_lower AND links > 1").isEmpty()
