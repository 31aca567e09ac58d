"""Connected components and reachability in a logarithmic number of iterations."""

from __future__ import annotations

from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from ticketmill.operators.joins import join_skewed_groups, join_many_to_many
from ticketmill.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from ticketmill.session import get_single_task_rows


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with its ``component``, identified by one of its nodes.

    ``edges`` has the columns ``a`` and ``b``. Each iteration merges nodes with a neighbour and
    keeps only the edges between merged nodes, so the graph shrinks geometrically (randomised
    contraction; Bögeholz, Brand and Todor, 2020). Once the edge count is small enough, a single
    task resolves the remaining edges with union-find.
    """
    mappings = []
    remaining, edge_count = _deduplicate_edges(edges)
    while edge_count > get_single_task_rows(edges.sparkSession):
        mapping = _merge_neighbours(remaining, seed=len(mappings))
        mappings.append(mapping.select("node", "component"))
        remaining, edge_count = _deduplicate_edges(_contract_edges(remaining, mapping))

    components = remaining.coalesce(1).mapInArrow(_link_to_roots, remaining.schema)
    components = components.toDF("node", "component")
    for mapping in reversed(mappings):
        components = _relabel_components(mapping, components)
    return components


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    non_loops = edges.filter(col("a") != col("b"))
    normalized = non_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize_with_count(normalized.distinct())


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lower-ranked of its minimum neighbour and that neighbour's minimum.

    Nodes are ranked by a seeded hash because, with a fixed ranking, a sorted chain would shrink by
    only two nodes per iteration. A star graph of any size contracts in one iteration.
    """
    adjacency = edges.union(edges.select("b", "a")).toDF("node", "neighbour")
    ranked = struct(xxhash64(lit(seed), "neighbour").alias("rank"), "neighbour")
    min_neighbours = materialize(
        adjacency.groupBy("node").agg(
            F.min(ranked).alias("pick"), count("*").alias("degree")
        )
    )
    candidates = join_skewed_groups(
        min_neighbours.withColumn("picked", col("pick.neighbour")),
        min_neighbours.toDF("picked", "next_pick", "next_degree"),
        ["picked"],
        "next_degree",
    )
    component = least("pick", "next_pick")["neighbour"]
    return materialize(
        candidates.select("node", component.alias("component"), "degree")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        labels = mapping.toDF(endpoint, f"merged_{endpoint}", "degree")
        edges = join_skewed_groups(edges, labels, [endpoint], "degree").drop("degree")
    return edges.select("merged_a", "merged_b").toDF("a", "b")


def _relabel_components(mapping: DataFrame, final_mapping: DataFrame) -> DataFrame:
    """Replace one iteration's component labels with the final labels from later iterations."""
    sizes = mapping.groupBy("component").count()
    labels = materialize(
        sizes.join(final_mapping.toDF("component", "final"), "component", "left")
    )
    return join_skewed_groups(mapping, labels, ["component"], "count").select(
        "node", coalesce("final", "component").alias("component")
    )


def _link_to_roots(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on a partition's edges and yield an edge from each node to its root."""
    parents: dict[Hashable, Hashable] = {}

    def find_root(node: Hashable) -> Hashable:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    schema = None
    for batch in chunks:
        schema = batch.schema
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            parents[find_root(a)] = find_root(b)
    if parents:
        nodes = list(parents)
        yield pa.RecordBatch.from_pydict(
            {"a": nodes, "b": list(map(find_root, nodes))}, schema
        )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return every reachable (``upstream``, ``downstream``) pair with its minimum ``hops``.

    Each iteration doubles the search depth and materializes only the newly found pairs, stopping
    when no path reaches that depth. Nodes with no incoming edges can only start a path, so they are
    excluded from the iterations and joined in at the end.
    """
    non_loops = edges.filter(col("upstream") != col("downstream"))
    one_hop = materialize(
        non_loops.select("upstream", "downstream", lit(1).alias("hops")).distinct()
    )
    target_nodes = one_hop.select(col("downstream").alias("upstream")).distinct()

    paths = frontier = materialize(one_hop.join(target_nodes, "upstream", "left_semi"))
    depth = max_hops = 1
    while max_hops == depth:
        candidates = _keep_shortest_paths(
            _join_paths(frontier.filter(col("hops") == depth), paths)
        )
        new_paths = candidates.join(paths, ["upstream", "downstream"], "left_anti")
        frontier, metrics = materialize_with_metrics(new_paths, longest=F.max("hops"))
        paths = paths.unionByName(frontier)
        depth = 2 * depth
        max_hops = metrics["longest"]

    root_edges = one_hop.join(target_nodes, "upstream", "left_anti")
    return paths.unionByName(
        _keep_shortest_paths(root_edges.unionByName(_join_paths(root_edges, paths)))
    )


def _join_paths(prefixes: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Extend each prefix path with the suffix paths that start at its end, excluding round trips."""
    prefixes = prefixes.toDF("upstream", "via", "head_hops")
    return (
        join_many_to_many(
            prefixes, suffixes.toDF("via", "downstream", "tail_hops"), "via"
        )
        .filter(col("upstream") != col("downstream"))
        .select(
            "upstream",
            "downstream",
            (col("head_hops") + col("tail_hops")).alias("hops"),
        )
    )


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("upstream", "downstream").agg(F.min("hops").alias("hops"))
