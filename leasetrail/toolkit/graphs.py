"""Connected components and hop counts for undirected graphs, given as edge lists with columns `a` and `b`."""

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from leasetrail.session import materialize
from leasetrail.toolkit.keyed import join_lookup

NODES_PER_TASK = 1_000_000
_LEVELS_PER_TABLE = 16


def connected_components(
    edges: DataFrame, nodes_per_task: int = NODES_PER_TASK
) -> DataFrame:
    """Label each `node` with its `component`, the smallest node connected to it. That root node itself gets no row.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond"), which
    never add edges and shorten chains geometrically. Between steps, each task runs union-find on the edges in its
    partition, `nodes_per_task` nodes at a time. Partitions are coalesced to about that size, since larger partitions
    reduce the number of iterations.
    """
    links = (
        edges.filter(col("a") != col("b"))
        .select(greatest("a", "b"), least("a", "b"))
        .toDF("node", "parent")
    )
    while True:
        links = materialize(links)
        num_partitions = 2 * links.count() // nodes_per_task + 1
        links = materialize(
            _merge_within_tasks(links.coalesce(num_partitions), nodes_per_task)
        )
        if num_partitions == 1 or _is_star_forest(links):
            return links.withColumnRenamed("parent", "component")
        links = _small_star(_large_star(links)).distinct()


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable `node` with its nearest `source` and the distance in `hops`.

    Ties go to the smallest source. Uses a multi-source breadth-first search. In an undirected graph, only the current
    and previous levels need to be checked for already visited nodes.
    """
    adjacency = materialize(
        edges.select("a", "b")
        .union(edges.select("b", "a"))
        .distinct()
        .toDF("node", "neighbour")
    )
    frontier = previous = materialize(
        sources.distinct().select("node", col("node").alias("source"))
    )
    levels = [frontier.withColumn("hops", lit(0))]
    hops = 0
    while not frontier.isEmpty():
        neighbours = (
            adjacency.join(frontier, "node")
            .groupBy("neighbour")
            .agg(F.min("source"))
            .toDF("node", "source")
        )
        previous, frontier = frontier, materialize(
            neighbours.join(frontier.union(previous), "node", "left_anti")
        )
        hops += 1
        levels.append(frontier.withColumn("hops", lit(hops)))
        if len(levels) > _LEVELS_PER_TABLE:
            levels = [materialize(reduce(DataFrame.union, levels))]
    return reduce(DataFrame.union, levels)


def _min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each link to its parent's smallest parent, if it has one."""
    grandparents = _min_parents(links).withColumnRenamed("node", "parent")
    return join_lookup(links, grandparents, ["parent"]).select(
        "node", coalesce("least", "parent").alias("parent")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Attach each node and all of its other parents to the node's smallest parent."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return join_lookup(links, _min_parents(links), ["node"]).select(
        child.alias("node"), col("least").alias("parent")
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one link."""
    endpoints = links.select(posexplode(array("node", "parent")).alias("role", "end"))
    return (
        endpoints.groupBy("end")
        .agg(((F.min("role") == 0) & (count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )


def _merge_within_tasks(links: DataFrame, nodes_per_task: int) -> DataFrame:
    """Replace each partition's links with stars that connect the same nodes, using union-find."""

    def union_find(batches):
        parents = {}

        def find_root(node):
            while node in parents:
                parents[node] = parents.get(parents[node], parents[node])
                node = parents[node]
            return node

        def build_star_batch(schema):
            return pa.record_batch(
                [list(parents), [find_root(node) for node in parents]], schema=schema
            )

        for batch in batches:
            for src, dst in zip(batch["node"].to_pylist(), batch["parent"].to_pylist()):
                min_root, max_root = sorted((find_root(src), find_root(dst)))
                if min_root != max_root:
                    parents[max_root] = min_root
                if len(parents) >= nodes_per_task:
                    yield build_star_batch(batch.schema)
                    parents.clear()
        if parents:
            yield build_star_batch(batch.schema)

    node_type = dict(links.dtypes)["node"]
    return links.mapInArrow(union_find, f"node {node_type}, parent {node_type}")
