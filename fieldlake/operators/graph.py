"""Connected components and transitive closure, implemented as iterative joins."""

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, xxhash64

from fieldlake.operators import graph_tasks
from fieldlake.operators.skew import (
    find_skewed_keys,
    salted_join_with_skewed_keys,
    salted_join,
)
from fieldlake.sources.workspace import materialize

# Pickle the task module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(graph_tasks)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by one of its nodes.

    ``edges`` has two columns, one per endpoint. Uses randomised contraction (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020): each node is merged into the
    lowest-hash node reachable through a single task's edges, and the edges are remapped to these
    leaders. Each iteration shrinks even a long path by a constant factor and fully contracted
    components drop out, so the iteration count is logarithmic. A large component converges on one
    leader, so every join salts its skewed nodes; no adjacency list is ever collected in one task.
    """
    edges = edges.toDF("a", "b").filter(col("a") != col("b"))
    both_directions = inline(array(_edge_struct("a", "b"), _edge_struct("b", "a")))
    edges = materialize(edges.select(both_directions).distinct())

    leader_mappings = []
    while edge_count := edges.count():
        leaders = materialize(_select_leaders(edges, seed=len(leader_mappings)))
        skewed_nodes = find_skewed_keys(leaders, ["node"], "degree", lit(edge_count))
        leader_mappings.append(leaders.drop("degree"))
        for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
            lookup = leader_mappings[-1].toDF(endpoint, f"leader_{endpoint}")
            edges = salted_join_with_skewed_keys(
                skewed_nodes, edges, lookup, [endpoint], [other_endpoint]
            )
        edges = materialize(
            edges.filter(col("leader_a") != col("leader_b"))
            .select(col("leader_a").alias("a"), col("leader_b").alias("b"))
            .distinct()
        )

    labels = (leader_mappings.pop() if leader_mappings else edges).toDF(
        "node", "component"
    )
    for leaders in reversed(leader_mappings):
        joined = salted_join(
            leaders, labels.toDF("leader", "component"), ["leader"], ["node"], "left"
        )
        labels = materialize(
            joined.select("node", coalesce("component", "leader").alias("component"))
        )
    return labels


def _edge_struct(src_col: str, dst_col: str) -> Column:
    return struct(col(src_col).alias("a"), col(dst_col).alias("b"))


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    ranked = edges.withColumns(
        {f"rank_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
    )
    node_type = edges.schema["a"].dataType.simpleString()
    schema = f"node {node_type}, leader {node_type}, rank long, degree long"
    return (
        ranked.mapInArrow(graph_tasks.propose_leaders, schema)
        .groupBy("node")
        .agg(
            F.min(struct("rank", "leader"))["leader"].alias("leader"),
            F.sum("degree").alias("degree"),
        )
    )


def aggregate_by_component(
    nodes: DataFrame, attributes: DataFrame, node_col: str, **aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` over ``nodes`` per connected component and return them for each node.

    ``nodes`` must be unique on ``node_col``. Two nodes are adjacent if they have rows in
    ``attributes`` that match on all other columns. Nodes sharing an attribute are each linked to
    the smallest such node rather than pairwise, which yields the same components with one edge per
    node and attribute.
    """
    attribute_cols = [name for name in attributes.columns if name != node_col]
    shared_attributes = materialize(
        attributes.groupBy(*attribute_cols)
        .agg(F.min(node_col).alias("_least"), F.count("*").alias("_holders"))
        .filter(col("_holders") > 1)
    )
    edges = salted_join(
        attributes,
        shared_attributes,
        attribute_cols,
        [node_col],
        fact_counts="_holders",
    )
    components = connected_components(edges.select(node_col, "_least"))
    labelled_nodes = materialize(
        nodes.join(components.toDF(node_col, "_group"), node_col, "left").withColumn(
            "_group", coalesce("_group", node_col)
        )
    )
    component_stats = labelled_nodes.groupBy("_group").agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    joined = salted_join(
        labelled_nodes.select(node_col, "_group"),
        component_stats,
        ["_group"],
        [node_col],
    )
    return joined.select(node_col, *aggregates)


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every (from, to) pair connected by a path in the two-column ``edges``.

    Cycles are allowed. Each iteration doubles the maximum path length covered.
    """
    columns = edges.columns
    closure = materialize(edges.toDF("a", "b").dropna().distinct())
    count, prev_count = closure.count(), None
    while count != prev_count:
        extended_paths = (
            closure.toDF("a", "via")
            .join(closure.toDF("via", "b"), "via")
            .select("a", "b")
        )
        closure = materialize(closure.union(extended_paths).distinct())
        count, prev_count = closure.count(), count
    return closure.toDF(*columns)
