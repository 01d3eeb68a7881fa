"""Connected components of an edge list, computed with iterative aggregations and joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from tablelearn.llm.tables import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its ``component``, the smallest reachable node.

    These root nodes are omitted from the result. Nodes may be of any orderable type.

    In each iteration, a node's parent is its smallest neighbour. The edge to the parent is redirected to the
    grandparent (pointer jumping), and other edges move to the parents of both endpoints, so paths halve and the edge
    count never grows. Parents use partial aggregation and are materialized, which lets Spark split skewed joins.
    """
    edges = materialize(_orient_edges(input_edges, col("a"), col("b")), "edges")
    while True:
        endpoints = edges.unionByName(
            edges.select(col("lower").alias("node")), allowMissingColumns=True
        )
        # At convergence each component is a star: a node has either one smaller neighbour or only larger ones.
        is_unconverged = (F.min("lower") != F.max("lower")) | count("lower").between(
            1, count("*") - 1
        )
        nodes = endpoints.groupBy("node").agg(
            F.min("lower").alias("parent"), is_unconverged.alias("is_open")
        )
        parents = materialize(nodes.where(col("parent").isNotNull()), "parents")
        if parents.where("is_open").isEmpty():
            return parents.select("node", col("parent").alias("component"))

        lower_parents = parents.select(
            col("node").alias("lower"), col("parent").alias("parent_of_lower")
        )
        joined_edges = edges.join(parents, "node").join(lower_parents, "lower", "left")
        upper = when(col("lower") == col("parent"), col("node")).otherwise(
            col("parent")
        )
        edges = materialize(
            _orient_edges(joined_edges, upper, coalesce("parent_of_lower", "lower")),
            "edges",
        )


def _orient_edges(edges: DataFrame, a: Column, b: Column) -> DataFrame:
    return edges.where(a != b).select(
        greatest(a, b).alias("node"), least(a, b).alias("lower")
    )
