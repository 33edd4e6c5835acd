"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import skew_safe_join
from tillstar.operators.summaries import union_by_name
from tillstar.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges ``(a, b)`` to its ``component`` representative.

    Each iteration relabels every node with the lowest-hash node among itself and its neighbours,
    then drops self-loops. The graph shrinks by a constant factor per iteration, so the iteration
    count is logarithmic in the size of the largest component, regardless of its diameter. Nodes
    that only have self-loops are omitted.
    """
    edges = materialize(edges.filter("a != b").select("a", "b").distinct())
    nodes = edges.select(F.explode(F.array("a", "b")).alias("a"))
    # One table holds both the remaining edges and the current (node, label) assignments.
    graph = union_by_name(
        edges.withColumn("is_link", F.lit(True)),
        nodes.withColumns({"b": F.col("a"), "is_link": F.lit(False)}),
    )
    for seed in count():
        if graph.filter("is_link").isEmpty():
            break
        graph = materialize(_contract_graph(graph, seed))
    return graph.select("a", "b").toDF("node", "component")


def _contract_graph(graph: DataFrame, seed: int) -> DataFrame:
    hashed_nodes = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("draw"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    )
    labels = (
        graph.filter("is_link")
        .select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*hashed_nodes).alias("choice"),
        )
        .groupBy("node")
        .agg(F.min("choice")["node"].alias("name"))
    )
    relabelled = graph
    for endpoint in ("a", "b"):
        relabelled = skew_safe_join(
            relabelled,
            labels.toDF(endpoint, f"new_{endpoint}"),
            endpoint,
            keys_from=graph,
        )

    is_edge = F.col("is_link")
    new_label = F.coalesce("new_b", "b")
    return (
        relabelled.select(
            F.when(is_edge, F.least("new_a", "new_b")).otherwise(F.col("a")).alias("a"),
            F.when(is_edge, F.greatest("new_a", "new_b"))
            .otherwise(new_label)
            .alias("b"),
            "is_link",
        )
        .filter("NOT is_link OR a != b")
        .distinct()
    )
