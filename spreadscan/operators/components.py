"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, least, struct, when

from spreadscan.workspace import materialize


def connected_components(edge_list: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` in the edge list with its ``component``, the smallest node reachable from it.

    Each iteration propagates a node's grandparent (the label of its label) to its neighbours and their
    parents. Whole trees are merged and compressed at once, so the number of iterations is logarithmic
    in the path length (Zhang, Azad and Hu, "FastSV", 2020).
    """
    symmetric_edges = array(
        *[
            struct(col(x).alias("node"), col(y).alias("neighbour"))
            for x, y in ((src_col, dst_col), (dst_col, src_col))
        ]
    )
    edges = materialize(edge_list.select(inline(symmetric_edges)), "edges")
    labels = edges.groupBy("node").agg(
        least("node", F.min("neighbour")).alias("component")
    )
    while True:
        labels = materialize(
            _propagate_min_labels(labels.select("node", "component"), edges), "labels"
        )
        if labels.filter("changed").isEmpty():
            return labels.drop("changed")


def _propagate_min_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    parents = labels.toDF("component", "ancestor")
    nodes = labels.join(parents, "component")
    min_neighbour_labels = (
        edges.join(
            nodes.select(col("node").alias("neighbour"), "ancestor"), "neighbour"
        )
        .groupBy("node")
        .agg(F.min("ancestor").alias("heard"))
    )
    candidate_labels = nodes.join(min_neighbour_labels, "node").select(
        explode(array("node", "component")).alias("target"),
        least("ancestor", "heard").alias("offer"),
        "node",
        "component",
    )
    current_label = F.min(when(col("target") == col("node"), col("component")))
    return candidate_labels.groupBy(col("target").alias("node")).agg(
        F.min("offer").alias("component"),
        (F.min("offer") < current_label).alias("changed"),
    )
