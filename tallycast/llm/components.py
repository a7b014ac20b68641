"""Connected components by iterative graph contraction, using only joins and aggregations."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.llm.frames import checkpoint_and_clean_shuffle
from tallycast.plans.joins import join_lookup


def _relabel_endpoint(
    edges: DataFrame, endpoint_col: str, labels: DataFrame
) -> DataFrame:
    joined = join_lookup(
        edges, labels.withColumnRenamed("node", endpoint_col), [endpoint_col]
    )
    return joined.withColumn(endpoint_col, F.col("component")).drop("component")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the (`left`, `right`) edge list to a `component`, identified by one of its nodes.

    Each iteration relabels every node with the minimum of itself and its neighbours, then drops
    self-loops. Iterations alternate between numeric order, which contracts stars immediately, and hash
    order, which shortens long chains by a constant factor. Neighbours are reduced map-side, and skewed
    keys (high-degree nodes or very large components) are joined without a shuffle.
    """
    label_history = []
    for iteration in count():
        incident_edges = edges.select(
            F.explode(F.array("left", "right")).alias("node"), "left", "right"
        )
        candidates = incident_edges.select(
            "node", F.explode(F.array("left", "right")).alias("choice")
        )
        priority = (
            F.xxhash64("choice", F.lit(iteration)) if iteration % 2 else F.col("choice")
        )
        labels = checkpoint_and_clean_shuffle(
            candidates.groupBy("node").agg(
                F.min_by("choice", priority).alias("component")
            )
        )
        label_history.append(labels)
        edges = checkpoint_and_clean_shuffle(
            _relabel_endpoint(_relabel_endpoint(edges, "left", labels), "right", labels)
            .filter("left != right")
            .distinct()
        )
        if edges.isEmpty():
            break
    components = label_history.pop()
    for labels in reversed(label_history):
        final_labels = components.select(
            F.col("node").alias("component"), F.col("component").alias("final")
        )
        joined = join_lookup(labels, final_labels, ["component"], "left")
        components = checkpoint_and_clean_shuffle(
            joined.select("node", F.coalesce("final", "component").alias("component"))
        )
    return components
