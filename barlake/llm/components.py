"""Connected components of a graph of ids, using one aggregation and two joins per iteration.

Each iteration runs a small-star and a large-star step (Kiveris et al., "Connected components in MapReduce and beyond",
2014), which halves long paths. Adjacency lists are never collected: the aggregation is combined map-side, and both
sides of each join are plain shuffles, so adaptive query execution can split partitions skewed by high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least

from barlake.workspace import materialize, materialize_with_metrics


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `id` in the edges (`id`, `other`) to its component's minimum id, `component_id`. Roots are omitted."""
    oriented = input_edges.select(
        greatest("id", "other").alias("id"), least("id", "other").alias("other")
    )
    edges = materialize(oriented.filter("id != other"))
    while True:
        parents, parent_metrics = materialize_with_metrics(
            edges.groupBy("id").agg(
                F.min("other").alias("parent"), F.max("other").alias("last")
            ),
            forks=count_if(col("parent") != col("last")),
        )
        star_edges = parents.select("id", "parent")
        if parent_metrics["forks"]:
            siblings = edges.join(parents, "id").filter("other != parent")
            star_edges = star_edges.union(siblings.select("other", "parent"))
        ancestors = star_edges.join(
            parents.selectExpr("id AS parent", "parent AS grandparent"),
            "parent",
            "left",
        )
        edges, edge_metrics = materialize_with_metrics(
            ancestors.select(
                "id", coalesce("grandparent", "parent").alias("other"), "grandparent"
            ),
            jumps=count("grandparent"),
        )
        if not parent_metrics["forks"] and not edge_metrics["jumps"]:
            return edges.select("id", col("other").alias("component_id"))
