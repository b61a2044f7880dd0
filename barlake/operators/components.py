"""Find connected components in a graph of linked symbols.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Each iteration
merges every vertex into the lowest-hash vertex among itself and its neighbours. The graph shrinks by a constant factor
on average, so even a long path takes only O(log n) iterations, and no component is ever collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from barlake.operators.lookup import LookupTable
from barlake.schemas import SYMBOL_KEY
from barlake.workspace import materialize, materialize_with_metrics


def group_linked_symbols(pairs: DataFrame) -> DataFrame:
    """Return `links` (degree), `group_name` and `group_size` for each symbol in the distinct (`name_a`, `name_b`) pairs.

    Each group is a connected component, named after its lexicographically smallest member.
    """
    directions = [("name_a", "name_b"), ("name_b", "name_a")]
    symmetric_edges = array(
        *(
            struct(col(src).alias("name"), col(dst).alias("other"))
            for src, dst in directions
        )
    )
    edges = materialize(pairs.select(inline(symmetric_edges)))
    labels = _label_components(edges)
    components = labels.entries.groupBy("label").agg(
        F.min("name").alias("group_name"), count("*").alias("group_size")
    )
    members = labels.join(edges.groupBy("name").agg(count("*").alias("links")))
    return LookupTable(components, ["label"]).join(members).drop("label")


def _label_components(edges: DataFrame) -> LookupTable:
    """Map each name to the `label` of its connected component. Every edge must be given in both directions."""
    contractions = []
    while True:
        contractions.append(_choose_labels(edges, seed=len(contractions)))
        half_relabeled = (
            contractions[-1]
            .join(edges)
            .select(col("other").alias("name"), col("label").alias("other"))
        )
        relabeled = (
            contractions[-1]
            .join(half_relabeled)
            .select(col("label").alias("name"), "other")
        )
        edges, metrics = materialize_with_metrics(
            relabeled.filter("name != other").distinct(), links=count("*")
        )
        if not metrics["links"]:
            break

    labels = contractions.pop()
    for contraction in reversed(contractions):
        joined = labels.join(
            contraction.entries.selectExpr("name AS member", "label AS name"), "left"
        )
        labels = LookupTable(
            joined.selectExpr("member AS name", "coalesce(label, name) AS label"),
            SYMBOL_KEY,
        )
    return labels


def _choose_labels(edges: DataFrame, seed: int) -> LookupTable:
    candidates = (
        struct(xxhash64(lit(seed), name).alias("lot"), col(name).alias("label"))
        for name in edges.columns
    )
    return LookupTable(
        edges.groupBy("name").agg(F.min(least(*candidates))["label"].alias("label")),
        SYMBOL_KEY,
    )
