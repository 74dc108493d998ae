"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from methylgrid.operators.ordering import with_group_stats
from methylgrid.runtime import materialize, materialize_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the edge list (``a``, ``b``) with its ``component``.

    A component is identified by its smallest node. Each iteration relabels every node with the
    lowest-hashing label among itself and its neighbours. This shrinks even long chains by a
    constant factor, and high-degree nodes cost only an aggregation.
    """
    edges = materialize(edges.select("a", "b"))
    if edges.isEmpty():
        return edges.limit(0).toDF("node", "component")
    labels = edges.selectExpr("stack(2, a, a, b, b) AS (node, name)").distinct()
    for seed in count():
        representatives = materialize_table(
            edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (name, candidate)")
            .groupBy("name")
            .agg(
                F.min_by("candidate", F.xxhash64(F.lit(seed), "candidate")).alias(
                    "leader"
                )
            )
        )
        labels = materialize(
            labels.join(representatives, "name", "left").selectExpr(
                "node", "coalesce(leader, name) AS name"
            )
        )
        for endpoint in "ab":
            relabelled = edges.join(representatives.toDF(endpoint, "leader"), endpoint)
            edges = relabelled.drop(endpoint).withColumnRenamed("leader", endpoint)
        edges = materialize(
            edges.where("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        if edges.isEmpty():
            break
    components = with_group_stats(labels, ["name"], F.col("node"), "component", "size")
    return components.select("node", "component")
