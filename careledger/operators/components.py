"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and a chain of n nodes takes about log n iterations. Each step is a per-node minimum and a
salted join, so neither a high-degree node nor a giant component is processed by a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.operators.joins import lookup_join
from careledger.runtime.scratch import materialize, create_scratch_folder


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the smallest node id in its ``component``.

    Nodes linked only to themselves or to null are omitted. Only the last iteration's edges stay on disk.
    """
    scratch_dir = create_scratch_folder(pairs.sparkSession, "edges")
    edges = materialize(_orient_edges(pairs).distinct(), "edges", scratch_dir)
    while not _has_converged(edges):
        with scratch_dir as previous_dir:
            scratch_dir = create_scratch_folder(pairs.sparkSession, "edges")
            edges = materialize(
                _small_star(materialize(_large_star(edges), "halfway", previous_dir)),
                "edges",
                scratch_dir,
            )
    roots = edges.select("low").distinct().select("low", "low")
    return edges.select("high", "low").union(roots).toDF("node", "component")


def _orient_edges(pairs: DataFrame) -> DataFrame:
    edges = pairs.toDF("one", "other").filter(F.col("one") != F.col("other"))
    return edges.select(
        F.greatest("one", "other").alias("high"), F.least("one", "other").alias("low")
    )


def _get_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges, _get_min_neighbours(edges, "low"), ["low"], spread_by=["high"]
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(
        edges, _get_min_neighbours(edges, "high"), ["high"], "inner", spread_by=["low"]
    )
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_high").alias("lesser"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("lesser") > 0) & (F.col("degree") > 1)).isEmpty()
