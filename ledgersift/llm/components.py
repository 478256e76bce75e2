"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.frames import join_aggregate, settle


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given a two-column edge list, map each ``id`` to its ``root``, the smallest id in its component.

    Roots have no row of their own. Each step joins a pre-aggregated minimum back to the edges, so a high-degree
    node's edges are never collected in one task. The number of steps is logarithmic in the component size,
    and each step is materialized to an intermediate table.
    """
    columns = pairs_df.columns
    edges_df = pairs_df.select(
        F.greatest(*columns).alias("id"), F.least(*columns).alias("root")
    ).filter("id != root")
    while not _is_star_forest(edges_df):
        edges_df = settle(_small_star_step(settle(_large_star_step(edges_df))))
    return edges_df


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr(
        "inline(array(struct(id, root), struct(root AS id, id AS root)))"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    nodes_df = (
        _symmetrize_edges(edges_df)
        .groupBy("id")
        .agg(F.count("*").alias("links"), F.min("root").alias("least"))
    )
    return nodes_df.filter("least < id AND links > 1").count() == 0


def _large_star_step(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_root_df = edges_df.groupBy(F.col("id").alias("root")).agg(
        F.min("root").alias("least")
    )
    return join_aggregate(edges_df, min_root_df, "root", "left").select(
        "id", F.coalesce("least", "root").alias("root")
    )


def _small_star_step(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_root_df = edges_df.groupBy("id").agg(F.min("root").alias("least"))
    star_df = join_aggregate(edges_df, min_root_df, "id").selectExpr(
        "if(root = least, id, root) AS id", "least AS root"
    )
    return star_df.distinct()
