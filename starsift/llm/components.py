"""Distributed connected components for graphs that are too large for one machine."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from starsift.sources.scratch import materialize


def connected_components(links_df: DataFrame, max_steps: int = 100) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``links_df`` is an edge list with two node id columns. The algorithm alternates the small-star
    and large-star steps from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
    so a chain converges in a logarithmic number of iterations. Each iteration is materialized in
    the shared scratch directory.

    To handle skew, edges that point to a high-degree node are never grouped by that node. They are
    matched to its parent in a join of two plain shuffles, which adaptive query execution can split.
    """
    endpoint_cols = links_df.columns
    edges_df = links_df.select(
        greatest(*endpoint_cols).alias("node"),
        least(*endpoint_cols).alias("target"),
        lit(True).alias("moved"),
    ).filter(col("node") != col("target"))
    for _ in range(max_steps):
        state_df = materialize(
            edges_df.groupBy("node", "target")
            .agg(F.max("moved").alias("moved"))
            .withColumn("root", F.min("target").over(Window.partitionBy("node"))),
            "components",
        )
        is_parent = col("target") == col("root")
        if state_df.filter(col("moved") | ~is_parent).isEmpty():
            return state_df.select("node", "root")
        # Small-star: relink each node's other targets to its smallest target.
        small_star_df = state_df.select(
            when(is_parent, col("node")).otherwise(col("target")).alias("node"),
            "root",
            (~is_parent).alias("moved"),
        )
        # Large-star: redirect each edge to its target's parent.
        parents_df = state_df.filter(is_parent).select(
            col("node").alias("root"), "target"
        )
        edges_df = small_star_df.join(parents_df, "root", "left").select(
            "node",
            coalesce("target", "root").alias("target"),
            (col("moved") | col("target").isNotNull()).alias("moved"),
        )
    raise RuntimeError(f"the components did not settle in {max_steps} steps")
