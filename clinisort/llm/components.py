"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinisort.sources.scratch import materialize_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    The two columns of ``edges`` hold nodes of any orderable type. The number of iterations is logarithmic in the
    component size. A node's neighbours are only aggregated and joined, never collected, and every step is
    materialized to the shared scratch directory.
    """
    endpoints = [F.col(name) for name in edges.columns]
    pointers = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    while True:
        pointers = materialize_as_parquet(
            pointers.filter("node != root").distinct(), "pointers"
        )
        min_roots = pointers.groupBy("node").agg(
            F.min("root").alias("lowest"), F.count("*").alias("roots")
        )
        min_roots = materialize_as_parquet(min_roots, "lowest-neighbours")
        jumps = pointers.join(
            min_roots.selectExpr("node AS root", "lowest"), "root", "left"
        )
        if (
            min_roots.filter("roots > 1").isEmpty()
            and jumps.filter("lowest IS NOT NULL").isEmpty()
        ):
            return pointers
        pointers = _small_star(
            materialize_as_parquet(
                jumps.select("node", F.coalesce("lowest", "root").alias("root")),
                "jumps",
            )
        )


def _small_star(pointers: DataFrame) -> DataFrame:
    """Link each node and all of its candidate roots to the smallest of those roots."""
    min_roots = materialize_as_parquet(
        pointers.groupBy("node").agg(F.min("root").alias("lowest")), "lowest-neighbours"
    )
    return (
        pointers.join(min_roots, "node")
        .select("root", "lowest")
        .union(min_roots)
        .toDF("node", "root")
    )
