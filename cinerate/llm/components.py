"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerate.session import discard, materialize


def _lower_ends(edges: DataFrame) -> DataFrame:
    """For each ``a``, the smallest ``b`` it is linked with, as a stored table."""
    return materialize(edges.groupBy("a").agg(F.min("b").alias("low")), "lowest")


def connected_components(links: DataFrame) -> DataFrame:
    """Give every id in ``links`` (a, b) the smallest id that it can reach.

    Alternates two steps until nothing changes: every id's larger neighbours move to
    its smallest neighbour, then its smaller ones do. Rounds grow with the logarithm
    of the longest chain. The smallest neighbours come from a partial aggregate and are
    stored before they are joined back: Spark broadcasts them if they are few, and can
    otherwise split the links of an id that has very many, which it doesn't when one
    side of a join is an aggregate of the same stage. Returns id and component.
    """
    edges = materialize(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = _lower_ends(both)
        larger = materialize(
            both.join(low, "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct(), "links")
        discard(edges, low)
        low = _lower_ends(larger)
        edges = materialize(
            larger.join(low, "a").where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(low.select("a", "low")).distinct(), "links")
        discard(larger, low)
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    found = materialize(edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
                        .union(edges.select("b", "b").distinct()), "components")
    discard(edges)
    return found
