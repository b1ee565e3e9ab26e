"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.session import write_table


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every end of ``edges`` (columns a, b); a component is named by its smallest id.

    In each round every vertex joins its smallest neighbour, if that is smaller,
    and edges inside a joined group disappear.  A round at least halves the
    vertices that still have edges above them, so few rounds are needed.  Each
    round is written to the shared folder; nothing is collected.
    """
    joined = []
    left = write_table(edges.where("a <> b").select("a", "b").distinct(), "edges")
    while not joined or not left.isEmpty():
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = write_table(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("to")), "contraction")
        joined.append(step)
        to_a, to_b = step.toDF("a", "ta"), step.toDF("b", "tb")
        left = write_table(left.join(to_a, "a").join(to_b, "b").where("ta <> tb").select(
            F.col("ta").alias("a"), F.col("tb").alias("b")).distinct(), "edges")

    def compose(later: DataFrame, earlier: DataFrame) -> DataFrame:
        """Follow ``earlier``'s groups on through ``later``."""
        return earlier.join(later.toDF("to", "next"), "to", "left").select("a", F.coalesce("next", "to").alias("to"))

    return write_table(reduce(compose, reversed(joined)).toDF("id", "component"), "components")
