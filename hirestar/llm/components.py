"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestar.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of the links ``a``-``b``.

    Every node points at its smallest neighbour, if that is smaller than
    itself, and the links are redrawn between what their ends point at.  Links
    inside a component vanish and the rest shrink by a constant factor a step,
    so a handful of steps suffice for any size.  A component is named by one of
    its nodes.  Each step is a stored table; neither links nor nodes ever reach
    the driver.
    """
    links = saved(links.where("a != b").distinct(), "links")
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parents = saved(both.groupBy(F.col("a").alias("child")).agg(F.min("b").alias("parent"))
                        .where("parent < child"), "parents")

        def redrawn(df: DataFrame, name: str, parents: DataFrame = parents) -> DataFrame:
            moved = parents.select(F.col("child").alias(name), "parent")
            return df.join(moved, name, "left").withColumn(name, F.coalesce("parent", name)).drop("parent")

        labels = saved(redrawn(labels, "component"), "labels")
        links = saved(redrawn(redrawn(links, "a"), "b").where("a != b").select("a", "b").distinct(), "links")
    return labels
