"""Connected groups of a table of links, found without gathering links or groups in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.config import shared_root


def _to_roots(parents: DataFrame) -> DataFrame:
    """Follow (id, root) to ids that have no root of their own, twice as far each round."""
    while True:
        above = parents.select(F.col("id").alias("root"), F.col("root").alias("above"))
        step = parents.join(above, "root", "left").select(
            "id", F.coalesce("above", "root").alias("root"), F.col("above").isNotNull().alias("moved")
        )
        step = step.checkpoint()
        parents = step.drop("moved")
        if step.where("moved").isEmpty():
            return parents


def group_links(links: DataFrame) -> DataFrame:
    """(id, root) for every id linked, directly or not, with a smaller one; ``root`` is the smallest such id.

    ``links`` has two columns of ids, in any order; links of an id with
    itself don't count. As in union-find, every id hangs under its smallest
    neighbour, paths are shortened to their roots, and the links that are left
    join roots, which the next round unites. An id with very many links is
    folded inside each task first.
    """
    shared_root(links.sparkSession)
    one, two = links.columns
    links = links.select(F.least(one, two).alias("a"), F.greatest(one, two).alias("b")).where("a < b")
    links = links.distinct().checkpoint()
    found = None
    while found is None or not links.isEmpty():
        parents = _to_roots(links.groupBy("b").agg(F.min("a").alias("root")).withColumnRenamed("b", "id").checkpoint())
        if found is None:
            found = parents
        else:
            later = parents.select(F.col("id").alias("root"), F.col("root").alias("later"))
            moved = found.join(later, "root", "left").select("id", F.coalesce("later", "root").alias("root"))
            found = moved.unionByName(parents).checkpoint()
        for end in ("a", "b"):
            root = parents.select(F.col("id").alias(end), "root")
            links = links.join(root, end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
        links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct().checkpoint()
    return found
