"""Connected components of a link table, by randomised contraction.

In each pass every vertex joins its neighbour (or itself) of smallest random
rank, and links are redrawn between the joined vertices. The number of vertices
shrinks by a constant factor on average whatever the shape of the graph, so long
chains need few passes, and no component is ever gathered in one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.session import passing_tables, work_path


def stored(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """``rows`` written to the shared folder, or to a new table below ``folder``, and read again.

    Unlike a checkpoint this forgets the planner's size estimate, which is a product
    over all joins so far: after a dozen passes that number alone fills the driver.
    """
    path = f"{folder}/{uuid.uuid4().hex}" if folder else work_path(rows.sparkSession, "components")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a long, b long) -> (id, component) for every linked vertex.

    ``component`` is the smallest id reachable. Repeated, reversed and self links
    and links with a null end change nothing; no links give an empty table.
    """
    with passing_tables(links.sparkSession) as folder:
        links = stored(_redrawn(links.select("a", "b")), folder)
        passes: list[DataFrame] = []
        while not links.isEmpty():
            def ranked(c, seed=len(passes)):
                return F.struct(F.xxhash64(c, F.lit(seed)).alias("r"), F.col(c).alias("v"))

            ends = links.unionAll(links.select("b", "a"))
            joined = stored(ends.groupBy("a").agg(F.min(ranked("b")).alias("near")).select(
                F.col("a").alias("id"), F.least("near", ranked("a"))["v"].alias("to")
            ), folder)
            passes.append(joined)
            links = stored(_redrawn(
                links.join(joined.toDF("a", "to_a"), "a").join(joined.toDF("b", "to_b"), "b")
                .select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
            ), folder)
        if not passes:
            return stored(links.select(F.col("a").alias("id"), F.col("b").alias("component")))
        out = passes[0]
        for later in passes[1:]:
            out = out.join(later.toDF("to", "next"), "to", "left").select("id", F.coalesce("next", "to").alias("to"))
        out = stored(out, folder)
        least = out.groupBy("to").agg(F.min("id").alias("component"))
        return stored(out.join(least, "to").select("id", "component"))


def _redrawn(links: DataFrame) -> DataFrame:
    """Each link once, smaller end first, without loops."""
    return links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
