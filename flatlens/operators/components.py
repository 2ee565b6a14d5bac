"""Connected components of large graphs, and the relisted-flat grouping built on them.

Components use the alternating large-star / small-star rounds of Kiveris
et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).  Every
round is a few aggregations and joins on the edge list; the number of
rounds grows with the logarithm of the component size, not its diameter.
Each round's edges are checkpointed, so lineage stays one round deep and a
lost executor recomputes one round at most.

Relisted flats would naively need every pair of rows in a building block
whose areas are within 1 m² — quadratic in the block.  Instead rows are
bucketed by whole square metres: rows in one bucket are always within 1 m²
of each other, and only neighbouring buckets can link, through their
closest pair (the larger bucket's least area and the smaller bucket's
greatest).  So a block reduces to one row per bucket, runs of linked
buckets ("islands") come from a window over those few rows, and every id
joins its island's least id.  No pair of rows is ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatlens import workspace

BLOCK = ["street", "house_num", "floor", "number_of_rooms"]
MAX_AREA_GAP = 1.0


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the least node of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return both.where(F.col("v") > F.col("u")).join(least, "u").select(
        F.col("v").alias("u"), F.col("m").alias("v")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    oriented = edges.select(
        F.greatest("u", "v").alias("hi"), F.least("u", "v").alias("lo")
    ).where(F.col("hi") != F.col("lo")).distinct()
    least = oriented.groupBy("hi").agg(F.min("lo").alias("m"))
    linked = oriented.join(least, "hi").select(F.col("lo").alias("u"), F.col("m").alias("v"))
    out = linked.unionByName(least.select(F.col("hi").alias("u"), F.col("m").alias("v")))
    return out.where(F.col("u") != F.col("v")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node has one parent and no parent has a parent of its own."""
    two_parents = edges.groupBy("u").agg(F.countDistinct("v").alias("n")).where(F.col("n") > 1)
    if not two_parents.isEmpty():
        return False
    parents = edges.select(F.col("v").alias("u")).distinct()
    return edges.select("u").join(parents, "u", "left_semi").isEmpty()


def connected_components(spark: SparkSession, edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 100) -> DataFrame:
    """(node, component) for every node on an edge; the component is its least node.

    ``edges`` are undirected pairs of non-NULL longs; self loops are allowed
    and ignored.  Nodes that only have self loops are not returned.
    """
    current = workspace.stage(spark, _small_star(
        edges.select(F.col(src).cast("long").alias("u"), F.col(dst).cast("long").alias("v"))
        .where(F.col("u").isNotNull() & F.col("v").isNotNull())
    ))
    for _ in range(max_rounds):
        if _is_star_forest(current):
            break
        current = workspace.stage(spark, _small_star(_large_star(current)))
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    members = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return members.unionByName(roots)


def relisted_flat_links(listings: DataFrame) -> DataFrame:
    """(id, island) edges: each id of a usable row to the least id of its run of linked area buckets."""
    cond = F.col("id").isNotNull() & F.col("total_area").isNotNull()
    for c in BLOCK:
        cond = cond & F.col(c).isNotNull()
    rows = (
        listings.where(cond)
        .select("id", *BLOCK, "total_area", F.floor("total_area").alias("bucket"))
        .distinct()
    )
    buckets = rows.groupBy(*BLOCK, "bucket").agg(
        F.min("total_area").alias("lo"), F.max("total_area").alias("hi"), F.min("id").alias("first_id")
    )
    order = Window.partitionBy(*BLOCK).orderBy("bucket")
    gap = F.col("lo") - F.lag("hi").over(order)
    starts = buckets.withColumn("starts", F.when(gap.isNull() | (gap > MAX_AREA_GAP), 1).otherwise(0))
    numbered = starts.withColumn(
        "island_no", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    island = Window.partitionBy(*BLOCK, "island_no")
    labelled = numbered.withColumn("island", F.min("first_id").over(island)).select(*BLOCK, "bucket", "island")
    return rows.select("id", *BLOCK, "bucket").join(labelled, [*BLOCK, "bucket"]).select("id", "island").distinct()


def relisted_flat_components(spark: SparkSession, listings: DataFrame) -> DataFrame:
    """(id, component_id, size) for every id sharing a component with at least one other id."""
    comps = connected_components(spark, relisted_flat_links(listings), "id", "island")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("id"), F.col("component").alias("component_id"), "size"
    )


# DuckDB reference SQL: every linked pair of ids, closed transitively by a recursive query.
RELISTED_FLAT_COMPONENTS_SQL = """
WITH RECURSIVE r AS (
  SELECT DISTINCT id, street, house_num, floor, number_of_rooms, total_area FROM flat_listings
  WHERE id IS NOT NULL AND street IS NOT NULL AND house_num IS NOT NULL AND floor IS NOT NULL
    AND number_of_rooms IS NOT NULL AND total_area IS NOT NULL
), links AS (
  SELECT DISTINCT a.id AS x, b.id AS y FROM r a JOIN r b
    ON a.street = b.street AND a.house_num = b.house_num AND a.floor = b.floor
   AND a.number_of_rooms = b.number_of_rooms AND abs(a.total_area - b.total_area) <= 1.0 AND a.id <> b.id
), reach(x, y) AS (
  SELECT x, y FROM links
  UNION
  SELECT reach.x, links.y FROM reach JOIN links ON reach.y = links.x
)
SELECT x AS id, min(y) AS component_id, count(DISTINCT y) AS size FROM reach GROUP BY x"""
