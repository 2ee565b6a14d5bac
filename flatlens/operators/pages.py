"""Extraction from stored crawl pages: links, pagers, chains, prices and records.

The page store keeps every fetch.  Jobs first pick the latest successful
fetch per url from the narrow columns, then take the HTML of those alone, and
read each page exactly once in a ``mapInPandas`` stage that emits the selected
parts as arrays of structs.  Everything after that stage — filtering links,
numbering them, following pagers, assembling records — is native Spark
expressions and joins.

Chains of index pages are followed by pointer doubling: each round joins
the table of 2^k-step jumps with itself, so a chain of n pages needs about
log2(n) rounds for all seeds together rather than n rounds, and a cycle
in the pager links ends the walk instead of looping.
"""

from __future__ import annotations

import math
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatlens import workspace
from flatlens.functions.cleaning import WS, strict_int
from flatlens.operators import html_dom
from flatlens.operators.membership import likely_among
from flatlens.schema import HOUSING, HousingPreset

try:
    from pyspark import cloudpickle

    # Ship the page reader with the tasks, so executors need only the
    # standard library to run it.
    cloudpickle.register_pickle_by_value(sys.modules[html_dom.__name__])
except Exception:
    pass

_ITEM = T.StructType([T.StructField("label", T.StringType()), T.StructField("value", T.StringType())])
PAGE_PARTS_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField(
            "links",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("href", T.StringType()),
                        T.StructField("title", T.StringType()),
                        T.StructField("has_title", T.BooleanType()),
                    ]
                )
            ),
        ),
        T.StructField(
            "pager",
            T.StructType(
                [
                    T.StructField("active", T.StringType()),
                    T.StructField(
                        "anchors",
                        T.ArrayType(
                            T.StructType([T.StructField("text", T.StringType()), T.StructField("href", T.StringType())])
                        ),
                    ),
                ]
            ),
        ),
        T.StructField("price", T.StructType([T.StructField("text", T.StringType())])),
        T.StructField("params", T.ArrayType(_ITEM)),
        T.StructField("location", T.ArrayType(_ITEM)),
    ]
)

# The first run of digits, with white-space runs between digit groups.
PRICE_RUN = rf"[0-9]+(?:{WS}+[0-9]+)*"


def latest_page_fetches(fetches: DataFrame, bytes_per_part: int | None = None,
                        pages_per_part: int = 10_000) -> DataFrame:
    """One row per url with a successful fetch: its latest one (fetched_at, then page_id).

    ``fetches`` reads stored files and counts every fetch row of the url, whatever its
    status.  Outdated HTML is dropped where it is read.  With ``bytes_per_part``, the
    rows are dealt out by url into parts of about so many stored bytes, or of about
    ``pages_per_part`` pages if those are smaller.
    """
    spark = fetches.sparkSession
    row = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    latest = F.max(F.when(F.col("http_status") == 200, F.struct("fetched_at", "page_id", row.alias("row"))))
    current = workspace.stage(
        spark, fetches.groupBy("url").agg(F.count(F.lit(1)).alias("fetches"), latest.alias("latest")).where(
            "latest IS NOT NULL").select("url", "latest.*", F.col("fetches").cast("bigint")))
    pages = fetches.where("http_status = 200").select("url", "html", row.alias("html_row"))
    pages = likely_among(pages, F.col("html_row"), current, F.col("row"))
    if bytes_per_part:
        pages = pages.repartition(_parts_by_size(fetches, current, bytes_per_part, pages_per_part), "url")
    return pages.join(current, "url").where(F.col("html_row") == F.col("row")).select(
        "url", "page_id", "fetched_at", "html", "fetches")


def _parts_by_size(fetches: DataFrame, current: DataFrame, bytes_per_part: int, pages_per_part: int,
                   least_pages: int = 100) -> int:
    """How many parts to make of the current pages; small ones too, as long as cores are idle."""
    files = fetches.select("_metadata.file_path", "_metadata.file_size").distinct()
    size = files.agg(F.sum("file_size")).first()[0] or 0
    pages, rows = current.agg(F.count(F.lit(1)), F.sum("fetches")).first()
    cores = fetches.sparkSession.sparkContext.defaultParallelism
    by_bytes = math.ceil(size * pages / max(rows or 0, 1) / bytes_per_part)
    return max(1, by_bytes, math.ceil(pages / pages_per_part), min(cores, pages // least_pages))


def read_pages(pages: DataFrame, preset: HousingPreset = HOUSING) -> DataFrame:
    """Read each (url, html) page once into its parts (see :data:`PAGE_PARTS_SCHEMA`)."""
    spec = preset.page_spec()

    def body(batches):
        return html_dom.read_pages_batches(batches, spec)

    return pages.select("url", "html").mapInPandas(body, PAGE_PARTS_SCHEMA)


def teaser_links(parts: DataFrame, preset: HousingPreset = HOUSING) -> DataFrame:
    """Qualifying listing links per page in document order: (url, pos, href, title, id)."""
    regex = preset.detail_url_regex
    good = F.filter("links", lambda l: l["has_title"] & F.coalesce(l["href"].rlike(regex), F.lit(False)))
    rows = parts.select("url", F.posexplode(good).alias("pos", "link"))
    return rows.select(
        "url",
        F.col("pos").cast("int"),
        F.col("link.href").alias("href"),
        F.col("link.title").alias("title"),
        F.regexp_extract("link.href", regex, 1).alias("id"),
    )


def pager_edges(parts: DataFrame) -> DataFrame:
    """(url, page_no, next_url) for pages whose pager shows an integer current page."""
    page_no = strict_int(F.col("pager.active"))
    step = parts.where(F.col("pager").isNotNull()).select("url", "pager.anchors", page_no.alias("page_no"))
    step = step.where(F.col("page_no").isNotNull())
    nxt = F.get(
        F.filter("anchors", lambda a: strict_int(a["text"]).cast("bigint") == F.col("page_no").cast("bigint") + 1), 0
    )["href"]
    return step.select("url", "page_no", nxt.alias("next_url"))


def detail_prices(parts: DataFrame, preset: HousingPreset = HOUSING) -> DataFrame:
    """(url, id, last_price, fingerprint) for every detail page; the price text is 'None' without digits."""
    regex = preset.detail_url_regex
    rows = parts.where(F.col("url").rlike(regex))
    run = F.regexp_extract(F.col("price.text"), PRICE_RUN, 0)
    price = F.when(F.col("price").isNotNull() & (run != ""), run).otherwise(F.lit(preset.unpriced_text))
    out = rows.select("url", F.regexp_extract("url", regex, 1).alias("id"), price.alias("last_price"),
                      "params", "location")
    return out.withColumn("fingerprint", F.concat_ws("-", "id", "last_price"))


def detail_attributes(parts: DataFrame, preset: HousingPreset = HOUSING) -> DataFrame:
    """Long form of both lists of every detail page: (url, list, pos, label, value)."""
    rows = parts.where(F.col("url").rlike(preset.detail_url_regex))

    def one(name: str, col: str) -> DataFrame:
        return rows.select("url", F.lit(name).alias("list"), F.posexplode(col).alias("pos", "item")).select(
            "url", "list", F.col("pos").cast("int"), "item.label", "item.value"
        )

    return one("params", "params").unionByName(one("location", "location"))


def _later_wins(entries):
    return F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda x: x["label"] == e["label"]),
    )


def assemble_records(parts: DataFrame, preset: HousingPreset = HOUSING) -> tuple[DataFrame, DataFrame]:
    """One raw record per detail page, and the pages rejected for lacking a list.

    ``attrs`` maps every label of the parameter list, then the location
    list, to its value; a label given again later takes the later value.
    Items without a label or a value are ignored.
    """
    prices = detail_prices(parts, preset)
    both = F.col("params").isNotNull() & F.col("location").isNotNull()
    entries = F.filter(
        F.concat(F.col("params"), F.col("location")),
        lambda e: e["label"].isNotNull() & e["value"].isNotNull(),
    )
    attrs = F.map_from_entries(
        F.transform(_later_wins(entries), lambda e: F.struct(e["label"].alias("key"), e["value"].alias("value")))
    )
    records = prices.where(both).select("url", "id", "last_price", "fingerprint", attrs.alias("attrs"))
    reason = (
        F.when(F.col("params").isNull() & F.col("location").isNull(), F.lit("no_lists"))
        .when(F.col("params").isNull(), F.lit("no_params_list"))
        .otherwise(F.lit("no_location_list"))
    )
    rejects = prices.where(~both).select("url", "id", reason.alias("reason"))
    return records, rejects


def walk_chains(spark: SparkSession, seeds: DataFrame, edges: DataFrame, pages: DataFrame,
                stop_page: int | None = None) -> DataFrame:
    """Pages reached from each seed: (seed_id, url, depth, page_no).

    ``seeds`` holds (seed_id, url), ``edges`` (url, page_no, next_url) and
    ``pages`` the urls that have a page.  From a reached page the walk goes
    to its next url if that has a page, has not been reached from this seed
    and the current page number is not ``stop_page``.  Each round doubles
    the jump length; each intermediate table is checkpointed to the shared
    checkpoint directory, which cuts the lineage and lets a lost executor's
    work be recovered from there.
    """
    workspace.checkpoint_root(spark)
    have = pages.select("url").distinct()
    step = edges.where(F.col("next_url").isNotNull())
    if stop_page is not None:
        step = step.where(~F.col("page_no").eqNullSafe(F.lit(stop_page)))
    jump = (
        step.join(have.withColumnRenamed("url", "next_url"), "next_url", "left_semi")
        .select(F.col("url").alias("src"), F.col("next_url").alias("dst"))
        .checkpoint()
    )
    reach = (
        seeds.join(have, "url", "left_semi")
        .select("seed_id", "url", F.lit(0).cast("bigint").alias("depth"))
        .checkpoint()
    )
    length = 1
    while True:
        moved = reach.join(jump.withColumnRenamed("src", "url"), "url", "inner").select(
            "seed_id", F.col("dst").alias("url"), (F.col("depth") + length).alias("depth")
        )
        fresh = moved.join(reach, ["seed_id", "url"], "left_anti")
        if fresh.isEmpty():
            break
        reach = (
            reach.unionByName(moved).groupBy("seed_id", "url").agg(F.min("depth").alias("depth")).checkpoint()
        )
        length *= 2
        jump = (
            jump.alias("a")
            .join(jump.alias("b"), F.col("a.dst") == F.col("b.src"), "inner")
            .select(F.col("a.src").alias("src"), F.col("b.dst").alias("dst"))
            .checkpoint()
        )
    numbered = edges.select("url", "page_no")
    return reach.join(numbered, "url", "left").select(
        "seed_id", "url", F.col("depth").cast("int"), "page_no"
    )
