"""Page extraction jobs on a small crawl built here, with expected rows worked out by hand.

The pages imitate a listing site: index pages with teaser links and a
pager, detail pages with a price and two lists.  All listings, prices and
addresses are made up for the test.  Odd rows are included on purpose:
repeated fetches (a newer failed one, two successful ones), broken markup,
links without a title, near-miss urls and classes, an empty anchor, a
pager cycle and a seed without a page.
"""

from __future__ import annotations

import json
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from flatlens.operators import pages as operators

SITE = "https://kvartiry.example.net/sale-flats/object/"
PRICE = "inline-block text-subhead sm:text-body text-basic"
ITEM = "relative py-1"


def detail(n: int) -> str:
    return f"{SITE}{n}/"


def index(name: str) -> str:
    return f"https://kvartiry.example.net/sale-flats/{name}"


def pager(active: str, anchors: list[tuple[str, str]]) -> str:
    links = "".join(f'<a href="{href}">{text}</a>' for text, href in anchors)
    return f'<div class="paging-list"><a class="active" href="#">{active}</a>{links}</div>'


def teaser(href: str, title: str | None = "t", cls: str = "teaser-title") -> str:
    t = "" if title is None else f' title="{title}"'
    return f'<a class="{cls}"{t} href="{href}">x</a>'


def item(label: str | None, value: str | None, tag: str = "p", cls: str = ITEM) -> str:
    span = "" if label is None else f"<span>{label}</span>"
    val = "" if value is None else f"<{tag}>{value}</{tag}>"
    return f'<li class="{cls}">{span}{val}</li>'


I1 = index("i1")
I3 = index("i3")
I4 = index("i4")
I5 = index("i5")
I6 = index("i6")
I7 = index("i7")
CHAIN = [index(f"c{k}") for k in range(11)]

PAGE_I1 = (
    "<html><body>"
    + teaser(detail(101), "One &amp; two", cls="teaser-title big")
    + teaser(detail(102), None)
    + teaser(detail(103), "")
    + teaser(detail(104) + "?ref=1", "near miss")
    + teaser(detail(101), "again")
    + teaser(detail(105), "t", cls="teaser")
    + pager(" 2 ", [("1", index("i0")), ("3", I3), ("3", index("i3b")), ("next", I4)])
    + "</body></html>"
)
# Two pagers: the first has no active anchor, so the second one counts.
PAGE_I4 = (
    '<div class="paging-list"><a href="x">1</a></div>'
    + pager("4", [("3", I3)])
    + teaser(detail(106), "t")
)
# Broken markup, and a pager whose current page is not a number.
PAGE_I5 = '<div class="paging-list"><a class="active">x</a><a href="y">1' + teaser(detail(107), "t") + "<p><span"

PAGE_D101 = (
    f'<span class="{PRICE}">≈ 85\u00a0000  р.</span>'
    '<ul class="w-full -my-1">'
    + item("Количество комнат", "2")
    + item("Район города", "Old")
    + item("Высота потолков", None)
    + item("Ремонт", "ignored", cls="relative py-1 extra")
    + "</ul>"
    '<ul class="w-full mb-0.5 -my-1">'
    + item("Район города", "Центральный", tag="a")
    + item("Улица", "", tag="a")
    + item("Номер дома", "5")
    + "</ul>"
)
PAGE_D102 = '<ul class="w-full -my-1">' + item("Этаж / этажность", "3 / 9") + "</ul>"
PAGE_D103 = f'<span class="{PRICE}">договорная</span>'
PAGE_D106 = (
    f'<div><span class="{PRICE}">12 5</span></div>'
    '<ul class="w-full -my-1">' + item("Площадь общая", "54.3 м²") + "</ul>"
    '<ul class="w-full mb-0.5 -my-1">' + item("Улица", "Main") + "</ul>"
)
# The price's digit groups are split by a no-break space, as on the site.
NBSP_PRICE = "85\u00a0000"


def _t(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 1, day, hour)


FETCHES = [
    (1, I1, _t(1), 200, PAGE_I1),
    # i3: the latest successful fetch is page_id 4 (same time as 3, higher id);
    # the newer fetch failed and does not count.
    (2, I3, _t(1), 200, pager("9", [("10", I4)])),
    (3, I3, _t(2), 200, pager("9", [("10", I4)])),
    (4, I3, _t(2), 200, pager("3", [("4", I4)])),
    (5, I3, _t(3), 500, pager("3", [("4", I5)])),
    (6, I4, _t(1), 200, PAGE_I4),
    (7, I5, _t(1), 200, PAGE_I5),
    (8, I6, _t(1), 200, pager("1", [("2", I7)])),
    (9, I7, _t(1), 200, pager("2", [("3", I6)])),
    (10, detail(101), _t(1), 200, PAGE_D101),
    (11, detail(102), _t(1), 200, PAGE_D102),
    (12, detail(103), _t(1), 200, PAGE_D103),
    (13, detail(106), _t(1), 200, PAGE_D106),
    (14, detail(103), _t(5), 404, None),
] + [
    (100 + k, url, _t(1), 200, pager(str(k + 1), [(str(k + 2), CHAIN[k + 1])] if k < 10 else []))
    for k, url in enumerate(CHAIN)
]

SEEDS = [
    (1, I1, True),
    (2, I3, False),
    (3, index("never-fetched"), True),
    (4, I3, True),
    (5, I6, True),
    (6, CHAIN[0], True),
]

PAGE_SCHEMA = "page_id BIGINT, url STRING, fetched_at TIMESTAMP, http_status INT, html STRING"
SEED_SCHEMA = T.StructType(
    [
        T.StructField("seed_id", T.LongType()),
        T.StructField("seed_url", T.StringType()),
        T.StructField("search_label", T.StringType()),
        T.StructField("enabled", T.BooleanType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("crawl"))
    spark.createDataFrame(FETCHES, PAGE_SCHEMA).write.parquet(f"{folder}/crawled_pages.parquet")
    seeds = [(s, u, "flats", e, _t(1)) for s, u, e in SEEDS]
    spark.createDataFrame(seeds, SEED_SCHEMA).write.parquet(f"{folder}/crawl_seeds.parquet")
    return folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_a_part_holds_few_pages_however_small_they_are_stored(spark, tmp_path):
    fetches = [(i, f"u{i}", _t(1), 200, "<p>same</p>") for i in range(400)]
    spark.createDataFrame(fetches, "page_id long, url string, fetched_at timestamp_ntz, http_status int, html string"
                          ).coalesce(1).write.parquet(f"{tmp_path}/fetches")
    current = operators.latest_page_fetches(spark.read.parquet(f"{tmp_path}/fetches"), 8 << 20, pages_per_part=20)
    sizes = [r["count"] for r in current.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 400 and max(sizes) <= 50
