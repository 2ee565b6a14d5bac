"""The snapshot history: what each crawl saw, and how listings change.

An *observation* is an (id, snapshot) pair with at least one normalized
row; its price is the least price among those rows.  Observations are a
map-side-combined aggregate of the normalized rows, so a listing repeated
on every page of every file (a promoted listing) shrinks to one row per
snapshot before anything is shuffled.  Per-listing windows then hold at
most one row per snapshot for a listing.

Snapshots are few (four a day); tables of snapshots or days grow with the
span of time covered, not with the volume of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatlens import workspace
from flatlens.operators.market import room_bucket
from flatlens.operators.medians import exact_median
from flatlens.schema import LISTING_COLUMNS


def observations(normalized: DataFrame) -> DataFrame:
    """(id, snapshot_ts, price) per listing and snapshot it was seen in."""
    return normalized.groupBy("id", "snapshot_ts").agg(F.min("last_price").alias("price"))


def _next_snapshot(obs: DataFrame) -> DataFrame:
    """Each snapshot with observations and the next one (NULL for the last)."""
    snaps = obs.select("snapshot_ts").distinct()
    w = Window.orderBy("snapshot_ts")
    return snaps.withColumn("next_ts", F.lead("snapshot_ts").over(w))


def _with_next_snapshot(obs: DataFrame) -> DataFrame:
    # One row per crawl: the table grows with the time span (four crawls a
    # day), never with the number of listings, so it is safe to broadcast.
    return obs.join(F.broadcast(_next_snapshot(obs)), "snapshot_ts", "inner")


def snapshot_turnover(obs: DataFrame) -> DataFrame:
    """Per snapshot: listings seen, first seen, and seen in the previous snapshot but not this one."""
    per_id = Window.partitionBy("id").orderBy("snapshot_ts")
    o = obs.withColumns({"_prev": F.lag("snapshot_ts").over(per_id), "_next": F.lead("snapshot_ts").over(per_id)})
    steps = _with_next_snapshot(o)
    counts = steps.groupBy("snapshot_ts").agg(
        F.count(F.lit(1)).alias("listings"), F.count(F.when(F.col("_prev").isNull(), 1)).alias("new")
    )
    gone = (
        steps.where(F.col("next_ts").isNotNull() & ~F.col("_next").eqNullSafe(F.col("next_ts")))
        .groupBy(F.col("next_ts").alias("snapshot_ts"))
        .agg(F.count(F.lit(1)).alias("gone"))
    )
    return counts.join(gone, "snapshot_ts", "left").select(
        "snapshot_ts",
        F.col("listings").cast("bigint"),
        F.col("new").cast("bigint"),
        F.coalesce(F.col("gone"), F.lit(0)).cast("bigint").alias("gone"),
    )


def price_change_events(obs: DataFrame) -> DataFrame:
    """Every change of a listing's price from its previous observation."""
    w = Window.partitionBy("id").orderBy("snapshot_ts")
    o = obs.withColumns({"previous_ts": F.lag("snapshot_ts").over(w), "previous_price": F.lag("price").over(w)})
    changed = F.col("previous_ts").isNotNull() & ~F.col("price").eqNullSafe(F.col("previous_price"))
    return o.where(changed).select("id", "snapshot_ts", "previous_ts", "previous_price", "price")


def listing_time_on_market(obs: DataFrame) -> DataFrame:
    """Per listing: first and last snapshot, number of snapshots, first and last price, hours listed."""
    agg = obs.groupBy("id").agg(
        F.min("snapshot_ts").alias("first_seen"),
        F.max("snapshot_ts").alias("last_seen"),
        F.count(F.lit(1)).alias("snapshots"),
        F.min_by("price", "snapshot_ts").alias("first_price"),
        F.max_by("price", "snapshot_ts").alias("last_price"),
    )
    hours = F.expr("timestampdiff(HOUR, first_seen, last_seen)")
    return agg.select(
        "id", "first_seen", "last_seen", F.col("snapshots").cast("bigint"), "first_price", "last_price",
        hours.cast("bigint").alias("hours_listed"),
    )


def price_drops(time_on_market: DataFrame, percent: float = 5.0) -> DataFrame:
    """Listings whose last price is at least ``percent`` below their first."""
    fp, lp = F.col("first_price"), F.col("last_price")
    return time_on_market.where((fp > 0) & (lp <= fp * (1 - percent / 100.0))).select(
        "id", "first_price", "last_price", (100.0 * (fp - lp) / fp).alias("drop_pct")
    )


def daily_supply(obs: DataFrame) -> DataFrame:
    """Per day: listings seen, seen for the first time, seen for the last time (0 on the final day)."""
    days = obs.select("id", F.to_date("snapshot_ts").alias("day")).distinct()
    span = days.groupBy("id").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    active = days.groupBy("day").agg(F.count(F.lit(1)).alias("active"))
    appeared = span.groupBy(F.col("first_day").alias("day")).agg(F.count(F.lit(1)).alias("appeared"))
    last = span.groupBy(F.col("last_day").alias("day")).agg(F.count(F.lit(1)).alias("_last"))
    out = active.join(appeared, "day", "left").join(last, "day", "left")
    final_day = F.max("day").over(Window.partitionBy())
    return out.select(
        "day",
        F.col("active").cast("bigint"),
        F.coalesce("appeared", F.lit(0)).cast("bigint").alias("appeared"),
        F.when(F.col("day") == final_day, F.lit(0)).otherwise(F.coalesce("_last", F.lit(0))).cast("bigint").alias("last_day"),
    )


def approx_distinct_per_day(normalized: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct listings per day (HyperLogLog++), for cheap dashboards."""
    return normalized.groupBy(F.to_date("snapshot_ts").alias("day")).agg(
        F.approx_count_distinct("id", rsd).cast("bigint").alias("listings")
    )


def weekly_district_price_index(normalized: DataFrame) -> DataFrame:
    """Weekly exact median price per m² by district, one value per listing and week.

    A listing's value in a week comes from its last snapshot of that week,
    taking the lowest price there (then the first district text).
    """
    rows = normalized.where(F.col("total_area") > 0).withColumn(
        "week", F.to_date(F.date_trunc("week", F.col("snapshot_ts")))
    )
    # Last snapshot of the week first, then the lowest price, then the least
    # district text with NULL last: the minimum of this struct.
    order = F.struct(
        (-F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', snapshot_ts)")).alias("newest"),
        F.col("last_price"),
        F.col("district").isNull().alias("no_district"),
        F.col("district"),
        F.col("total_area"),
    )
    chosen = rows.groupBy("id", "week").agg(F.min(order).alias("c"))
    vals = chosen.select("id", "week", F.col("c.district").alias("district"),
                         (F.col("c.last_price") / F.col("c.total_area")).alias("ppsqm"))
    # One value per listing and week, so the number of values is the number of listings.
    out = exact_median(vals, ["week", "district"], "ppsqm", "median_price_per_sqm", count="listings")
    return out.select("week", "district", "listings", "median_price_per_sqm")


def building_price_history(normalized: DataFrame) -> DataFrame:
    """Per building and snapshot: listings and their exact median price per m².

    A listing repeated in a snapshot counts once, with its least price per m² there.
    """
    building = ["street", "house_num", "snapshot_ts"]
    values = normalized.where("street IS NOT NULL AND house_num IS NOT NULL AND total_area > 0").groupBy(
        *building, "id").agg(F.min(F.col("last_price") / F.col("total_area")).alias("ppsqm"))
    return exact_median(values, building, "ppsqm", "median_price_per_sqm", count="listings").select(
        *building, "listings", "median_price_per_sqm")


def district_supply_flow(normalized: DataFrame) -> DataFrame:
    """Per week and district: listings that appeared, stayed and disappeared since the last week with any listing."""
    week = F.to_date(F.date_trunc("week", "snapshot_ts")).alias("week")
    on_sale = workspace.stage(normalized.sparkSession, normalized.select("id", "district", week).distinct())
    in_order = Window.orderBy("week")
    # One row per week, however many listings there are: a single task can order them, and they can be broadcast.
    weeks = on_sale.select("week").distinct().withColumns(
        {"last_week": F.lag("week").over(in_order), "next_week": F.lead("week").over(in_order)})
    seen = Window.partitionBy("id", "district").orderBy("week")
    steps = on_sale.withColumns({"_before": F.lag("week").over(seen), "_after": F.lead("week").over(seen)}).join(
        F.broadcast(weeks), "week")
    stayed = F.coalesce(F.col("_before") == F.col("last_week"), F.lit(False))
    stays = F.coalesce(F.col("_after") == F.col("next_week"), F.lit(False))
    changes = F.array(
        F.struct("week", F.when(stayed, "stayed").otherwise("appeared").alias("change")),
        F.struct(F.col("next_week").alias("week"), F.when(~stays, "disappeared").alias("change")))
    return steps.select("district", F.explode(changes).alias("c")).where("c.week IS NOT NULL AND c.change IS NOT NULL") \
        .groupBy("c.week", "district").agg(
            *[F.count_if(F.col("c.change") == change).alias(change) for change in ("appeared", "stayed", "disappeared")])


def matched_price_index(obs: DataFrame) -> DataFrame:
    """Per week: how much the prices of listings that were on sale in the last week too have changed since, and an index.

    A listing counts with its latest price of the week, and not at all with a price of 0.  The
    last week is the latest earlier one with prices; ``change`` is the geometric mean of the listings'
    ratios, NULL without such listings.  The index starts at 100.
    """
    week = F.to_date(F.date_trunc("week", "snapshot_ts"))
    prices = workspace.stage(obs.sparkSession, obs.where("price <> 0").groupBy("id", week.alias("week")).agg(
        F.max_by("price", "snapshot_ts").alias("price")))
    in_order = Window.orderBy("week")
    # One row per week, however many listings there are: a single task can order them, and they can be broadcast.
    weeks = prices.select("week").distinct().withColumn("last_week", F.lag("week").over(in_order))
    of_id = Window.partitionBy("id").orderBy("week")
    steps = prices.withColumns({"_week": F.lag("week").over(of_id), "_price": F.lag("price").over(of_id)}).join(
        F.broadcast(weeks), "week")
    ratio = F.when(F.col("_week") == F.col("last_week"), F.log(F.col("price") / F.col("_price")))
    changes = steps.groupBy("week").agg(F.count(ratio).alias("matched"), F.avg(ratio).alias("_change"))
    return changes.select(
        "week", "matched", F.exp("_change").alias("change"),
        (100 * F.exp(F.sum(F.coalesce("_change", F.lit(0.0))).over(in_order))).alias("price_index"))


def delisting_curve(normalized: DataFrame) -> DataFrame:
    """Per number of rooms and days on the market: listings that lasted as long, left then, and the share still on sale.

    Listings on sale at the end count for as long as they have been seen.  Those of the first
    snapshot are left out, since they may have been on sale before it.
    """
    sightings = workspace.stage(normalized.sparkSession, normalized.groupBy("id", "snapshot_ts").agg(
        F.min("number_of_rooms").alias("rooms")))
    spans = sightings.groupBy("id").agg(
        F.min("snapshot_ts").alias("first_seen"), F.max("snapshot_ts").alias("last_seen"),
        F.max_by("rooms", "snapshot_ts").alias("rooms"))
    # A single row.
    ends = sightings.agg(F.min("snapshot_ts").alias("start"), F.max("snapshot_ts").alias("end"))
    lasted = spans.join(F.broadcast(ends), F.col("first_seen") > F.col("start")).select(
        room_bucket(F.col("rooms")).alias("rooms"), F.expr("timestampdiff(HOUR, first_seen, last_seen) DIV 24").alias("days"),
        (F.col("last_seen") < F.col("end")).alias("left")).where("rooms IS NOT NULL")
    # One row per number of rooms and day, however many listings there are.
    by_days = lasted.groupBy("rooms", "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("left").alias("delisted"))
    longer = Window.partitionBy("rooms").orderBy(F.desc("days"))
    until = Window.partitionBy("rooms").orderBy("days")
    stay = 1 - F.col("delisted") / F.col("at_risk")
    return by_days.withColumn("at_risk", F.sum("n").over(longer)).where("delisted > 0").select(
        "rooms", "days", "at_risk", "delisted",
        # Only the last row of a number of rooms can reach 0, which has no logarithm.
        F.when(stay == 0, 0.0).otherwise(F.exp(F.sum(F.when(stay > 0, F.log(stay))).over(until))).alias("share_on_sale"))


def listing_versions(normalized: DataFrame) -> DataFrame:
    """Every version of every listing row, with the time from which and up to which it was current.

    A version lasts over successive snapshots of its listing that all hold the row;
    snapshots without the listing don't end it.  ``valid_to`` is NULL for current rows.
    """
    rows = workspace.stage(normalized.sparkSession, normalized.select(*LISTING_COLUMNS, "snapshot_ts").distinct())
    of_id = Window.partitionBy("id").orderBy("snapshot_ts")
    snapshots = rows.select("id", "snapshot_ts").distinct().withColumns(
        {"_no": F.row_number().over(of_id), "_next": F.lead("snapshot_ts").over(of_id)})
    # Snapshots that hold a row without a gap differ from the row's own numbering by the same amount.
    run = F.col("_no") - F.row_number().over(Window.partitionBy(*LISTING_COLUMNS).orderBy("_no"))
    return rows.join(snapshots, ["id", "snapshot_ts"]).withColumn("_run", run).groupBy(*LISTING_COLUMNS, "_run").agg(
        F.min("snapshot_ts").alias("valid_from"), F.max_by("_next", "_no").alias("valid_to")).drop("_run")


def rebuild_from_history(normalized: DataFrame) -> DataFrame:
    """Distinct listing rows of each id's latest snapshot, with that ``snapshot_ts``."""
    from flatlens.operators.merge import latest_per_key

    rows = normalized.select(*LISTING_COLUMNS, "snapshot_ts")
    return latest_per_key(rows, "snapshot_ts", ["id"])


# Reference SQL for DuckDB over ``listing_records`` and ``geocode_responses``.
def _history_sql() -> dict[str, str]:
    from flatlens.operators.normalize import NORMALIZE_LISTINGS_SQL

    obs = f"""WITH n AS ({NORMALIZE_LISTINGS_SQL}),
obs AS (SELECT id, snapshot_ts, min(last_price) AS price FROM n GROUP BY id, snapshot_ts)"""
    out = {}
    out["snapshot_turnover"] = obs + """,
snaps AS (SELECT snapshot_ts, lag(snapshot_ts) OVER (ORDER BY snapshot_ts) AS prev_ts FROM (SELECT DISTINCT snapshot_ts FROM obs)),
firsts AS (SELECT id, min(snapshot_ts) AS f FROM obs GROUP BY id)
SELECT s.snapshot_ts,
  (SELECT count(*) FROM obs o WHERE o.snapshot_ts = s.snapshot_ts)::BIGINT AS listings,
  (SELECT count(*) FROM firsts f WHERE f.f = s.snapshot_ts)::BIGINT AS new,
  (SELECT count(*) FROM obs p WHERE p.snapshot_ts = s.prev_ts
     AND NOT EXISTS (SELECT 1 FROM obs c WHERE c.id = p.id AND c.snapshot_ts = s.snapshot_ts))::BIGINT AS gone
FROM snaps s"""
    out["price_change_events"] = obs + """,
l AS (SELECT id, snapshot_ts, price, lag(snapshot_ts) OVER w AS previous_ts, lag(price) OVER w AS previous_price
      FROM obs WINDOW w AS (PARTITION BY id ORDER BY snapshot_ts))
SELECT id, snapshot_ts, previous_ts, previous_price, price FROM l
WHERE previous_ts IS NOT NULL AND price IS DISTINCT FROM previous_price"""
    tom = obs + """,
t AS (SELECT id, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen, count(*)::BIGINT AS snapshots,
  arg_min(price, snapshot_ts) AS first_price, arg_max(price, snapshot_ts) AS last_price FROM obs GROUP BY id)"""
    out["listing_time_on_market"] = tom + """
SELECT *, (epoch(last_seen) - epoch(first_seen))::BIGINT // 3600 AS hours_listed FROM t"""
    out["price_drops"] = tom + """
SELECT id, first_price, last_price, 100.0 * (first_price - last_price) / first_price AS drop_pct
FROM t WHERE first_price > 0 AND last_price <= first_price * (1 - 5 / 100.0)"""
    out["daily_supply"] = obs + """,
d AS (SELECT DISTINCT id, CAST(snapshot_ts AS DATE) AS day FROM obs),
s AS (SELECT id, min(day) AS fd, max(day) AS ld FROM d GROUP BY id)
SELECT day, count(*)::BIGINT AS active,
  (SELECT count(*) FROM s WHERE s.fd = d0.day)::BIGINT AS appeared,
  CASE WHEN day = (SELECT max(day) FROM d) THEN 0 ELSE (SELECT count(*) FROM s WHERE s.ld = d0.day) END::BIGINT AS last_day
FROM d AS d0 GROUP BY day"""
    out["weekly_district_price_index"] = f"""WITH n AS ({NORMALIZE_LISTINGS_SQL}),
r AS (SELECT *, CAST(date_trunc('week', snapshot_ts) AS DATE) AS week FROM n WHERE total_area > 0),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id, week ORDER BY snapshot_ts DESC, last_price ASC,
  district ASC NULLS LAST) AS rn FROM r)
SELECT week, district, count(DISTINCT id)::BIGINT AS listings, median(last_price / total_area) AS median_price_per_sqm
FROM ranked WHERE rn = 1 GROUP BY week, district"""
    out["building_price_history"] = f"""WITH n AS ({NORMALIZE_LISTINGS_SQL}),
v AS (SELECT street, house_num, snapshot_ts, id, min(last_price / total_area) AS value FROM n
      WHERE street IS NOT NULL AND house_num IS NOT NULL AND total_area > 0 GROUP BY ALL)
SELECT street, house_num, snapshot_ts, count(*) AS listings, median(value) AS median_price_per_sqm
FROM v GROUP BY street, house_num, snapshot_ts"""
    out["district_supply_flow"] = f"""WITH n AS ({NORMALIZE_LISTINGS_SQL}),
d AS (SELECT DISTINCT id, district, CAST(date_trunc('week', snapshot_ts) AS DATE) AS week FROM n),
w AS (SELECT week, lag(week) OVER (ORDER BY week) AS last_week FROM (SELECT DISTINCT week FROM d)),
u AS (SELECT id, district, week, 1 AS now, 0 AS before FROM d
      UNION ALL SELECT d.id, d.district, w.week, 0, 1 FROM d JOIN w ON w.last_week = d.week),
g AS (SELECT id, district, week, max(now) AS now, max(before) AS before FROM u GROUP BY id, district, week)
SELECT week, district, count(*) FILTER (WHERE before = 0) AS appeared,
  count(*) FILTER (WHERE now = 1 AND before = 1) AS stayed, count(*) FILTER (WHERE now = 0) AS disappeared
FROM g GROUP BY week, district"""
    out["matched_price_index"] = obs + """,
w AS (SELECT id, CAST(date_trunc('week', snapshot_ts) AS DATE) AS week, arg_max(price, snapshot_ts) AS price
      FROM obs WHERE price <> 0 GROUP BY ALL),
c AS (SELECT DISTINCT week FROM w),
l AS (SELECT week, (SELECT max(week) FROM c d WHERE d.week < c.week) AS last_week FROM c),
m AS (SELECT l.week, count(b.id) AS matched, exp(avg(ln(a.price / b.price))) AS change
      FROM l JOIN w a ON a.week = l.week LEFT JOIN w b ON b.week = l.last_week AND b.id = a.id GROUP BY l.week)
SELECT week, matched, change, 100 * (SELECT coalesce(product(e.change), 1) FROM m e WHERE e.week <= m.week) AS price_index FROM m"""
    out["delisting_curve"] = f"""WITH n AS ({NORMALIZE_LISTINGS_SQL}),
t AS (SELECT id, min(snapshot_ts) AS a, max(snapshot_ts) AS b FROM n GROUP BY id),
r AS (SELECT t.id, a, b, min(number_of_rooms) AS k FROM t JOIN n ON n.id = t.id AND n.snapshot_ts = t.b GROUP BY ALL),
s AS (SELECT CASE WHEN k >= 5 THEN '5+' ELSE CAST(k AS VARCHAR) END AS rooms,
        CAST(epoch(b) - epoch(a) AS BIGINT) // 86400 AS days, b < (SELECT max(b) FROM t) AS gone
      FROM r WHERE k >= 1 AND a > (SELECT min(a) FROM t)),
g AS (SELECT rooms, days, count(*) AS delisted FROM s WHERE gone GROUP BY ALL),
h AS (SELECT *, (SELECT count(*) FROM s WHERE s.rooms = g.rooms AND s.days >= g.days) AS at_risk FROM g)
SELECT rooms, days, at_risk, delisted,
  (SELECT product(1 - i.delisted / i.at_risk) FROM h i WHERE i.rooms = h.rooms AND i.days <= h.days) AS share_on_sale FROM h"""
    cols = ", ".join(LISTING_COLUMNS)
    # A version starts where the listing's snapshot before lacks the row, and ends at the first later one that lacks it.
    out["listing_versions"] = f"""WITH n AS ({NORMALIZE_LISTINGS_SQL}),
r AS (SELECT DISTINCT {cols}, snapshot_ts, CAST(row({cols}) AS VARCHAR) AS v FROM n),
s AS (SELECT DISTINCT id, snapshot_ts FROM r),
lacks AS (SELECT DISTINCT r.id, r.v, s.snapshot_ts FROM r JOIN s ON r.id = s.id
          EXCEPT SELECT id, v, snapshot_ts FROM r),
b AS (SELECT id, snapshot_ts, lag(snapshot_ts) OVER (PARTITION BY id ORDER BY snapshot_ts) AS before_ts FROM s),
starts AS (SELECT r.* FROM r JOIN b ON r.id = b.id AND r.snapshot_ts = b.snapshot_ts
           LEFT JOIN r p ON p.id = r.id AND p.v = r.v AND p.snapshot_ts = b.before_ts WHERE p.id IS NULL)
SELECT {", ".join("t." + c for c in LISTING_COLUMNS)}, t.snapshot_ts AS valid_from, min(l.snapshot_ts) AS valid_to
FROM starts t LEFT JOIN lacks l ON l.id = t.id AND l.v = t.v AND l.snapshot_ts > t.snapshot_ts GROUP BY ALL"""
    out["rebuild_listings_from_history"] = f"""WITH n AS ({NORMALIZE_LISTINGS_SQL}),
m AS (SELECT id, max(snapshot_ts) AS s FROM n GROUP BY id)
SELECT DISTINCT n.id, last_price, ceiling_height, year_of_construction, number_of_rooms, floor, living_area,
  total_area, kitchen_area, repair, district, neighborhood, street, house_num, lat, lon, distance_to_center,
  n.snapshot_ts
FROM n JOIN m ON n.id = m.id AND n.snapshot_ts = m.s"""
    return out


HISTORY_SQL = _history_sql()
SNAPSHOT_TURNOVER_SQL = HISTORY_SQL["snapshot_turnover"]
PRICE_CHANGE_EVENTS_SQL = HISTORY_SQL["price_change_events"]
LISTING_TIME_ON_MARKET_SQL = HISTORY_SQL["listing_time_on_market"]
PRICE_DROPS_SQL = HISTORY_SQL["price_drops"]
DAILY_SUPPLY_SQL = HISTORY_SQL["daily_supply"]
WEEKLY_DISTRICT_PRICE_INDEX_SQL = HISTORY_SQL["weekly_district_price_index"]
BUILDING_PRICE_HISTORY_SQL = HISTORY_SQL["building_price_history"]
DISTRICT_SUPPLY_FLOW_SQL = HISTORY_SQL["district_supply_flow"]
MATCHED_PRICE_INDEX_SQL = HISTORY_SQL["matched_price_index"]
DELISTING_CURVE_SQL = HISTORY_SQL["delisting_curve"]
LISTING_VERSIONS_SQL = HISTORY_SQL["listing_versions"]
REBUILD_FROM_HISTORY_SQL =HISTORY_SQL["rebuild_listings_from_history"]
