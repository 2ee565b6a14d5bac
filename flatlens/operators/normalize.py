"""Landed raw records → typed, geocoded listing rows, with row-level rejects.

The whole clean-up is one lazy plan: a projection that parses every field
with built-in expressions, one equi-join against the resolved locations,
and a second projection that types and orders the columns.  A record that
cannot become a row is not an error for the job: it gets a verdict and
the reasons, so one bad page never stops a load.

Verdicts, per distinct landed line:

* ``dropped``  the price is exactly the text ``None`` (nothing else is checked);
* ``rejected`` at least one reason applies;
* ``valid``    the record becomes a listing row.

Reasons, in this order: ``bad_json`` (alone); for id, price, rooms, floor,
total and living area ``missing_<field>`` or ``bad_<field>``; for kitchen
area, ceiling height and year ``bad_<field>``; ``no_location`` when every
field parses but the address has no coordinates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlens.functions.cleaning import digits_to_int, parse, strict_int, zero_to_null
from flatlens.functions.geo import build_address, distance_to_point
from flatlens.schema import HOUSING, LISTING_COLUMNS, LISTING_SCHEMA, HousingPreset
from flatlens.sources.records import LINE_KEY, parsed_lines, with_object

_META = ["source_file", "line_no", "snapshot_ts"]


def record_fields(lines: DataFrame, preset: HousingPreset = HOUSING, dedupe: bool = True) -> DataFrame:
    """Distinct landed lines with the raw text of every mapped key (``raw_<column>``).

    Only the keys the cleaning reads are extracted from the JSON (a key
    written twice takes its last value), and copies of a line are removed
    after parsing, so the shuffle carries a few short strings per line
    instead of the whole payload.  ``json_ok`` is false for a line that is
    not a JSON object.  ``dedupe=False`` keeps copies, for streaming plans
    whose later steps are insensitive to them and should hold no per-line state.
    """
    keys = ["id", "last_price", *preset.mapped_labels]
    step = with_object(lines.select(*LINE_KEY, "snapshot_ts", "payload"), "_rec", keys)
    cols = [F.col("_rec").isNotNull().alias("json_ok"), F.col("_rec.id").alias("raw_id"),
            F.col("_rec.last_price").alias("raw_price")]
    cols += [F.col("_rec").getField(r.label).alias(f"raw_{r.column}") for r in preset.fields]
    out = step.select(*LINE_KEY, "snapshot_ts", *cols)
    return out.dropDuplicates(LINE_KEY) if dedupe else out


def parse_fields(raw: DataFrame, preset: HousingPreset = HOUSING) -> DataFrame:
    """Add the parsed value of every mapped field, and the geocoder address, to raw fields."""
    typed = {
        "id": strict_int(F.col("raw_id")).cast("bigint"),
        "last_price": digits_to_int(F.col("raw_price")),
    }
    for rule in preset.fields:
        typed[rule.column] = parse(rule.parser, F.col(f"raw_{rule.column}"))
    step = raw.withColumns(typed)
    addr = build_address(preset.city, [F.col(f"raw_{c}") for c in preset.address_columns])
    return step.withColumn("address", addr)


def _field_reasons(preset: HousingPreset):
    """(reason expression) per checked field, in report order, ignoring location."""
    out = []

    def check(token: str, raw: str, typed: str, required: bool):
        r, t = F.col(raw), F.col(typed)
        if required:
            out.append(F.when(r.isNull(), F.lit(f"missing_{token}")).when(t.isNull(), F.lit(f"bad_{token}")))
        else:
            out.append(F.when(r.isNotNull() & t.isNull(), F.lit(f"bad_{token}")))

    check("id", "raw_id", "id", True)
    check("price", "raw_price", "last_price", True)
    for rule in preset.fields:
        if rule.parser != "text":
            check(rule.reason, f"raw_{rule.column}", rule.column, rule.required)
    return out


def judge_records(lines: DataFrame, locations: DataFrame, preset: HousingPreset = HOUSING,
                  dedupe: bool = True) -> DataFrame:
    """Every distinct landed line with its fields, coordinates, ``status`` and ``reasons``.

    ``locations`` holds (address, lat, lon) with coordinates for usable
    addresses only, one row per address.
    """
    step = parse_fields(record_fields(lines, preset, dedupe), preset)
    field_reasons = F.array_compact(F.array(*_field_reasons(preset)))
    step = step.withColumn("_field_reasons", field_reasons)
    # Every row carries an address (the city prefix is never NULL), so the
    # join key has no NULLs piling into one partition.  Adaptive execution can
    # split an address shared by very many records if ``locations`` is a stored
    # table, but not if it is still to be aggregated.
    joined = step.join(locations.select("address", "lat", "lon"), "address", "left")
    unpriced = F.col("raw_price").eqNullSafe(F.lit(preset.unpriced_text))
    reasons = (
        F.when(~F.col("json_ok"), F.array(F.lit("bad_json")))
        .when(unpriced, F.array().cast("array<string>"))
        .when(F.size("_field_reasons") > 0, F.col("_field_reasons"))
        .when(F.col("lat").isNull() | F.col("lon").isNull(), F.array(F.lit("no_location")))
        .otherwise(F.array().cast("array<string>"))
    )
    status = (
        F.when(F.col("json_ok") & unpriced, F.lit("dropped"))
        .when(F.size(F.col("reasons")) > 0, F.lit("rejected"))
        .otherwise(F.lit("valid"))
    )
    return joined.withColumn("reasons", reasons).withColumn("status", status)


def listing_row(judged: DataFrame, preset: HousingPreset = HOUSING) -> DataFrame:
    """Valid judged records as the seventeen typed listing columns (plus line metadata)."""
    zero_null = {r.column for r in preset.fields if r.zero_is_null}
    out = []
    for f in LISTING_SCHEMA.fields:
        if f.name == "distance_to_center":
            c = distance_to_point(F.col("lat"), F.col("lon"), (preset.centre_lat, preset.centre_lon),
                                  radius_km=preset.earth_radius_km)
        else:
            c = F.col(f.name)
            if f.name in zero_null:
                c = zero_to_null(c)
        out.append(c.cast(f.dataType).alias(f.name))
    return judged.where(F.col("status") == "valid").select(*_META, *out)


def validate_raw_records(lines: DataFrame, locations: DataFrame, preset: HousingPreset = HOUSING) -> DataFrame:
    """Verdict per distinct landed line: (source_file, line_no, id, status, reasons)."""
    return verdicts(judge_records(lines, locations, preset))


def verdicts(judged: DataFrame) -> DataFrame:
    """(source_file, line_no, id, status, reasons) of judged lines."""
    return judged.select("source_file", "line_no", F.col("raw_id").alias("id"), "status", "reasons")


def normalize_with_rejects(lines: DataFrame, locations: DataFrame,
                           preset: HousingPreset = HOUSING) -> tuple[DataFrame, DataFrame]:
    """(listing rows with line metadata, rejected lines with their place, id text and reasons).

    Unpriced records are dropped silently and appear in neither output.
    """
    return split_judged(judge_records(lines, locations, preset), preset)


def split_judged(judged: DataFrame, preset: HousingPreset = HOUSING) -> tuple[DataFrame, DataFrame]:
    """(listing rows, rejected lines with their id text and reasons) of judged lines."""
    rows = listing_row(judged, preset)
    rejects = judged.where(F.col("status") == "rejected").select(*_META, F.col("raw_id").alias("id"), "reasons")
    return rows, rejects


def normalize_listings(lines: DataFrame, locations: DataFrame, preset: HousingPreset = HOUSING) -> DataFrame:
    """Listing rows (line metadata + seventeen columns) of the valid landed lines."""
    return normalize_with_rejects(lines, locations, preset)[0]


def conform_schema(df: DataFrame) -> DataFrame:
    """The seventeen listing columns, by name, cast to the table's types, in table order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LISTING_SCHEMA.fields])


def candidate_addresses(lines: DataFrame, preset: HousingPreset = HOUSING) -> DataFrame:
    """Lines that would be valid if location were ignored, with their address."""
    step = parse_fields(record_fields(lines, preset), preset)
    step = step.withColumn("_r", F.array_compact(F.array(*_field_reasons(preset))))
    unpriced = F.col("raw_price").eqNullSafe(F.lit(preset.unpriced_text))
    return step.where(F.col("json_ok") & ~unpriced & (F.size("_r") == 0)).select(
        "source_file", "line_no", "address"
    )


def addresses_to_geocode(lines: DataFrame, resolved: DataFrame, preset: HousingPreset = HOUSING) -> DataFrame:
    """Addresses of otherwise valid lines that have no coordinates: (address, records, last_error)."""
    counts = candidate_addresses(lines, preset).groupBy("address").agg(F.count(F.lit(1)).alias("records"))
    return (
        counts.join(resolved.select("address", "lat", "error"), "address", "left")
        .where(F.col("lat").isNull())
        .select("address", "records", F.col("error").alias("last_error"))
    )


def field_parse_failures(lines: DataFrame, preset: HousingPreset = HOUSING) -> DataFrame:
    """Per mapped numeric key: lines carrying it, failing to parse it, or holding zero."""
    step = parse_fields(record_fields(lines, preset), preset).where(F.col("json_ok"))
    specs = [("id", "raw_id", "id"), ("last_price", "raw_price", "last_price")]
    specs += [(r.label, f"raw_{r.column}", r.column) for r in preset.fields if r.parser != "text"]
    aggs = []
    for i, (_, raw, typed) in enumerate(specs):
        r, t = F.col(raw), F.col(typed)
        failed = r.isNotNull() & t.isNull()
        if raw == "raw_price":
            failed = failed & ~r.eqNullSafe(F.lit(preset.unpriced_text))
        aggs += [
            F.count(r).alias(f"p{i}"),
            F.count(F.when(failed, 1)).alias(f"f{i}"),
            F.count(F.when(t == 0, 1)).alias(f"z{i}"),
        ]
    totals = step.agg(*aggs)
    stack = ", ".join(f"'{label}', p{i}, f{i}, z{i}" for i, (label, _, _) in enumerate(specs))
    return totals.selectExpr(f"stack({len(specs)}, {stack}) as (label, present, failed, zeros)")


def label_inventory(lines: DataFrame, preset: HousingPreset = HOUSING) -> DataFrame:
    """Every page label seen in landed records: lines, distinct listing ids, whether it is mapped."""
    parsed = parsed_lines(lines, {"id": F.try_element_at("fields", F.lit("id")), "labels": F.map_keys("fields")})
    keys = parsed.select("id", F.explode("labels").alias("label")).where(
        ~F.col("label").isin("id", "last_price", "fingerprint"))
    return keys.groupBy("label").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("id").alias("listings")
    ).withColumn("mapped", F.col("label").isin(*preset.mapped_labels))


LISTING_COLUMNS_SQL = ", ".join(LISTING_COLUMNS)


# Reference SQL for DuckDB over ``listing_records`` and ``geocode_responses``.
# It restates the cleaning rules independently of the Spark expressions.
def _duck_sql() -> tuple[str, str, str, str]:
    from flatlens.operators.geocode import RESOLVE_GEOCODES_SQL

    ws = r"[\s\p{Z}]"

    def trim(x):
        return f"regexp_replace({x}, '^{ws}+|{ws}+$', '', 'g')"

    def strict(x):
        return f"CASE WHEN regexp_full_match({trim(x)}, '[+-]?[0-9]+') THEN TRY_CAST({trim(x)} AS INTEGER) END"

    def digits(x):
        return f"TRY_CAST(NULLIF(regexp_replace({x}, '[^0-9]', '', 'g'), '') AS INTEGER)"

    def first_int(x):
        return f"TRY_CAST(NULLIF(regexp_extract({x}, '[0-9]+', 0), '') AS INTEGER)"

    def first_dec(x):
        d = f"regexp_extract({x}, '[0-9.]+', 0)"
        return (f"CASE WHEN regexp_full_match({d}, '[0-9]*[.]?[0-9]*') AND regexp_matches({d}, '[0-9]') "
                f"THEN TRY_CAST({d} AS DOUBLE) END")

    def key(label):
        return f"json_extract_string(payload, '$.\"{label}\"')"

    labels = {r.column: r.label for r in HOUSING.fields}
    raw = [f"{key('id')} AS r_id", f"{key('last_price')} AS r_price"]
    raw += [f"{key(labels[c])} AS r_{c}" for c in labels]
    typed = {
        "id": strict("r_id"), "last_price": digits("r_price"),
        "number_of_rooms": strict("r_number_of_rooms"), "floor": first_int("r_floor"),
        "total_area": first_dec("r_total_area"), "living_area": first_dec("r_living_area"),
        "kitchen_area": first_dec("r_kitchen_area"), "ceiling_height": first_dec("r_ceiling_height"),
        "year_of_construction": strict("r_year_of_construction"),
    }
    for c in ("repair", "district", "neighborhood", "street", "house_num"):
        typed[c] = f"r_{c}"
    checks = [("id", "id", True), ("price", "last_price", True), ("rooms", "number_of_rooms", True),
              ("floor", "floor", True), ("total_area", "total_area", True), ("living_area", "living_area", True),
              ("kitchen_area", "kitchen_area", False), ("ceiling_height", "ceiling_height", False),
              ("year", "year_of_construction", False)]
    reason_items = []
    for token, col, required in checks:
        rc = "r_price" if col == "last_price" else f"r_{col}"
        if required:
            reason_items.append(f"CASE WHEN {rc} IS NULL THEN 'missing_{token}' WHEN {col} IS NULL THEN 'bad_{token}' END")
        else:
            reason_items.append(f"CASE WHEN {rc} IS NOT NULL AND {col} IS NULL THEN 'bad_{token}' END")
    field_reasons = "list_filter([" + ", ".join(reason_items) + "], lambda x: x IS NOT NULL)"
    base = f"""
WITH lines AS (
  SELECT DISTINCT ON (source_file, line_no) source_file, line_no, snapshot_ts, payload FROM listing_records
), j AS (
  SELECT *, coalesce(try(json_valid(payload)), false) AND try(json_type(payload)) = 'OBJECT' AS is_obj FROM lines
), r AS (
  SELECT source_file, line_no, snapshot_ts, is_obj,
    {", ".join(f"CASE WHEN is_obj THEN {x.split(' AS ')[0]} END AS {x.split(' AS ')[1]}" for x in raw)}
  FROM j
), t AS (
  SELECT *, {", ".join(f"{v} AS {k}" for k, v in typed.items())},
    'Минск, ' || concat_ws(', ', r_district, r_street, r_neighborhood, r_house_num) AS address
  FROM r
), loc AS ({RESOLVE_GEOCODES_SQL}), v AS (
  SELECT t.*, loc.lat, loc.lon, {field_reasons} AS fr FROM t LEFT JOIN loc USING (address)
), judged AS (
  SELECT *,
    CASE WHEN NOT is_obj THEN ['bad_json']
         WHEN r_price IS NOT DISTINCT FROM 'None' THEN []::VARCHAR[]
         WHEN len(fr) > 0 THEN fr
         WHEN lat IS NULL OR lon IS NULL THEN ['no_location']
         ELSE []::VARCHAR[] END AS reasons
  FROM v
)"""
    validate = base + """
SELECT source_file, line_no, r_id AS id,
  CASE WHEN is_obj AND r_price IS NOT DISTINCT FROM 'None' THEN 'dropped'
       WHEN len(reasons) > 0 THEN 'rejected' ELSE 'valid' END AS status,
  reasons
FROM judged"""
    normalized = base + """
SELECT source_file, line_no, snapshot_ts, CAST(id AS BIGINT) AS id, last_price,
  CASE WHEN ceiling_height <> 0 THEN ceiling_height END AS ceiling_height,
  CASE WHEN year_of_construction <> 0 THEN year_of_construction END AS year_of_construction,
  number_of_rooms, floor, living_area, total_area,
  CASE WHEN kitchen_area <> 0 THEN kitchen_area END AS kitchen_area,
  repair, district, neighborhood, street, house_num, lat, lon,
  round(2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin(radians(53.902627 - lat) / 2), 2)
    + cos(radians(lat)) * cos(radians(53.902627)) * pow(sin(radians(27.561216 - lon) / 2), 2)))), 3)
    AS distance_to_center
FROM judged
WHERE is_obj AND r_price IS DISTINCT FROM 'None' AND len(reasons) = 0"""
    numeric = [("id", "r_id", "id"), ("last_price", "r_price", "last_price")]
    numeric += [(r.label, f"r_{r.column}", r.column) for r in HOUSING.fields if r.parser != "text"]
    per_key = []
    for label, rc, col in numeric:
        failed = f"{rc} IS NOT NULL AND {col} IS NULL"
        if col == "last_price":
            failed += f" AND {rc} <> 'None'"
        per_key.append(
            f"SELECT '{label}' AS label, COUNT({rc}) AS present, COUNT(*) FILTER (WHERE {failed}) AS failed, "
            f"COUNT(*) FILTER (WHERE {col} = 0) AS zeros FROM judged WHERE is_obj"
        )
    failures = base + "\n" + "\nUNION ALL\n".join(per_key)
    addresses = base + """
, candidates AS (
  SELECT address FROM judged
  WHERE is_obj AND r_price IS DISTINCT FROM 'None' AND len(fr) = 0 AND (lat IS NULL OR lon IS NULL)
)
SELECT c.address, COUNT(*) AS records, MAX(loc.error) AS last_error
FROM candidates c LEFT JOIN loc USING (address)
GROUP BY c.address"""
    return validate, normalized, failures, addresses


(VALIDATE_RAW_RECORDS_SQL, NORMALIZE_LISTINGS_SQL,
 FIELD_PARSE_FAILURES_SQL, ADDRESSES_TO_GEOCODE_SQL) = _duck_sql()


def _label_inventory_sql(preset: HousingPreset = HOUSING) -> str:
    mapped = ", ".join("'" + label + "'" for label in preset.mapped_labels)
    return f"""
WITH lines AS (
    SELECT DISTINCT ON (source_file, line_no) source_file, line_no, payload FROM listing_records
), objects AS (
    SELECT source_file, line_no, payload FROM lines
    WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
), keyed AS (
    SELECT DISTINCT source_file, line_no, unnest(json_keys(payload)) AS label,
           json_extract_string(payload, '$.id') AS id
    FROM objects
)
SELECT label, COUNT(*) AS lines, COUNT(DISTINCT id) AS listings, label IN ({mapped}) AS mapped
FROM keyed
WHERE label NOT IN ('id', 'last_price', 'fingerprint')
GROUP BY label"""


# Reference SQL for DuckDB: keys of the distinct JSON-object lines, counted per label.
LABEL_INVENTORY_SQL = _label_inventory_sql()
