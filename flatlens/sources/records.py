"""Landed crawl records: JSON Lines snapshot files and the raw-record table.

A landed line carries one flat JSON object of string values.  Parsing
keeps the text exactly as written (only JSON escapes are decoded) and
resolves a key written twice in one object to its last value, as a JSON
reader on the producing side does.  Lines that are not JSON objects, or
have no id, are quarantined with their text and a reason instead of
failing the job.

The raw-record table is Parquet partitioned by snapshot date.  Landing is
idempotent: a line already in the table, identified by its file and line
number, is never written again, so re-running over the same files, or
replaying a streaming micro-batch, adds nothing.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatlens import workspace
from flatlens.schema import RAW_RECORD_SCHEMA, RECORD_KEYS, RECORD_LINE_SCHEMA
from flatlens.sources import versioned

LINE_KEY = ["source_file", "line_no"]
QUARANTINE_SCHEMA = ("source_file string, line_no int, snapshot_ts timestamp_ntz, landed_at timestamp_ntz, "
                     "payload string, reason string")
RAW_COLUMNS = [f.name for f in RAW_RECORD_SCHEMA.fields]


def last_wins(entries: Column) -> Column:
    """Keep, of entries with the same key, only the last one (order preserved)."""
    return F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda x: x["key"] == e["key"]),
    )


def with_object(lines: DataFrame, name: str, fields: list[str] | None = None) -> DataFrame:
    """Add column ``name``: the payload's JSON object, or NULL unless the payload is one object and nothing more.

    The object is a map of variants, or a struct of the texts of ``fields`` if given.  JSON
    parsing alone lets text after the object pass.  So the payload is read as the first element of
    an array that must end with a second one, which holds a hash of the payload: no
    payload can close the array early and still end with its own hash.
    """
    mark = F.xxhash64("payload").cast("string")
    text = F.concat(F.lit('['), F.col("payload"), F.lit(',{"end":"'), mark, F.lit('"}]'))
    if fields is None:
        kind: T.DataType = T.MapType(T.StringType(), T.VariantType())
    else:
        kind = T.StructType([T.StructField(f, T.StringType()) for f in [*fields, "end"]])
    read = lines.withColumn("_read", F.from_json(text, T.ArrayType(kind), {"allowSingleQuotes": "false"}))
    end = F.get("_read", F.lit(1))["end"]
    end = F.try_variant_get(end, "$", "string") if fields is None else end
    whole = (F.size("_read") == 2) & (end == mark)
    return read.withColumn(name, F.when(whole, F.get("_read", F.lit(0)))).drop("_read")


def texts_of(members: Column) -> Column:
    """A map of variants as MAP<STRING,STRING>; a key written twice takes its last value.

    Resolving repeated keys costs a pass over the entries, so it is done
    only for the rare object that has any.
    """
    texts = F.transform(F.map_entries(members), lambda e: F.struct(
        e["key"].alias("key"), F.variant_get(e["value"], "$", "string").alias("value")))
    unique = F.size(F.array_distinct(F.map_keys(members))) == F.size(members)
    return F.map_from_entries(F.when(unique, texts).otherwise(last_wins(texts)))


def only_strings(members: Column) -> Column:
    """Whether all values of a map of variants are strings."""
    kinds = F.transform(F.map_values(members), F.schema_of_variant)
    return F.coalesce(F.forall(kinds, lambda kind: kind == "STRING"), F.lit(False))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per landed line: copies of a line (same file and line number) count once."""
    return lines.dropDuplicates(LINE_KEY)


def parsed_lines(lines: DataFrame, wanted: dict[str, Column] | None = None) -> DataFrame:
    """Distinct lines with their payload parsed into ``fields`` (all keys), NULL when unparsable.

    For a caller that needs little of a line, ``wanted`` names columns to make of ``fields``; the
    result then has only these and the line's key, and nothing else is shuffled.

    ``reason`` says why a line can't be a raw record, and is NULL for one that can.
    Lines are parsed before copies are removed, and ``payload`` is kept only
    for lines that go to quarantine, so the de-duplicating shuffle carries the
    parsed map rather than the text as well.
    """
    step = with_object(lines.select(*LINE_KEY, "snapshot_ts", "landed_at", "payload"), "_members")
    step = step.select(*LINE_KEY, "snapshot_ts", "landed_at", texts_of(F.col("_members")).alias("fields"), "payload",
                       only_strings(F.col("_members")).alias("only_text"))
    reason = (
        F.when(F.col("fields").isNull(), F.lit("bad_json"))
        .when(F.try_element_at("fields", F.lit("id")).isNull(), F.lit("no_id"))
        .when(~F.col("only_text"), F.lit("not_text"))
    )
    step = step.withColumn("reason", reason).drop("only_text")
    step = step.withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload")))
    if wanted is not None:
        step = step.select(*LINE_KEY, *[made.alias(name) for name, made in wanted.items()])
    return distinct_lines(step)


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed lines into raw records and quarantined lines with a reason."""
    fields = F.col("fields")
    records = parsed.where(F.col("reason").isNull()).select(
        "source_file",
        "line_no",
        "snapshot_ts",
        "landed_at",
        *[F.try_element_at(fields, F.lit(k)).alias(k) for k in RECORD_KEYS],
        F.map_filter(fields, lambda k, v: ~k.isin(*RECORD_KEYS)).alias("attrs"),
    )
    quarantine = parsed.where(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "snapshot_ts", "landed_at", "payload", "reason"
    )
    return records, quarantine


def raw_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Landed lines → (raw records, quarantined lines); one row per distinct line in either."""
    return split_parsed(parsed_lines(lines))


def _without_stored(spark: SparkSession, df: DataFrame, paths: dict[str, Column], days: DataFrame) -> DataFrame:
    """Drop the rows whose line key is stored at a path of ``paths``, each of which concerns the rows its condition names.

    A line keeps its snapshot, so only the partitions of the dates in ``days`` are read.
    """
    paths = {path: concerned for path, concerned in paths.items() if versioned.path_exists(spark, path)}
    if not paths:
        return df
    dates = [r[0] for r in days.select(F.to_date("snapshot_ts")).distinct().collect()]  # one per day landed
    known = F.col("dt").isin([d for d in dates if d is not None])
    if None in dates:
        known = known | F.col("dt").isNull()
    for path, concerned in paths.items():
        stored = spark.read.schema("source_file string, line_no int, dt date").parquet(path).where(known)
        stored = stored.select(F.col("source_file").alias("_file"), F.col("line_no").alias("_line"))
        same = (F.col("source_file") == F.col("_file")) & (F.col("line_no") == F.col("_line"))
        df = df.join(stored, same & concerned, "left_anti")
    return df


def _append(df: DataFrame, path: str) -> None:
    df.withColumn("dt", F.to_date("snapshot_ts")).write.mode("append").partitionBy("dt").parquet(path)


def land_lines(spark: SparkSession, lines: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Parse landed lines and append new ones to the raw-record and quarantine tables.

    Both tables are partitioned by snapshot date (``dt``).  Lines already
    landed are skipped, so the call is safe to repeat.  They are dropped right after copies are, which
    has brought the lines together by key: only the keys of stored lines are shuffled for it.
    """
    usable = F.col("reason").isNull()
    new = _without_stored(spark, parsed_lines(lines), {table_path: usable, quarantine_path: ~usable}, lines)
    records, quarantine = split_parsed(workspace.stage(spark, new))
    _append(records, table_path)
    _append(quarantine, quarantine_path)


def read_raw_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The raw-record table written by :func:`land_lines`, without its partition column."""
    schema = T.StructType(RAW_RECORD_SCHEMA.fields + [T.StructField("dt", T.DateType())])
    return spark.read.schema(schema).parquet(table_path).select(*RAW_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The lines :func:`land_lines` could not use: where they came from, their text and the reason."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path)


def write_json_lines(records: DataFrame, path: str, partition_cols: list[str] | None = None) -> None:
    """Write raw records as JSON Lines: one object per record, labels as keys, text unescaped.

    A label named like one of the record's own keys gives way to that key.
    ``partition_cols`` become folders (``name=value``) and stay out of the objects.
    """
    keys = [c for c in RECORD_KEYS if c in records.columns]
    labels = F.coalesce(F.col("attrs"), F.create_map().cast("map<string,string>"))
    obj = F.map_concat(
        F.map_from_arrays(F.array(*[F.lit(k) for k in keys]), F.array(*[F.col(k) for k in keys])),
        F.map_filter(labels, lambda label, _: ~label.isin(*keys)),
    )
    parts = list(partition_cols or [])
    out = records.select(*parts, F.to_json(obj).alias("value"))
    writer = out.write.mode("overwrite")
    if parts:
        writer = writer.partitionBy(*parts)
    writer.text(path)


ARRAY_FILE_SCHEMA = "value string, source_file string, snapshot_ts timestamp_ntz"


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


_DECODER = json.JSONDecoder(parse_constant=_refuse)  # NaN and the infinities, which Python would take
_BETWEEN = re.compile(r"[ \t\n\r]*")


def _element_spans(text: str) -> list[tuple[int, int]] | None:
    """Where the elements of a JSON array start and end in ``text``, or None if it isn't one array."""

    def skip(at: int) -> int:
        return _BETWEEN.match(text, at).end()

    at, spans = skip(0), []
    if text[at:at + 1] != "[":
        return None
    at = skip(at + 1)
    closed = text[at:at + 1] == "]"
    while not closed:
        try:
            _, end = _DECODER.raw_decode(text, at)
        except (ValueError, RecursionError):
            return None
        spans.append((at, end))
        at = skip(end)
        closed = text[at:at + 1] == "]"
        if not closed and text[at:at + 1] != ",":
            return None
        at = at if closed else skip(at + 1)
    return spans if skip(at + 1) == len(text) else None


def _cut_arrays(batches: Iterator[pa.RecordBatch], elements: int = 1000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            text = batch.column("value")[i].as_py() or ""
            spans = _element_spans(text)
            # A file that is no array is one line, number 0, without text.
            lines = [(n + 1, span) for n, span in enumerate(spans)] if spans is not None else [(0, None)]
            for start in range(0, len(lines), elements):
                some = lines[start:start + elements]
                file = [pa.repeat(batch.column(c)[i], len(some)) for c in ("source_file", "snapshot_ts", "landed_at")]
                yield pa.RecordBatch.from_arrays(
                    [file[0], pa.array([n for n, _ in some], pa.int32()), *file[1:],
                     pa.array([span and text[slice(*span)] for _, span in some], pa.string())],
                    RECORD_LINE_SCHEMA.names)


def read_array_files(spark: SparkSession, path: str) -> DataFrame:
    """Snapshot files of one JSON array each, as record lines: an element's exact text is a line's payload.

    Files lie in folders ``source_file=<name>/snapshot_ts=<time>`` under ``path``.  Lines
    count from 1.  A file that is no JSON array gives a single line with number 0 and no
    payload; one without a single byte is passed over.  A task reads whole files, each of
    which must fit in its memory and in 2 GB.
    """
    files = spark.read.schema(ARRAY_FILE_SCHEMA).text(path, wholetext=True)
    landed = F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at")
    return files.select("value", "source_file", "snapshot_ts", landed).mapInArrow(_cut_arrays, RECORD_LINE_SCHEMA)


def land_array_files(spark: SparkSession, path: str, table_path: str, quarantine_path: str) -> None:
    """Append the elements of JSON array files to the raw-record table, as :func:`land_lines` does with lines.

    An element's place in its array, from 1, is its line number.  Elements that are no
    object of strings with an id go to quarantine, and so do whole files that are
    no JSON array (reason ``no_array``).
    """
    lines = workspace.stage(spark, read_array_files(spark, path))
    land_lines(spark, lines.where("line_no > 0"), table_path, quarantine_path)
    bad = lines.where("line_no = 0").withColumn("reason", F.lit("no_array"))
    _append(_without_stored(spark, bad, {quarantine_path: F.lit(True)}, bad), quarantine_path)
