"""Landing record lines: every distinct line ends up parsed or quarantined, once, also on reruns."""

from __future__ import annotations

from datetime import datetime

import duckdb
import pytest

from flatlens import workspace
from flatlens.operators import normalize, sketches
from flatlens.plans import ingest
from flatlens.sources import records

LINE_SCHEMA = "source_file STRING, line_no INT, snapshot_ts TIMESTAMP_NTZ, landed_at TIMESTAMP_NTZ, payload STRING"
SNAP = datetime(2024, 3, 1, 6)
LANDED = datetime(2024, 3, 1, 7)


def _land(spark, lines, folder):
    table, quarantine = f"{folder}/raw", f"{folder}/quarantine"
    records.land_lines(spark, lines, table, quarantine)
    return records.read_raw_table(spark, table), records.read_quarantine(spark, quarantine)


def test_odd_lines_are_parsed_or_quarantined_with_a_reason(spark, tmp_path):
    # Made-up record lines: a good one with an escaped character, a copy of it,
    # broken JSON, a JSON array, and objects without an id or with a null id.
    good = '{"id": "7", "last_price": "85 000", "fingerprint": "7-85 000", "Улица": "Main \\u0026 Co ", "Ремонт": ""}'
    lines = [
        ("a.jsonl", 1, SNAP, LANDED, good),
        ("a.jsonl", 1, SNAP, LANDED, good),
        ("a.jsonl", 2, SNAP, LANDED, '{"id": "8", '),
        ("a.jsonl", 3, SNAP, LANDED, '["id", "9"]'),
        ("a.jsonl", 4, SNAP, LANDED, '{"last_price": "1"}'),
        ("b.jsonl", 1, SNAP, LANDED, '{"id": null, "Улица": "x"}'),
    ]
    raw, quarantined = _land(spark, spark.createDataFrame(lines, LINE_SCHEMA), str(tmp_path))
    got = [(r["source_file"], r["line_no"], r["id"], r["last_price"], r["fingerprint"], dict(r["attrs"]))
           for r in raw.collect()]
    assert got == [("a.jsonl", 1, "7", "85 000", "7-85 000", {"Улица": "Main & Co ", "Ремонт": ""})]
    reasons = sorted((r["source_file"], r["line_no"], r["reason"]) for r in quarantined.collect())
    assert reasons == [("a.jsonl", 2, "bad_json"), ("a.jsonl", 3, "bad_json"),
                       ("a.jsonl", 4, "no_id"), ("b.jsonl", 1, "no_id")]


@pytest.mark.parametrize("subset", ["sf0.01", "odd"])
def test_landing_twice_keeps_every_distinct_line_once(spark, data_dir, subset, tmp_path):
    folder = f"{data_dir}/{subset}"
    lines = spark.read.parquet(f"{folder}/listing_records.parquet")
    _land(spark, lines, str(tmp_path))
    raw, quarantined = _land(spark, lines, str(tmp_path))
    keys = [(r["source_file"], r["line_no"]) for r in raw.select(*records.LINE_KEY).collect()]
    bad = [(r["source_file"], r["line_no"]) for r in quarantined.select(*records.LINE_KEY).collect()]
    distinct = duckdb.sql(
        f"SELECT DISTINCT source_file, line_no FROM read_parquet('{folder}/listing_records.parquet')"
    ).fetchall()
    assert len(keys) == len(set(keys)) and len(bad) == len(set(bad))
    assert not set(keys) & set(bad)
    assert set(keys) | set(bad) == set(distinct)


def test_batches_without_bad_or_without_good_lines_land_one_after_another(spark, tmp_path):
    # Made-up record lines.
    batches = [[("a.jsonl", 1, '{"id": "1"}')], [("b.jsonl", 1, '{"id": "2"}')], [("c.jsonl", 1, "{")],
               [("c.jsonl", 1, "{"), ("a.jsonl", 1, '{"id": "1"}')]]
    for lines in batches:
        rows = [(f, n, SNAP, LANDED, p) for f, n, p in lines]
        raw, quarantined = _land(spark, spark.createDataFrame(rows, LINE_SCHEMA), str(tmp_path))
    assert sorted(r["id"] for r in raw.collect()) == ["1", "2"]
    assert [r["payload"] for r in quarantined.collect()] == ["{"]


def test_stored_lines_are_dropped_before_the_batch_is_written(spark, tmp_path, monkeypatch):
    written, stage = [], workspace.stage
    monkeypatch.setattr(workspace, "stage", lambda *args: written.append(stage(*args)) or written[-1])
    # Made-up record lines.
    first = [("a.jsonl", 1, SNAP, LANDED, '{"id": "1"}'), ("a.jsonl", 2, SNAP, LANDED, "{")]
    for lines in (first, [*first, ("a.jsonl", 3, SNAP, LANDED, '{"id": "3"}')]):
        _land(spark, spark.createDataFrame(lines, LINE_SCHEMA), str(tmp_path))
    assert [sorted(r["line_no"] for r in df.collect()) for df in written] == [[1, 2], [3]]


def test_lines_without_a_key_and_lines_that_turn_good_land_again(spark, tmp_path):
    # Made-up record lines: without a number, without a file, without a snapshot, and one that is bad at first.
    odd = [("a.jsonl", None, SNAP, LANDED, '{"id": "1"}'), (None, 2, SNAP, LANDED, "{"), ("a.jsonl", 3, None, LANDED, '{"id": "3"}')]
    for payload in ("{", '{"id": "4"}'):
        lines = [*odd, ("a.jsonl", 4, SNAP, LANDED, payload)]
        raw, quarantined = _land(spark, spark.createDataFrame(lines, LINE_SCHEMA), str(tmp_path))
    assert sorted(r["id"] for r in raw.collect()) == ["1", "1", "3", "4"]
    assert sorted(r["line_no"] for r in quarantined.collect()) == [2, 2, 4]


def test_only_single_objects_of_strings_land(spark, tmp_path):
    # Made-up record lines: numbers, nested values, nulls, and text after the object.
    bad = {'{"id": 7}': "not_text", '{"id": "9", "a": {"b": "1"}}': "not_text", '{"id": "9", "a": null}': "not_text",
           '{"id": "9"} junk': "bad_json", '{"id": "9"}{"id": "8"}': "bad_json", '{"id":"1"}]': "bad_json",
           '{"id":"2"}] junk': "bad_json", '{"id":"5"}],[1': "bad_json", '{"id":"6"},{"end":"1"}],[': "bad_json",
           "{'id': '7'}": "bad_json", "null": "bad_json", "": "bad_json"}
    rows = [("a.jsonl", i, SNAP, LANDED, p) for i, p in enumerate([*bad, '{"id": "5"}'])]
    raw, quarantined = _land(spark, spark.createDataFrame(rows, LINE_SCHEMA), str(tmp_path))
    assert [r["id"] for r in raw.collect()] == ["5"]
    assert {r["payload"]: r["reason"] for r in quarantined.collect()} == bad


def test_cleaning_rejects_what_landing_quarantines(spark):
    # Made-up record lines with text after the object, as the last line of an array file has it.
    lines = ['{"id":"1"}]', '{"id":"2"}] junk', '{"id":"5"}],[1']
    df = spark.createDataFrame([("a.jsonl", i, SNAP, LANDED, p) for i, p in enumerate(lines)], LINE_SCHEMA)
    places = spark.createDataFrame([], "address string, lat double, lon double")
    verdicts = normalize.validate_raw_records(df, places).collect()
    assert [(r["id"], r["status"], r["reasons"]) for r in verdicts] == [(None, "rejected", ["bad_json"])] * 3
    assert sketches.heavy_ids(df).collect() == []


def test_label_inventory_shuffles_labels_without_their_values(spark):
    # Made-up record lines: a copy, lines without a number that count as one, an object without an id, a repeated label.
    lines = [("a.jsonl", 1, '{"id": "1", "Ремонт": "x", "new": "y"}'), ("a.jsonl", 1, '{"id": "1", "Ремонт": "x", "new": "y"}'),
             ("a.jsonl", None, '{"id": "1", "new": "y"}'), ("a.jsonl", None, '{"id": "1", "new": "y"}'),
             (None, 3, '{"new": "y", "new": "z"}'), ("a.jsonl", 4, '{"id": "2", "Ремонт": null}'), ("a.jsonl", 5, '{"id": "3"'),
             ("a.jsonl", 6, None), ("a.jsonl", 7, "{}")]
    df = spark.createDataFrame([(f, n, SNAP, LANDED, p) for f, n, p in lines], LINE_SCHEMA)
    found = normalize.label_inventory(df)
    assert sorted(tuple(r) for r in found.collect()) == [("new", 3, 1, False), ("Ремонт", 2, 2, True)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "first(labels" in plan and "first(fields" not in plan


def _write_array_files(folder, files):
    for name, text in files.items():
        place = folder / f"source_file={name}" / "snapshot_ts=2024-03-01 06%3A00%3A00"
        place.mkdir(parents=True)
        (place / "snapshot.json").write_text(text, encoding="utf-8")


def test_array_files_land_element_by_element(spark, tmp_path):
    # Made-up snapshot files: a good one with odd elements between good ones, an empty array, and no arrays.
    good = ['{"id": "1",\n "Ремонт": "a, ] \\" }, {"}', '7', '{"id": "2", "last_price": "None", "x": "\\u0041 "}',
            '{"id": 3}', '{"a": "b"}', '"{\\"id\\": \\"4\\"}"', '[{"id": "5"}]', '{"id": "1", "id": "6"}', '{"id": "2"}']
    files = {"good": " [" + " ,\n".join(good) + "]\n", "empty": "[ ]", "object": '{"id": "8"}', "cut": '[{"id": "9"}, {"id"',
             "lines": '{"id": "8"}\n{"id": "9"}', "more": '[{"id": "8"}] [', "comma": '[{"id": "8"},]', "blank": " ",
             "constant": '[{"id": "8"}, NaN]', "deep": "[" * 100_000}
    _write_array_files(tmp_path / "files", files)
    for _ in range(2):  # landing again adds nothing
        got = ingest.import_snapshot_arrays(spark, str(tmp_path / "files"), str(tmp_path / "raw"), str(tmp_path / "bad"))
    rows = sorted((r["source_file"], r["pos"], r["id"], r["last_price"], dict(r["attrs"])) for r in got.collect())
    assert rows == [("good", 0, "1", None, {"Ремонт": 'a, ] " }, {'}), ("good", 2, "2", "None", {"x": "A "}),
                    ("good", 7, "6", None, {}), ("good", 8, "2", None, {})]
    assert {r["snapshot_ts"] for r in got.collect()} == {SNAP}
    bad = sorted((r["source_file"], r["line_no"], r["payload"], r["reason"])
                 for r in records.read_quarantine(spark, str(tmp_path / "bad")).collect())
    places = {1: "bad_json", 3: "not_text", 4: "no_id", 5: "bad_json", 6: "bad_json"}
    assert bad == sorted([("good", i + 1, good[i], reason) for i, reason in places.items()] + [
        (name, 0, None, "no_array") for name in files if name not in ("good", "empty")])
