"""The stored panel follows its inputs, whatever lands when."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from paneldash import jobs
from paneldash.plans import ingest
from paneldash.sources import storage, tracked
from paneldash.sources.tables import load_table

LINES = "file_name string, line_no int, country_name string, country_code string, region string, " \
        "income_group string, year string, value string"
FILES = "file_name string, received_at timestamp, sender string, declared_rows int"


def deliver(spark, folder, lines, registered=(), mode="append"):
    """Store made-up deliveries: lines are (file, line, economy, value), files (name, day)."""
    rows = [(f, n, name, name and name[:1], "North", "High income", "1990", value)
            for f, n, name, value in lines]
    files = [(f, datetime(2023, 1, day), "office", 1) for f, day in registered]
    for name, data, schema in (("gdp_feed", rows, LINES), ("feed_files", files, FILES)):
        if data or not os.path.exists(f"{folder}/{name}.parquet"):
            spark.createDataFrame(data, schema).write.mode(mode).parquet(f"{folder}/{name}.parquet")


@pytest.fixture
def place(tmp_path):
    return str(tmp_path / "tables"), str(tmp_path / "warehouse")


def values(spark, place, withdrawn=()):
    """Values by economy, after comparing the stored panel with one built from scratch."""
    panel = jobs.merge_deliveries(spark, *place)
    files = load_table(spark, place[0], "feed_files").where(~ingest.F.col("file_name").isin(list(withdrawn)))
    want = ingest.build_panel(load_table(spark, place[0], "gdp_feed"), files)
    assert panel.exceptAll(want).count() == 0 and want.exceptAll(panel).count() == 0
    return {r.entity_name: r.value for r in panel.collect()}


def folders(place, kind):
    path = f"{place[1]}/panel/{kind}"
    return sorted(os.listdir(path)) if os.path.isdir(path) else []


def test_small_delivery_writes_little(spark, place):
    deliver(spark, place[0], [("a", n, f"Economy {n}", str(n)) for n in range(1, 200)], [("a", 1)])
    assert len(values(spark, place)) == 199
    deliver(spark, place[0], [("b", 1, "Economy 7", "70"), ("b", 2, "New", "5"), ("b", 3, None, "6")],
            [("b", 2)])
    got = values(spark, place)
    assert got["Economy 7"] == 70 and got["New"] == 5 and got[None] == 6 and len(got) == 201
    assert len(folders(place, "base")) == 1
    change = spark.read.parquet(f"{place[1]}/panel/changes/{folders(place, 'changes')[0]}")
    assert change.count() == 3


def test_changes_are_merged_into_a_new_base(spark, place, monkeypatch):
    monkeypatch.setattr(tracked, "MERGE_PARTS", 2)
    monkeypatch.setattr(tracked, "MERGE_SHARE", 10)
    for day in range(1, 6):
        deliver(spark, place[0], [(f"f{day}", 1, "A", str(day)), (f"f{day}", 2, f"B{day}", "1")],
                [(f"f{day}", day)])
        assert values(spark, place)["A"] == day
    assert len(folders(place, "base")) == 2


def test_late_and_earlier_received_files(spark, place):
    deliver(spark, place[0], [("b", 1, "A", "2"), ("c", 1, "A", "3"), ("c", 2, "C", "4")], [("b", 5)])
    assert values(spark, place) == {"A": 2}
    deliver(spark, place[0], [("a", 1, "A", "1")], [("a", 1)])
    assert values(spark, place) == {"A": 2}  # received earlier, landed later
    deliver(spark, place[0], [], [("c", 7)])
    assert values(spark, place) == {"A": 3, "C": 4}  # registered late
    deliver(spark, place[0], [("c", 3, "A", "9")])
    assert values(spark, place) == {"A": 9, "C": 4}  # late line of a known file


def test_registration_taken_back_or_moved(spark, place):
    deliver(spark, place[0], [("a", 1, "A", "1"), ("b", 1, "A", "2"), ("b", 2, "B", "3")], [("a", 1), ("b", 2)])
    assert values(spark, place) == {"A": 2, "B": 3}
    register = spark.createDataFrame([("a", datetime(2023, 1, 1), "office", 1)], FILES)
    register.write.mode("overwrite").parquet(f"{place[0]}/feed_files.parquet")
    assert values(spark, place) == {"A": 1}
    deliver(spark, place[0], [("c", 1, "A", "5")], [("b", 2), ("c", 3)])
    assert values(spark, place) == {"A": 5, "B": 3}


def test_replaced_feed_is_read_anew(spark, place):
    deliver(spark, place[0], [("a", 1, "A", "1"), ("a", 2, "B", "1")], [("a", 1)])
    assert values(spark, place) == {"A": 1, "B": 1}
    deliver(spark, place[0], [("a", 1, "A", "7")], [("a", 1)], mode="overwrite")
    assert values(spark, place) == {"A": 7}


def test_file_that_lands_while_a_run_starts(spark, place, monkeypatch):
    """It is left out of the run, but not of the next one."""
    deliver(spark, place[0], [("a", 1, "A", "1")], [("a", 1), ("b", 2)])
    listing, landed = storage.list_files, []

    def list_then_land(session, path):
        found = listing(session, path)
        if path.endswith("gdp_feed.parquet") and not landed:
            landed.append(path)
            deliver(spark, place[0], [("b", 1, "B", "2")])
        return found

    monkeypatch.setattr(storage, "list_files", list_then_land)
    first = jobs.merge_deliveries(spark, *place)
    assert [r.entity_name for r in first.collect()] == ["A"]
    assert values(spark, place) == {"A": 1, "B": 2}


def test_overlapping_runs_keep_both_tables(spark, tmp_path, monkeypatch):
    path, write, versions = str(tmp_path / "t"), storage.write_table, []

    def overtaken(df, folder, partition_by=()):
        write(df, folder, partition_by)
        monkeypatch.setattr(storage, "write_table", write)
        versions.append(storage.write_next_version(spark.range(5), path))

    monkeypatch.setattr(storage, "write_table", overtaken)
    versions.append(storage.write_next_version(spark.range(500), path))
    assert [storage.read_version(spark, path, v).count() for v in versions] == [5, 500]


def test_withdrawn_deliveries_give_back_what_they_replaced(spark, place):
    deliver(spark, place[0], [("a", 1, "A", "1"), ("b", 1, "A", "2"), ("c", 1, "A", "3"), ("c", 2, None, "4"),
                              ("a", 2, "D", "8")], [("a", 1), ("b", 2), ("c", 3)])
    assert values(spark, place) == {"A": 3, None: 4, "D": 8}
    files = spark.createDataFrame([("c",), ("c",), ("unknown",)], "file_name string")
    want = [("A", "restored", "c", 3.0, "b", 2.0), (None, "removed", "c", 4.0, None, None)]
    for _ in range(2):
        got = jobs.withdraw_deliveries(spark, place[0], files, place[1])
        assert sorted([(r.entity_name, *r[3:]) for r in got.collect()], key=str) == sorted(want, key=str)
        assert values(spark, place, ["c"]) == {"A": 2, "D": 8}
    deliver(spark, place[0], [("c", 3, "A", "9"), ("d", 1, "E", "1")], [("d", 4)])
    assert values(spark, place, ["c"]) == {"A": 2, "D": 8, "E": 1}


def test_file_changes_add_up(spark, tables_root):
    folder = os.path.join(tables_root, "odd")
    rows = jobs.panel_changes_by_file(spark, folder).collect()
    assert sum(r.added for r in rows) == jobs.panel(spark, folder).count()
    assert len(rows) == load_table(spark, folder, "feed_files").select("file_name").distinct().count()


def test_file_changes_equal_a_replay(spark, place):
    deliver(spark, place[0], [("a", 1, "A", "1"), ("a", 2, "A", "2"), ("a", 3, None, "1"), ("b", 1, "A", "2"),
                              ("c", 1, "A", "3"), ("c", 2, None, "1"), ("c", 2, None, "1"), ("x", 1, "A", "9")],
            [("a", 1), ("b", 2), ("c", 2), ("none", 3)])
    got = {r.file_name: tuple(r)[2:] for r in jobs.panel_changes_by_file(spark, place[0]).collect()}
    assert got == {"a": (2, 0, 0), "b": (0, 0, 1), "c": (0, 1, 1), "none": (0, 0, 0)}


def test_landed_files_keep_awkward_fields(spark, tmp_path):
    """Made-up delivery whose fields hold separators, quotes, backslashes and line breaks."""
    names = ['Semi;colon', 'Quo"te', '"', "Back\\slash\\", "\\\"", "Line\nbreak", "Car\r\nriage\r", " spaced ", "é;\n"]
    text = "Country Name;Country Code;Region;IncomeGroup;Year;Value\n"
    quoted = ['"' + n.replace('"', '""') + '"' for n in names]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "one.csv").write_bytes(
        (text + "".join(f"{n};C;R;G;1990;1,5{k}\n" for k, n in enumerate(quoted))).encode())
    (tmp_path / "in" / "two.csv").write_text(text + "Plain;;NA;;1990;7\nPlain;;NA;;1990;7\n" + text + "Bad;;;;;\n")
    (tmp_path / "in" / "three.csv").write_text(text)
    for _ in range(2):
        got = jobs.load_landed_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        rows = {(r.entity_name, r.entity_code, r.region, r.value) for r in got.collect()}
        assert got.count() == len(names) + 2
        assert rows == {(n, "C", "R", 150.0 + k) for k, n in enumerate(names)} | {("Plain", None, None, 7.0)}
    rejected = storage.read_latest(spark, str(tmp_path / "out" / "landed_quarantine")).collect()
    assert [(r.line_no, r.reason) for r in sorted(rejected, key=lambda r: r.line_no)] == [
        (4, "bad_year"), (5, "bad_year")]
