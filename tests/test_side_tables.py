"""Side tables come back from their files exactly as they were.  All records are made up."""

import csv
import io
import json
import uuid

import pytest

from shelfwatch import jobs
from shelfwatch.session import shared_dir
from shelfwatch.sources.readers import scan_csv_dimension, scan_json_records
from shelfwatch.sources.schemas import BRANCHES, CHILDREN
from shelfwatch.sources.sinks import TableStore

TEXTS = ["plain", " spaced ", "", None, 'a "quoted", b', "two\nlines", "carriage\r\nreturn", '"', '""', ",", "back\\slash\\",
         "Łódź 東京  ", "#no comment", "2015-1-2", "007", "null", "{}", "}\n{"]


def csv_text(rows, columns):
    """Quotes every value but NULL, which is nothing at all."""
    out = io.StringIO()
    out.write(",".join(columns) + "\n")
    for row in rows:
        out.write(",".join("" if v is None else '"' + v.replace('"', '""') + '"' for v in row) + "\n")
    return out.getvalue()


def test_branch_list_values_are_exact(spark, tmp_path):
    rows = [(f"b{n}", t, TEXTS[-n], t) for n, t in enumerate(TEXTS)]
    path = tmp_path / "branches.csv"
    path.write_bytes(csv_text(rows, BRANCHES.names).encode())
    assert sorted(tuple(r) for r in scan_csv_dimension(spark, str(path)).collect()) == sorted(rows)
    turned = [tuple(reversed(r)) for r in rows]
    path.write_bytes(csv_text(turned, list(reversed(BRANCHES.names))).encode())
    assert sorted(tuple(r) for r in scan_csv_dimension(spark, str(path)).collect()) == sorted(rows)


def test_minimal_quoting_is_read_too(spark, tmp_path):
    rows = [["b1", 'The "Old" Mill, North', "Two\nLines", "x"], ["b2", "Plain", "P", "y"]]
    with open(tmp_path / "branches.csv", "w", newline="") as f:
        csv.writer(f, lineterminator="\n").writerows([BRANCHES.names, *rows])
    assert [list(r) for r in scan_csv_dimension(spark, str(tmp_path / "branches.csv")).collect()] == rows


@pytest.mark.parametrize("whole_bytes", [10_000, 60])
def test_json_values_are_exact_in_any_layout(spark, tmp_path, whole_bytes):
    """With the lower limit, files of several lines are read by line."""
    records = [{"child_id": f"c{n}", "parish": t, "date_of_birth": TEXTS[-n]} for n, t in enumerate(TEXTS)]
    lines = [json.dumps(r, ensure_ascii=n % 2 == 0) for n, r in enumerate(records)]
    (tmp_path / "many.json").write_text("\n".join(lines[:12]) + "\n\n", encoding="utf-8")
    (tmp_path / "one.json").write_text(lines[12], encoding="utf-8")
    rest = records[13:]
    if whole_bytes > 60:
        (tmp_path / "pretty.json").write_text(json.dumps(rest.pop(), indent=2))
        (tmp_path / "turned.json").write_text(json.dumps(dict(reversed(rest.pop().items()))))
    (tmp_path / "rest.json").write_text("".join(json.dumps(r) + "\r\n" for r in rest))
    found = sorted(tuple(r) for r in scan_json_records(spark, str(tmp_path), CHILDREN, whole_bytes).collect())
    assert found == sorted(tuple(r.values()) for r in records)


def test_a_damaged_record_fails_the_load(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"child_id": "c1", "parish": }')
    with pytest.raises(Exception, match="(?i)malformed"):
        scan_json_records(spark, str(tmp_path), CHILDREN).collect()


def test_loading_replaces_the_stored_tables(spark, tmp_path):
    store_dir = f"{shared_dir(spark)}/tests/side/{uuid.uuid4().hex}"
    for load, child in enumerate(["c1", "c2"]):
        folder = tmp_path / str(load)
        for name, record in (("children_dim", {"child_id": child}), ("monthly_honorees", {"child_id": child, "score_month": "2024-01-01"})):
            (folder / f"{name}.json").mkdir(parents=True)
            (folder / f"{name}.json" / "r.json").write_text(json.dumps(record))
        (folder / "dim_branches.csv").write_text("branch_id,branch_name,parish,county\nb1,Mill,North,\n")
        rows = jobs.load_source_files(spark, str(folder), store_dir).collect()
    assert sorted((r.source, r.child_id, r.branch_id) for r in rows) == [
        ("children_dim", "c2", None), ("dim_branches", None, "b1"), ("monthly_honorees", "c2", None)]
    assert [r.child_id for r in TableStore(spark, store_dir).read("bronze", "children_dim").collect()] == ["c2"]
