"""Strict JSON classification against a plain-Python brute force."""

import json
import os

import pyarrow.parquet as pq
import pytest

from donata.sources.json_lines import RECORD_FIELDS, parse_landed_lines, read_json_declared, read_json_files

_TYPES = {
    "id": lambda v: isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63,
    "amount": lambda v: isinstance(v, (int, float)) and not isinstance(v, bool),
}


def _reject(token):
    raise ValueError(token)


def brute_force(line: str):
    """(status, fields) by the rules, using Python's json module."""
    if line.strip() == "":
        return "blank", None
    try:
        obj = json.loads(line, parse_constant=_reject)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    fields, bad = {}, False
    for name, _ in RECORD_FIELDS:
        v = obj.get(name)
        ok = v is None or _TYPES.get(name, lambda x: isinstance(x, str))(v)
        bad = bad or not ok
        fields[name] = float(v) if ok and name == "amount" and v is not None else (v if ok else None)
    return ("bad_type" if bad else "valid"), fields


# Made-up lines covering each way a line can fail.
EDGE_LINES = [
    '{"id": 1, "amount": 45.00, "charityName": "x"}',
    "{'id': 1}",
    '{"id": 1} x',
    '{"id":1}]',
    '{"id":1},0]',
    '{"id": "12"}',
    '{"id": 1.0}',
    '{"id": 1e2}',
    '[1, 2]',
    '"text"',
    '{"amount": NaN}',
    ' {"id": 12345678901234567890} ',
    '{"charityName": 5}',
    '{"x": {"y": [1, 2]}, "id": 3}',
    '{"id": null, "amount": null}',
    '{"id": 1,}',
    '{"id": true}',
    '{"id": 01}',
    '{"amount": "45.00", "id": 7, "charityName": "a b "}',
    '{"amount": 10, "id": -3, "note": "' + "n" * 5000 + '"}',
    "{}",
    "   ",
    "\t",
    "",
    '{"dateCompleted": "2025-01-01", "donorFirstName": "Zoë", "donorLastName": null}',
    '{"id": 1, "id": 2, "charityName": "x"}',
    '{"note": 1, "note": {"a": 1, "a": 2}, "id": 3, "amount": 4.5}',
    '{"id": 1, "id": "x"}',
    '{"id": 1, "id": 2} x',
    '{"id": 1, "id": 02}',
]


def _landing(spark, lines):
    rows = [("b", "k", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "bucket string, object_key string, line_no long, line string")


def _check(spark, lines):
    got = parse_landed_lines(_landing(spark, lines)).orderBy("line_no").collect()
    for row, line in zip(got, lines):
        status, fields = brute_force(line)
        assert row["status"] == status, line
        if status in ("valid", "bad_type"):
            assert {n: row[n] for n, _ in RECORD_FIELDS} == fields, line


def test_edge_lines(spark):
    _check(spark, EDGE_LINES)


def test_landed_lines_of_odd_table(spark, odd_dir):
    table = pq.read_table(os.path.join(odd_dir, "donation_json.parquet"), columns=["line"])
    _check(spark, table["line"].to_pylist())


def test_declared_read_keeps_bad_lines_visible(spark):
    rows = read_json_declared(_landing(spark, EDGE_LINES)).orderBy("line_no").collect()
    assert len(rows) == len([x for x in EDGE_LINES if x.strip()])
    by_line = {r["line_no"]: r for r in rows}
    cut = by_line[2]
    assert cut["_corrupt_record"] == "{'id': 1}" and cut["id"] is None
    wrong = by_line[19]
    assert wrong["amount"] is None and wrong["id"] == 7 and wrong["charityName"] == "a b "
    assert wrong["_corrupt_record"] == EDGE_LINES[18]
    assert by_line[1]["_corrupt_record"] is None and by_line[1]["amount"] == 45.0


@pytest.mark.parametrize(
    "line",
    [
        '{"id": 1} {"id": 2}',
        '{"id": 1}, {"id": 2}',
        # Made up to close the wrapping array with the parser's own marker text.
        '{"id": 1},"donata:end-of-line"],["x"',
        '{"id": 1},"donata:line-end-check"],["x"',
    ],
)
def test_two_values_on_one_line_are_not_json(spark, line):
    (row,) = parse_landed_lines(_landing(spark, [line])).collect()
    assert row["status"] == "not_json"


def test_file_reader_strict_and_lenient(spark, scratch):
    import os as _os

    path = _os.path.join(scratch, "lines.jsonl")
    with open(path, "w", encoding="utf-8") as fh:
        # Made-up lines: one valid, one with single quotes, one cut off.
        fh.write('{"id": 1, "amount": 2.5}\n{\'id\': 2, \'amount\': 3}\n{"id": 3, "amo\n')
    strict = {r.id: r._corrupt_record for r in read_json_files(spark, path).select("id", "_corrupt_record").collect()}
    assert strict[1] is None and list(strict.values()).count(None) == 1
    lenient = [r._corrupt_record for r in read_json_files(spark, path, strict=False).select("id", "_corrupt_record").collect()]
    assert lenient.count(None) == 2


def test_marker_text_inside_a_value_is_still_valid(spark):
    # Made-up record whose note happens to hold the parser's marker text.
    line = '{"id": 5, "note": "donata:end-of-line"}'
    (row,) = parse_landed_lines(_landing(spark, [line])).collect()
    assert row["status"] == "valid" and row["id"] == 5


def test_objects_by_bucket_and_key(spark, scratch):
    import os as _os

    from donata.sources.json_lines import object_uris, read_json_objects

    assert object_uris("giving", ["donations/a.jsonl"]) == ["s3a://giving/donations/a.jsonl"]
    bucket = _os.path.join(scratch, "bucket")
    _os.makedirs(_os.path.join(bucket, "donations"))
    for name, ids in (("a.jsonl", [1, 2]), ("b.jsonl", [3])):
        with open(_os.path.join(bucket, "donations", name), "w", encoding="utf-8") as fh:
            fh.writelines(f'{{"id": {i}, "amount": 1.5}}\n' for i in ids)
    one = read_json_objects(spark, bucket, ["donations/a.jsonl"], scheme="file")
    assert sorted(r.id for r in one.collect()) == [1, 2]
    every = read_json_objects(spark, bucket, ["donations/*.jsonl"], scheme="file")
    assert every.count() == 3
