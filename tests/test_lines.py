"""Strict line parsing, validation and ingest, against a Python model of the format."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tessera import jobs
from tessera.sources.points import read_points_strict, read_point_text, read_table


def _field_ok(f: str) -> bool:
    body = f[1:] if f[:1] in "+-" else f
    return len(body) > 0 and all(c.isdecimal() for c in body)


def _value(f: str) -> int:
    sign = -1 if f[:1] == "-" else 1
    body = f[1:] if f[:1] in "+-" else f
    return sign * int("".join(str(int(c)) for c in body))


def reason(line: str, grid: bool = True):
    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 2:
        return "too_few_fields", None
    f1, f2 = fields[0], fields[1]
    if not (_field_ok(f1) and _field_ok(f2)):
        return "not_integer", None
    v1, v2 = _value(f1), _value(f2)
    if not all(-(2 ** 63) <= v < 2 ** 63 for v in (v1, v2)):
        return "overflow", None
    if grid and v1 >= 910000000:
        return "north_of_grid", None
    return None, (v1, v2)


# Made-up dump lines for the test, including deliberately malformed ones.
CASES = [
    ("1,2", None), ("+5,-6", None), ("3,4,extra", None), ("0007,-0008", None), ("1,2,,,", None),
    ("１２,３４", None), ("-9223372036854775808,9223372036854775807", None),
    (" 7,8", "not_integer"), ("7,8 ", "not_integer"), ("", "too_few_fields"), ("lat,lon", "not_integer"),
    ("9", "too_few_fields"), ("9,", "too_few_fields"), (",,,", "too_few_fields"), ("1.5,2", "not_integer"),
    ("99999999999999999999,1", "overflow"), ("1,9223372036854775808", "overflow"), ("0x10,5", "not_integer"),
    ("NaN,1", "not_integer"), ("null,null", "not_integer"), ("1;2", "too_few_fields"), ("1\t2", "too_few_fields"),
    (",5", "not_integer"), ("5,,6", "not_integer"), ("−5,6", "not_integer"), (" 5,6", "not_integer"),
    ("910000000,0", "north_of_grid"), ("909999999,0", None), ("+,1", "not_integer"), ("1,2\r", "not_integer"),
]


def _lines_df(spark, lines):
    rows = [(i + 1, 7, s) for i, s in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id BIGINT, upload_id BIGINT, line STRING")


def test_strict_read_fails_naming_a_line(spark, sf01):
    rows = pq.read_table(f"{sf01}/point_lines.parquet").to_pylist()
    bad = {r["line_id"] for r in rows if reason(r["line"], grid=False)[0]}
    with pytest.raises(Exception) as err:
        jobs.read_points_strict(spark, sf01).collect()
    named = int(str(err.value).split("malformed point line ")[1].split(":")[0])
    assert named in bad


def test_strict_read_of_valid_lines_returns_all(spark, sf01):
    rows = pq.read_table(f"{sf01}/point_lines.parquet").to_pylist()
    good = [r for r in rows if not reason(r["line"], grid=False)[0]]
    df = spark.createDataFrame([(r["line_id"], r["line"]) for r in good], "line_id BIGINT, line STRING")
    got = {r.line_id: (r.lat_e7, r.lon_e7) for r in read_points_strict(df).collect()}
    assert got == {r["line_id"]: reason(r["line"], grid=False)[1] for r in good}


def test_text_reader(spark, workdir):
    path = os.path.join(workdir, "dump.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write("1,2\n+5,-6\n3,4,extra\n")
    assert sorted(tuple(r) for r in read_point_text(spark, path).collect()) == [(1, 2), (3, 4), (5, -6)]
    with open(path, "a", encoding="utf-8") as f:
        f.write("\n")
        f.write("lat,lon\n")
    with pytest.raises(Exception, match="malformed point line"):
        read_point_text(spark, path).collect()


def _random_line(rng) -> str:
    """A made-up dump line: mostly near-valid, with digits of several scripts and stray characters."""
    digits = "0123456789" * 6 + "١٢٣٤٥٦٧٨٩٠" + "１２３４５６７８９０" + "੧੨३४"
    def field():
        kind = rng.random()
        if kind < 0.05:
            return rng.choice(["9223372036854775807", "-9223372036854775808", "9223372036854775808",
                               "-9223372036854775809", "910000000", "909999999", "0"])
        sign = rng.choice(["", "", "", "+", "-"])
        body = "".join(rng.choice(digits) for _ in range(rng.randint(0, 21)))
        noise = rng.choice(["", "", "", "", " ", "x", ".", "\t", "e", "²", "Ⅳ"])
        at = rng.randint(0, len(body))
        return sign + body[:at] + noise + body[at:]
    n = rng.choice([0, 1, 2, 2, 2, 3, 4])
    line = ",".join(field() for _ in range(n))
    return line + rng.choice(["", "", "", ",", ",,", ";", "\r"])
