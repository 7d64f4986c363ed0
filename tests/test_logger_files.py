"""Logger-line parsing: hand-written cases and a line-by-line Python check of whole tables."""

import math
import re
from datetime import datetime

from chamberflow.sources.logger_files import (
    LOGGER_LINES_SCHEMA,
    parse_logger_lines,
    parsed_readings,
    quarantined_lines,
)
from chamberflow.sources.logger_files import logger_lines_table

HEADER = '"TIMESTAMP","ChamberID","ChamberStatus","ChamberTC","CH4","CO2","N2O","H2O_LI7810","H2O_LI7820","PPFD","PS01"'


def _parse(spark, lines):
    df = spark.createDataFrame(lines, LOGGER_LINES_SCHEMA)
    parsed = parse_logger_lines(df)
    ok = {(r.file_name, r.line_no): r for r in parsed_readings(parsed).collect()}
    bad = {(r.file_name, r.line_no): r.reason for r in quarantined_lines(parsed).collect()}
    return ok, bad


def test_hand_written_lines(spark):
    # Made-up export lines covering the accepted and rejected forms.
    lines = [
        ("a.csv", 1, HEADER),
        ("a.csv", 2, '"TS","","","C","ppm","ppm","ppb","ppm","ppm","umol","kPa"'),
        ("a.csv", 3, '"2025-06-15 22:03:18",103,0,21.39,2.1479,454.03,335.87,21000,21300,0.0,101.2\r'),
        ("a.csv", 4, "2025-06-15T22:03:19.250, 103.0, 1, NAN,2.15,,335.9,21000,21300,0.0,101.2"),
        ("a.csv", 5, '"2025-13-15 22:03:44",103,1,21.49,2.313,454.9,335.9,21119.8,21353.8,0.0,101.253'),
        ("a.csv", 6, "ERR sensor timeout at 2025-07-26 08:01:48"),
        ("a.csv", 7, "2025-06-15 22:03:20,103.5,1,21,2,454,335,21000,21300,0,101"),
        ("a.csv", 8, "2025-06-15 22:03:21,103,1,21,abc,454,335,21000,21300,0,101"),
        ("a.csv", 9, "2025-06-15 22:03:22,103,1,21,2.1"),
        ("a.csv", 4, "2025-06-15T22:03:19.250, 103.0, 1, NAN,2.15,,335.9,21000,21300,0.0,101.2"),
        ("a.csv", 10, "2025-06-15 22:03:23,,nan,21,2,454,335,21000,21300,0,101"),
    ]
    ok, bad = _parse(spark, lines)
    assert set(ok) == {("a.csv", 3), ("a.csv", 4), ("a.csv", 10)}
    r3 = ok[("a.csv", 3)]
    assert r3.TIMESTAMP == datetime(2025, 6, 15, 22, 3, 18) and r3.ChamberID == 103 and r3.PS01 == 101.2
    r4 = ok[("a.csv", 4)]
    assert r4.TIMESTAMP == datetime(2025, 6, 15, 22, 3, 19, 250000) and r4.ChamberID == 103
    assert math.isnan(r4.ChamberTC) and r4.CO2 is None
    r10 = ok[("a.csv", 10)]
    assert r10.ChamberID is None and math.isnan(r10.ChamberStatus)
    assert bad == {
        ("a.csv", 5): "timestamp",
        ("a.csv", 6): "field_count",
        ("a.csv", 7): "chamber",
        ("a.csv", 8): "number",
        ("a.csv", 9): "field_count",
    }


_TS = re.compile(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$")
_NUM = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")


def _reference_parse(line_no, line):
    """Straightforward Python statement of the parsing rules, for comparison."""
    fields = [f.strip() for f in line.rstrip("\r").split(",")]
    fields = [f[1:-1] if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f for f in fields]
    if line_no == 1 or fields[0].upper() in ("TIMESTAMP", "TS"):
        return "header", None
    if len(fields) != 11:
        return "bad", None
    if not _TS.match(fields[0]):
        return "bad", None
    try:
        text = fields[0].replace("T", " ")
        ts = datetime.strptime(text[:19], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return "bad", None
    values = []
    for f in fields[1:]:
        if f == "":
            values.append(None)
        elif f.upper() == "NAN":
            values.append(float("nan"))
        elif _NUM.match(f):
            values.append(float(f))
        else:
            return "bad", None
    chamber = values[0]
    if chamber is not None and (math.isnan(chamber) or chamber != math.floor(chamber)):
        return "bad", None
    return "ok", (ts, None if chamber is None else int(chamber))


def test_whole_table_matches_python_rules(spark, odd):
    lines = logger_lines_table(spark, odd)
    parsed = parse_logger_lines(lines)
    ok = {(r.file_name, r.line_no): (r.TIMESTAMP.replace(microsecond=0), r.ChamberID) for r in parsed_readings(parsed).collect()}
    bad = {(r.file_name, r.line_no) for r in quarantined_lines(parsed).collect()}
    exp_ok, exp_bad = {}, set()
    for r in lines.collect():
        kind, val = _reference_parse(r.line_no, r.line)
        key = (r.file_name, r.line_no)
        if kind == "ok":
            exp_ok[key] = val
        elif kind == "bad":
            exp_bad.add(key)
    assert ok == exp_ok
    assert bad == exp_bad


def test_code_of_the_parser_is_short_enough_to_be_compiled(spark, capsys):
    lines = spark.createDataFrame([("a.csv", 2, "x")], LOGGER_LINES_SCHEMA)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the whole plan is shown only then
    try:
        parse_logger_lines(lines).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes
    assert max(sizes) < 8000  # the JVM only interprets longer methods
