"""The export jobs against a plain-Python statement of the same rules, on the sf0.01 export lines."""

import math
import os
import re

import pyarrow.parquet as pq
import pytest

from quantfit.plans import exports
from quantfit.schema import LISTING_COLUMNS, RAW_FIELDS

WIDTH = 66


def _split(line):
    out, cur = [], []
    quotes_after = line.count('"')
    for ch in line:
        if ch == '"':
            quotes_after -= 1
        if ch == "," and quotes_after % 2 == 0:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    return out


def _strip(s):
    return re.sub(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$", "", s)


def _reason(text):
    if text == "":
        return "blank"
    if text.count('"') % 2:
        return "odd_quotes"
    if len(_split(text)) != WIDTH:
        return "field_count"
    return None


def _num(s):
    if s is None or not re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", s):
        return None
    return float(s)


def _first_token(s):
    m = re.search(r"\S+", s)
    return m.group(0) if m else ""


def _rule(name, v):
    if name in ("back_legroom", "front_legroom", "fuel_tank_volume", "height", "length", "maximum_seating",
                "wheelbase", "width"):
        return _first_token(v).replace("--", "")
    if name in ("engine_cylinders", "engine_type"):
        t = _first_token(v)
        return t if t else None
    if name in ("exterior_color", "interior_color", "listing_color"):
        return re.match(r"[^, ;]*", v).group(0).replace('"', "")
    if name in ("body_type", "has_accidents", "isCab", "transmission"):
        v = v.replace(" ", "")
        return v if v else "unknown"
    if name == "owner_count":
        return v if v else "unknown"
    if name == "wheel_system":
        v = v.replace("4WD", "AWD").replace(" ", "")
        return (v if v else "unknown").lower()
    if name == "listed_date":
        return v.split("-")[1] if "-" in v else None
    if name == "major_options":
        return re.sub(r"\"\['.*\]\"", "", v)
    if name == "power":
        return re.sub(r'"\d+ hp @.*?RPM"', "", v)
    if name == "torque":
        return re.sub(r'"\d+ lb-ft @.*?RPM"', "", v)
    return v


def _unquote(v):
    if len(v) >= 2 and v.startswith('"') and v.endswith('"'):
        return v[1:-1].replace('""', '"')
    return v


def _clean(fields):
    pos = {n: i for i, n in enumerate(RAW_FIELDS)}
    out = []
    for name, kind in LISTING_COLUMNS:
        v = _rule(name, fields[pos[name]])
        v = None if v is None else v.lower()
        if kind == "double":
            out.append(_num(v))
        else:
            v = None if v is None else _unquote(v)
            out.append(v if v else None)
    return tuple(out)


@pytest.fixture(scope="module")
def lines(sf001):
    return pq.read_table(os.path.join(sf001, "export_lines.parquet")).to_pylist()


def _key(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_split_and_reject(spark, sf001, lines):
    got = {r["line_id"]: (r["n_fields"], r["fields"]) for r in exports.split_export_fields(spark, sf001).collect()}
    for rec in lines:
        fields = _split(_strip(rec["line"]))
        assert got[rec["line_id"]] == (len(fields), fields)
    rej = {r["line_id"]: r["reason"] for r in exports.reject_malformed_lines(spark, sf001).collect()}
    want = {rec["line_id"]: _reason(_strip(rec["line"])) for rec in lines if rec["line_no"] != 1}
    assert rej == {k: v for k, v in want.items() if v is not None}


def test_clean_exports_matches_rules(spark, sf001, lines, scratch):
    want = sorted((_key(_clean(_split(_strip(rec["line"])))) for rec in lines
                   if rec["line_no"] != 1 and _reason(_strip(rec["line"])) is None), key=repr)
    got = sorted((_key(tuple(r)) for r in exports.clean_exports(spark, sf001, scratch + "/clean").collect()), key=repr)
    assert got == want


def test_audit_adds_up(spark, sf001):
    for r in exports.archive_line_audit(spark, sf001).collect():
        assert r["lines"] == 1 + r["records"] + r["blank"] + r["odd_quotes"] + r["field_count"]
        assert 0 <= r["repeated_records"] <= r["records"]
