"""Plain-Python versions of the record rules, row at a time, used to check
the Spark operators on small inputs."""

from __future__ import annotations

import json
import math
import re

PLANET = ["Name", "Num_Moons", "Minerals", "Gravity", "Sunlight_Hours", "Temperature",
          "Rotation_Time", "Water_Presence", "Colonisable"]
INTS = {"Num_Moons", "Minerals", "Water_Presence", "Colonisable"}
FLOATS = {"Gravity", "Sunlight_Hours", "Temperature", "Rotation_Time"}
NUMERIC = re.compile(r"[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?|nan|inf|infinity)", re.I)
DIGITS = re.compile(r"[+-]?[0-9]+")
I32 = (-(2**31), 2**31 - 1)


def parse(value: bytes | None):
    """The payload as a Python object when it is a JSON object, else None."""
    if value is None:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def is_num(v) -> bool:
    return (is_int(v) or isinstance(v, float))


def decode(value) -> list:
    obj = parse(value)
    if obj is None:
        return [None] * 11
    out = []
    for f in PLANET + ["timestamp_reception", "source"]:
        v = obj.get(f)
        if f in INTS:
            out.append(v if is_int(v) and I32[0] <= v <= I32[1] else None)
        elif f in FLOATS:
            out.append(float(v) if is_num(v) else None)
        else:
            out.append(v if isinstance(v, str) else None)
    return out


def lenient_int(v):
    if is_int(v):
        return v if I32[0] <= v <= I32[1] else None
    if isinstance(v, float):
        if math.isfinite(v) and v == math.floor(v) and I32[0] <= v <= I32[1]:
            return int(v)
        return None
    if isinstance(v, str) and DIGITS.fullmatch(v):
        n = int(v)
        return n if I32[0] <= n <= I32[1] else None
    return None


def text_float(s: str):
    t = s.strip().lower()
    return float(t) if NUMERIC.fullmatch(t) else None


def lenient_float(v):
    if is_num(v):
        return float(v)
    if isinstance(v, str):
        return text_float(v)
    return None


def range_reasons(vals: dict, name) -> set:
    r = set()
    if isinstance(name, str):
        if len(name) > 100:
            r.add("range:Name")
        if name.strip() == "":
            r.add("blank:Name")

    def bad(f, test):
        if vals.get(f) is not None and test(vals[f]):
            r.add(f"range:{f}")

    bad("Num_Moons", lambda x: x < 0)
    bad("Minerals", lambda x: x < 0)
    bad("Gravity", lambda x: math.isnan(x) or x <= 0)
    bad("Sunlight_Hours", lambda x: math.isnan(x) or x < 0 or x > 24)
    bad("Rotation_Time", lambda x: math.isnan(x) or x <= 0)
    bad("Water_Presence", lambda x: x not in (0, 1))
    bad("Colonisable", lambda x: x not in (0, 1))
    return r


def validate(value) -> list[str]:
    obj = parse(value)
    if obj is None:
        return ["malformed"]
    reasons = set()
    name = obj.get("Name")
    if name is None:
        reasons.add("missing:Name")
    elif not isinstance(name, str):
        reasons.add("type:Name")
    vals = {}
    for f in PLANET[1:]:
        v = obj.get(f)
        if v is None:
            reasons.add(f"missing:{f}")
            continue
        c = lenient_int(v) if f in INTS else lenient_float(v)
        if c is None:
            reasons.add(f"type:{f}")
        vals[f] = c
    reasons |= range_reasons(vals, name if isinstance(name, str) else None)
    return sorted(reasons)


def csv_cast(row: dict) -> list:
    out = [row["Name"]]
    ok = row["Name"] is not None
    for f in PLANET[1:]:
        s = row[f]
        if s is None:
            v = None
        elif f in INTS:
            t = s.strip()
            v = int(t) if DIGITS.fullmatch(t) and I32[0] <= int(t) <= I32[1] else None
        else:
            v = text_float(s)
        ok = ok and v is not None
        out.append(v)
    return out + [ok]


def csv_accepted(row: dict) -> bool:
    cast = csv_cast(row)
    if not cast[-1]:
        return False
    vals = dict(zip(PLANET[1:], cast[1:-1]))
    return not range_reasons(vals, cast[0])
