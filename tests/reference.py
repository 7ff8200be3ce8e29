"""A plain-Python statement of the decoding and encoding rules, for brute-force checks.

It handles one message at a time and is meant only for small test tables.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
FIELDS = ("id", "text", "author_id", "retweets", "likes", "created_at", "edited")
RFC3339 = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\Z")
NOT_OBJECT = object()
EPOCH = datetime(1970, 1, 1)


class Pairs(dict):
    """A JSON object: the last value of a repeated key wins; ``names`` keeps every key written."""

    names: list


def _hook(pairs):
    obj = Pairs(pairs)
    obj.names = [k for k, _ in pairs]
    return obj


_DECODER = json.JSONDecoder(object_pairs_hook=_hook)
_SINGLE_QUOTED_KEY = re.compile(r"'([^'\\]*)'(\s*:)")


def parse(value: bytes | None):
    """None for a null or empty payload, NOT_OBJECT when not one JSON object, else the object."""
    if value is None or len(value) == 0:
        return None
    text = bytes(value).decode("utf-8", errors="replace").lstrip()
    for candidate in (text, _SINGLE_QUOTED_KEY.sub(r'"\1"\2', text)):
        try:
            obj, _ = _DECODER.raw_decode(candidate)
        except ValueError:
            continue
        return obj if isinstance(obj, dict) else NOT_OBJECT
    return NOT_OBJECT


def _int(v):
    return v if type(v) is int and INT_MIN <= v <= INT_MAX else None


def created_at(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        if isinstance(v, float) and not math.isfinite(v):
            return None
        # Epoch seconds a timestamp can hold: 0001-01-01 to 9999-12-31 23:59:59.
        if not -62135596800 <= v <= 253402300799:
            return None
        return EPOCH + timedelta(microseconds=math.floor(v * 1_000_000))
    if not isinstance(v, str):
        return None
    m = RFC3339.match(v)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        ts = datetime(int(y), int(mo), int(d), int(h), int(mi), int(s))
    except ValueError:
        return None
    if frac:
        ts += timedelta(microseconds=int((frac[1:] + "000000")[:6]))
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        ts -= sign * timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return ts


def record(value: bytes | None) -> dict:
    """The seven typed fields of a payload (all None when it is not an object)."""
    obj = parse(value)
    if obj is None or obj is NOT_OBJECT:
        return {f: None for f in FIELDS}
    text = obj.get("text")
    if isinstance(text, bool):
        text = "true" if text else "false"
    elif isinstance(text, int):
        text = str(text)
    elif text is not None and not isinstance(text, str):
        text = None
    edited = obj.get("edited")
    return {
        "id": _int(obj.get("id")),
        "text": text,
        "author_id": _int(obj.get("author_id")),
        "retweets": _int(obj.get("retweets")),
        "likes": _int(obj.get("likes")),
        "created_at": created_at(obj.get("created_at")),
        "edited": edited if isinstance(edited, bool) else None,
    }


def reason(value: bytes | None):
    """The quarantine reason, or None for a good message."""
    obj = parse(value)
    if obj is None:
        return "null_payload"
    if obj is NOT_OBJECT:
        return "not_json"
    if any(obj.get(k) is None for k in ("created_at", "likes", "retweets")):
        return "missing_field"
    if created_at(obj["created_at"]) is None:
        return "bad_created_at"
    if _int(obj["likes"]) is None or _int(obj["retweets"]) is None:
        return "bad_type"
    return None


def popular(rec: dict) -> bool:
    ts, likes, retweets = rec["created_at"], rec["likes"], rec["retweets"]
    if ts is None or likes is None or retweets is None:
        return False
    return ts.isoweekday() <= 4 and likes > 10000 and retweets > 1000


def processed_json(rec: dict) -> str:
    """The consumer's output: five keys in order, nulls left out, created_at to milliseconds."""
    out = {}
    for key in ("author_id", "created_at", "likes", "retweets", "text"):
        v = rec[key]
        if v is None:
            continue
        if key == "created_at":
            v = v.strftime("%Y-%m-%dT%H:%M:%S.") + f"{v.microsecond // 1000:03d}"
        out[key] = v
    return json.dumps(out, separators=(",", ":"), ensure_ascii=False)


def nearest_rank(values, p):
    values = sorted(values)
    if not values:
        return None
    n = len(values)
    for i, v in enumerate(values, start=1):
        if i * 100 >= p * n:
            return v
    return values[-1]
