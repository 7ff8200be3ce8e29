"""Payload decoding checked against the plain-Python statement of the rules on generated payloads.

Every payload here is made up by the generator below: wrong types, keys in other letter case,
repeated keys, single-quoted keys, odd timestamps and payloads that are not JSON objects.
"""

from __future__ import annotations

import datetime
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from postwire.functions import messages as M
from tests import reference as R

INTS = st.one_of(
    st.integers(min_value=-(2**31), max_value=2**31 - 1),
    st.integers(min_value=2**31, max_value=2**40),
    st.integers(min_value=-(2**40), max_value=-(2**31) - 1),
)
NUMBERS = st.one_of(INTS, st.floats(min_value=-1e6, max_value=1e6, allow_nan=False).map(lambda f: round(f, 3)))
SCALARS = st.one_of(st.none(), st.booleans(), NUMBERS, st.text(max_size=8), INTS.map(str))
# Dates far from the ends of the calendar, so offsets cannot push them out of Python's range.
DATES = st.datetimes(min_value=datetime.datetime(1900, 1, 1), max_value=datetime.datetime(2100, 1, 1))
STAMPS = st.one_of(
    DATES.map(lambda d: d.strftime("%Y-%m-%dT%H:%M:%SZ")),
    DATES.map(lambda d: d.strftime("%Y-%m-%dT%H:%M:%S.%f")),
    st.tuples(DATES, st.integers(-14, 14), st.sampled_from([0, 30])).map(
        lambda t: t[0].strftime("%Y-%m-%dT%H:%M:%S") + f"{'+' if t[1] >= 0 else '-'}{abs(t[1]):02d}:{t[2]:02d}"),
    st.integers(min_value=0, max_value=4_000_000_000),
    st.sampled_from(["2024-02-30T00:00:00Z", "yesterday", "2024-01-01 00:00:00", ""]),
)
TEXTS = st.one_of(st.none(), st.booleans(), INTS, st.text(max_size=12))
FIELD_VALUES = {
    "id": SCALARS, "author_id": SCALARS, "likes": SCALARS, "retweets": SCALARS,
    "edited": st.one_of(st.booleans(), st.sampled_from(["true", "false", 1, 0, None])),
    "created_at": st.one_of(STAMPS, SCALARS), "text": TEXTS,
}


@st.composite
def payloads(draw):
    """One payload: JSON text built key by key, or something that is not a JSON object."""
    shape = draw(st.sampled_from(["object"] * 8 + ["array", "truncated", "garbage", "empty"]))
    if shape == "array":
        return b"[1, 2]"
    if shape == "garbage":
        return draw(st.text(max_size=10)).encode()
    if shape == "empty":
        return b""
    pairs = []
    for name, values in FIELD_VALUES.items():
        if draw(st.booleans()) or draw(st.booleans()):
            key = name if draw(st.integers(0, 9)) else name.capitalize()
            pairs.append((key, draw(values)))
            if draw(st.integers(0, 9)) == 0:
                pairs.append((key, draw(values)))
    if draw(st.booleans()):
        pairs.append(("client", draw(SCALARS)))
    quote = "'" if draw(st.integers(0, 9)) == 0 else '"'
    body = ", ".join(f"{quote}{k}{quote}: {json.dumps(v, ensure_ascii=False)}" for k, v in pairs)
    text = "{" + body + "}"
    if shape == "truncated":
        text = text[: max(1, len(text) // 2)]
    return text.encode()


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(payloads(), min_size=40, max_size=40))
def test_decoding_matches_the_rules(spark, batch):
    rows = [(i, value) for i, value in enumerate(batch)]
    df = spark.createDataFrame(rows, "offset bigint, value binary")
    decoded = M.decode_fields(df, ("offset",)).collect()
    assert len(decoded) == len(batch)
    for row in decoded:
        want = R.record(batch[row["offset"]])
        got = {f: row[f] for f in R.FIELDS}
        assert got == want, batch[row["offset"]]
