"""Generated lines: Spark's classification agrees with a plain-Python statement of the rules.

The lines are made up for the test: keys, names and times drawn from valid,
odd and invalid forms.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from hirelake.operators.cleaning import classify_lines
from hirelake.specs import HIRED_EMPLOYEES, NULL_MARKERS

NUMBER = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
ISO = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]+))?(Z|[+-][0-9]{2}:[0-9]{2})?)?")
US = re.compile(r"([0-9]{2})/([0-9]{2})/([0-9]{4})")
COMPACT = re.compile(r"([0-9]{4})([0-9]{2})([0-9]{2})")


def brute_key(text, bits):
    if not NUMBER.fullmatch(text):
        return None
    try:
        value = int(Decimal(text.strip()))
    except InvalidOperation:
        return None
    limit = 2 ** (bits - 1)
    return value if -limit <= value < limit else None


def brute_time(text):
    parts = None
    if m := ISO.fullmatch(text):
        y, mo, d, h, mi, s, frac, _ = m.groups()
        if h is None and m.group(0) != f"{y}-{mo}-{d}":
            return None
        parts = (y, mo, d, h or 0, mi or 0, s or 0, int((frac or "0")[:6].ljust(6, "0")))
    elif m := US.fullmatch(text):
        mo, d, y = m.groups()
        parts = (y, mo, d, 0, 0, 0, 0)
    elif m := COMPACT.fullmatch(text):
        y, mo, d = m.groups()
        parts = (y, mo, d, 0, 0, 0, 0)
    if parts is None:
        return None
    try:
        return dt.datetime(*[int(p) for p in parts])
    except ValueError:
        return None


def brute(line):
    fields = line[:5]
    overflow = line[5]
    if any(v is None or v in NULL_MARKERS for v in fields):
        return ("rejected", None)
    hid, name, when, dep, job = fields
    typed = (brute_key(hid, 64), name[:255], brute_time(when), brute_key(dep, 32), brute_key(job, 32))
    if overflow is not None or None in (typed[0], typed[2], typed[3], typed[4]):
        return ("bad", None)
    return ("valid", typed)


keys = st.one_of(
    st.integers(-(2**40), 2**40).map(str),
    st.sampled_from(["12.0", "12.7", " 12 ", "-7.9", "+3", "1e3", "2.5E1", ".5", "12.", "abc", "0x1F", "7a",
                     "١٢", "--", "1 2", "2147483648", "-2147483649", "99999999999999999999", "NA", "", " "]),
)
times = st.one_of(
    st.datetimes(dt.datetime(1990, 1, 1), dt.datetime(2030, 12, 31)).map(lambda t: t.strftime("%Y-%m-%dT%H:%M:%SZ")),
    st.datetimes(dt.datetime(1990, 1, 1), dt.datetime(2030, 12, 31)).map(lambda t: t.isoformat(sep=" ")),
    st.sampled_from(["2021-02-30", "2021-02-28", "02/28/2021", "02/30/2021", "20210228", "20211301",
                     "2021-06-15T25:61:00Z", "2021-01-01T00:00:00.1234567+05:30", "2021-1-5", " 2021-01-01",
                     "2021-01-01T00:00", "yesterday", "NULL", "2020-02-29 23:59:59"]),
)
names = st.one_of(st.text(max_size=300), st.sampled_from(["NA", "None", " ", "Ruiz, \"Tito\"", "a|b", "ñ" * 260]))
lines = st.tuples(
    st.none() | keys, st.none() | names, st.none() | times, st.none() | keys, st.none() | keys,
    st.none() | st.sampled_from(["", "x", "1,2"]),
)
SCHEMA = "id string, name string, datetime string, deparment_id string, job_id string, overflow string"


@settings(max_examples=4, deadline=None)
@given(st.lists(lines, min_size=50, max_size=150))
def test_classification_matches_plain_python(spark, batch):
    df = spark.createDataFrame(batch, SCHEMA)
    got = Counter()
    for r in classify_lines(df, HIRED_EMPLOYEES).collect():
        typed = tuple(r["typed"]) if r["status"] == "valid" else None
        got[(tuple(r[c] for c in df.columns), r["status"], typed)] += 1
    expected = Counter((line, *brute(line)) for line in batch)
    assert got == expected


@settings(max_examples=2, deadline=None)
@given(st.lists(lines, min_size=30, max_size=60))
def test_classification_does_not_depend_on_partitioning(spark, batch):
    df = spark.createDataFrame(batch, SCHEMA)
    one = Counter(map(repr, classify_lines(df.coalesce(1), HIRED_EMPLOYEES).collect()))
    many = Counter(map(repr, classify_lines(df.repartition(7), HIRED_EMPLOYEES).collect()))
    assert one == many
