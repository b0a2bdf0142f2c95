"""Parsing functions against plain-Python definitions on random strings."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from tallyframe.functions import parse_date, parse_int, split_fields, tokenize

ALPHABET = [":", ":", "|", "a", "B", " ", "1", "7", "0", "/", ",", "-", "+", "\t"]


def strings(seed: int, n: int = 400) -> list[str]:
    rnd = random.Random(seed)
    return ["".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 12))) for _ in range(n)]


def py_split(s: str, sep: str) -> list[str]:
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def py_int(s: str):
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -2**31 <= v < 2**31 else None


def test_split_tokens_ints_match_python(spark):
    data = strings(1) + ["2147483647", "-2147483648", "2147483648", " 12 ", "+0", "-", ""]
    df = spark.createDataFrame([(s,) for s in data], "s string")
    rows = df.select("s", split_fields(F.col("s"), "::").alias("f"), tokenize(F.col("s"), "|").alias("t"),
                     parse_int(F.col("s")).alias("i")).collect()
    for r in rows:
        assert r.f == py_split(r.s, "::"), r.s
        assert r.t == [x for x in r.s.split("|") if x], r.s
        assert r.i == py_int(r.s), r.s


def py_date(s: str):
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?)?", s)
    months = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]
    try:
        if m:
            h, mi, sec = m.group(5), m.group(6), m.group(8)
            if h is not None and (int(h) > 23 or int(mi) > 59 or (sec is not None and int(sec) > 59)):
                return None
            return dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
        m = re.fullmatch(r"([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})", s)
        if m:
            return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
        m = re.fullmatch(r"([0-9]{1,2}) ([A-Za-z]{3}) ([0-9]{4})", s)
        if m and m.group(2).upper() in months:
            return dt.date(int(m.group(3)), months.index(m.group(2).upper()) + 1, int(m.group(1)))
    except ValueError:
        return None
    return None


def test_dates_match_python(spark):
    rnd = random.Random(5)
    data = []
    for _ in range(400):
        y, mth, d = rnd.choice([2015, 2016, 15, 1999]), rnd.randint(0, 13), rnd.randint(0, 32)
        form = rnd.randint(0, 3)
        if form == 0:
            data.append(f"{mth}/{d}/{y}")
        elif form == 1:
            data.append(f"{y}/{mth}/{d}" + rnd.choice(["", " 1:00"]))
        elif form == 2:
            data.append(f"{d} {rnd.choice(['Jan', 'feb', 'Mar', 'Foo', 'DEC'])} {y}")
        else:
            data.append(f"{mth}/{d}/{y} {rnd.randint(0, 25)}:{rnd.randint(0, 61):02d}" + rnd.choice(["", ":30", ":75"]))
    df = spark.createDataFrame([(s,) for s in data], "s string")
    for r in df.select("s", parse_date(F.col("s")).alias("d")).collect():
        assert r.d == py_date(r.s), r.s
