import csv
import decimal

import pytest

from comparing import duck
from tabreg.sources.csv_files import read_csv
from tabreg.spec import FEED_RECORD_FIELDS

N = len(FEED_RECORD_FIELDS)


def _fields(line):
    if line.endswith("\r"):
        line = line[:-1]
    if line.startswith("﻿"):
        line = line[1:]
    if line == "":
        return None
    return [None if x == "" else x for x in next(csv.reader([line]))]


def brute_scan(lines):
    out = []
    for file_name, line_no, line in lines:
        f = _fields(line)
        if f is None or f[0] == "listing_id":
            continue
        out.append((file_name, line_no, *(f + [None] * N)[:N]))
    return out


def brute_int(text, bits):
    if text is None:
        return None
    try:
        value = decimal.Decimal(text.strip())
    except decimal.InvalidOperation:
        return None
    if not value.is_finite():
        return None
    t = int(value)
    return t if -(2 ** (bits - 1)) <= t < 2 ** (bits - 1) else None


@pytest.fixture(scope="module")
def odd_lines(odd_dir):
    return duck(odd_dir).execute("select file_name, line_no, line from listing_feed").fetchall()


def test_read_csv_infers_types(spark, scratch):
    # Made-up delivery file with a header, a quoted name and a ragged last line.
    path = f"{scratch}/typed.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('listing_id,car_name,year,mileage\n1,"Ace ""GT""",2015,20.5 kmpl\n2,Bolt,2018\n')
    df = read_csv(spark, path)
    types = dict(df.dtypes)
    assert types["listing_id"] == "int" and types["year"] == "int" and types["car_name"] == "string"
    rows = {r["listing_id"]: r for r in df.collect()}
    assert rows[1]["car_name"] == 'Ace "GT"' and rows[2]["mileage"] is None
