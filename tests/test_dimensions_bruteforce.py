"""Geography and customer-history dimensions against a plain pandas re-implementation."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import pandas as pd
import pytest

from commerce_lakehouse import jobs

UPPER = {"gender", "customer_status", "state_code", "country_code"}
DATES = {"date_of_birth", "signup_date"}
VALUES = ["customer_id", "first_name", "last_name", "email", "phone", "gender", "date_of_birth",
          "customer_status", "city", "state_code", "state_name", "country_code", "country_name",
          "postal_code", "signup_date", "source_system"]
TRACKED = ["first_name", "last_name", "email", "phone", "gender", "date_of_birth", "customer_status",
           "city", "state_code", "state_name", "country_code", "country_name", "postal_code"]


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def _clean(v, upper=False):
    if _missing(v):
        return None
    s = str(v).strip(" ")
    if s == "":
        return None
    return s.upper() if upper else s


def _date(v):
    s = _clean(v)
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def cleaned_customers(path: str) -> list[dict]:
    raw = pd.read_parquet(path)
    rows = []
    for rec in raw.to_dict("records"):
        row = {}
        for c in VALUES:
            row[c] = _date(rec[c]) if c in DATES else _clean(rec[c], c in UPPER)
        row["load_time"] = pd.Timestamp(rec["load_time"]).to_pydatetime()
        if row["customer_id"] is not None:
            rows.append(row)
    return rows


def _text_key(row):
    # values as text in column order, NULL sorting first
    return tuple((0, "") if row[c] is None else (1, str(row[c])) for c in VALUES)


def _nulls_first(values):
    return tuple((0, "") if v is None else (1, v) for v in values)


def expected_dimensions(rows):
    latest_name = {}
    for r in rows:
        for level, code, name in (("country", (r["country_code"],), r["country_name"]),
                                  ("state", (r["country_code"], r["state_code"]), r["state_name"])):
            if (level == "country" and code[0] is None) or (level == "state" and code[1] is None):
                continue
            latest_name.setdefault((level, code), None)
            if name is not None:
                best = latest_name[(level, code)]
                if best is None or (r["load_time"], name) > best:
                    latest_name[(level, code)] = (r["load_time"], name)
    countries = sorted(code[0] for (level, code) in latest_name if level == "country")
    country_key = {c: i + 1 for i, c in enumerate(countries)}
    states = sorted((code for (level, code) in latest_name if level == "state"), key=_nulls_first)
    state_key = {s: i + 1 for i, s in enumerate(states)}
    state_rows = {(state_key[s], s[1], (latest_name[("state", s)] or (None, None))[1], country_key.get(s[0]))
                  for s in states}
    places = sorted({(r["country_code"], r["state_code"], r["city"], r["postal_code"]) for r in rows
                     if any(v is not None for v in (r["country_code"], r["state_code"], r["city"], r["postal_code"]))},
                    key=_nulls_first)
    geo_key = {p: i + 1 for i, p in enumerate(places)}
    geo_rows = {(geo_key[p], p[2], p[3], state_key.get((p[0], p[1])) if p[1] is not None else None) for p in places}
    return state_rows, geo_rows, geo_key


def expected_customer_history(rows, geo_key):
    unique = {tuple(r[c] for c in VALUES) + (r["load_time"],): r for r in rows}.values()
    by_customer = {}
    for r in unique:
        by_customer.setdefault(r["customer_id"], []).append(r)
    versions = []
    for cid, items in by_customer.items():
        items.sort(key=lambda r: (r["load_time"], _text_key(r)))
        opened = [r for i, r in enumerate(items) if i == 0 or any(r[c] != items[i - 1][c] for c in TRACKED)]
        for j, r in enumerate(opened):
            to = opened[j + 1]["load_time"] if j + 1 < len(opened) else None
            versions.append((cid, r, to, j + 1 == len(opened)))
    versions.sort(key=lambda v: (v[0], v[1]["load_time"]))
    out = set()
    for key, (cid, r, to, current) in enumerate(versions, start=1):
        full = " ".join(x for x in (r["first_name"], r["last_name"]) if x is not None)
        geo = geo_key.get((r["country_code"], r["state_code"], r["city"], r["postal_code"]))
        out.add((key, cid, cid, r["first_name"], r["last_name"], full, r["email"], r["phone"], r["gender"],
                 r["date_of_birth"], r["customer_status"], geo, r["load_time"], to, current))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_geography_and_history_match_brute_force(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = cleaned_customers(os.path.join(data_dir, "customer_feed.parquet"))
    state_rows, geo_rows, geo_key = expected_dimensions(rows)
    assert {tuple(r) for r in jobs.dim_state(spark, data_dir).collect()} == state_rows
    assert {tuple(r) for r in jobs.dim_geography(spark, data_dir).collect()} == geo_rows
    history = {tuple(r) for r in jobs.dim_customer_history(spark, data_dir).collect()}
    assert history == expected_customer_history(rows, geo_key)
