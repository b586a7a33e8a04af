"""Review and web-event extraction against a plain-Python reading of the documents."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from commerce_lakehouse import jobs
from commerce_lakehouse.plans.silver import json_text, parse_documents

ISO_TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?")


def _docs(path):
    for rec in pd.read_parquet(path).to_dict("records"):
        raw = rec["raw_data"]
        try:
            doc = json.loads(raw)
        except (TypeError, ValueError):
            continue
        if isinstance(doc, dict):
            yield doc, rec["source_system"], pd.Timestamp(rec["load_ts"]).to_pydatetime()


def _text(v):
    if v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        v = "true" if v else "false"
    s = str(v).strip(" ")
    return s or None


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def _date(v):
    s = _text(v) if isinstance(v, str) else None
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def _ts(v):
    if not isinstance(v, str):
        return None
    s = v.strip(" ")
    if not ISO_TS.fullmatch(s):
        return None
    try:
        return dt.datetime.fromisoformat(s.replace("T", " "))
    except ValueError:
        return None


def _rating(v):
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    if isinstance(v, str) and re.fullmatch(r"[0-9]+", v.strip(" ")):
        n = int(v.strip(" "))
        return n if n < 2 ** 63 else None
    return None


def _latest(rows, key_index, time_index):
    best = {}
    for r in rows:
        text = tuple((0, "") if v is None else (1, str(v)) for i, v in enumerate(r) if i != time_index)
        rank = (r[time_index], text)
        k = r[key_index]
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    return {k: v[1] for k, v in best.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reviews_match_python_json(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = []
    for doc, source, load_ts in _docs(os.path.join(data_dir, "review_docs.parquet")):
        rid = _text(doc.get("review_id"))
        if rid is None:
            continue
        rows.append((rid, _int(doc.get("order_id")), _text(doc.get("customer_id")), _date(doc.get("review_date")),
                     _rating(doc.get("rating")), _text(doc.get("review_text")), _text(source), load_ts))
    expected = {k: v[:7] for k, v in _latest(rows, 0, 7).items()}
    got = {r["review_id"]: (r["review_id"], None if r["order_id"] is None else int(r["order_id"]), r["customer_id"],
                            r["review_date"], r["rating"], r["review_text"], r["source_system"])
           for r in jobs.conform_reviews(spark, data_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_web_events_match_python_json(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = []
    for doc, source, load_ts in _docs(os.path.join(data_dir, "web_event_docs.parquet")):
        customer = doc.get("customer") if isinstance(doc.get("customer"), dict) else {}
        location = customer.get("location") if isinstance(customer.get("location"), dict) else {}
        events = doc.get("events") if isinstance(doc.get("events"), list) else []
        for e in events:
            e = e if isinstance(e, dict) else {}
            eid = _text(e.get("id"))
            if eid is None:
                continue
            etype = _text(e.get("type"))
            rows.append((eid, _ts(e.get("ts")), _text(customer.get("id")), _text(location.get("city")),
                         etype.lower() if etype else None, _text(e.get("product_id")), _int(e.get("order_id")),
                         _text(source), load_ts))
    expected = {k: v[:8] for k, v in _latest(rows, 0, 8).items()}
    got = {r["event_id"]: (r["event_id"], r["event_ts"], r["customer_id"], r["city"], r["event_type"], r["product_id"],
                           None if r["order_id"] is None else int(r["order_id"]), r["source_system"])
           for r in jobs.flatten_web_events(spark, data_dir).collect()}
    assert got == expected
    assert not any(isinstance(v, float) and math.isnan(v) for row in got.values() for v in row)


def test_filtered_documents_are_parsed_once(spark):
    # Texts made up for the test: only the first two are one complete object.
    texts = ['{"events": []}', ' \n\t{"a": {"b": [1]}} ', '[{"a": 1}]', '"{"', "7", "{}, {}", '{"a": 1', "", None, "null", "{} x"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, raw_data string")
    good = parse_documents(docs).where("doc_ok")
    assert [r["n"] for r in good.select("n").orderBy("n").collect()] == [0, 1]
    plan = good.select(json_text(F.col("doc"), "$.a"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
