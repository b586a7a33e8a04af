"""File ingestion on small files written by the test (invented rows, including broken ones)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from commerce_lakehouse.sources.files import ingest_documents, ingest_flat

NOW = dt.datetime(2024, 2, 1)


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_csv_channels_keep_text_and_number_lines(spark):
    folder = tempfile.mkdtemp(prefix="csv-in-")
    _write(folder, "a.csv", "channel_code,channel_name,channel_type\nWEB,Website,DIGITAL\n web ,Web Site , digital\n"
                            "BAD,too,many,fields,here\nAPP,,DIGITAL\n")
    _write(folder, "b.csv", "channel_code,channel_name,channel_type\nSTORE,Retail Store,OFFLINE\n")
    rows, rejects = ingest_flat(spark, folder, "channel_feed", "crm", NOW)
    got = sorted((r["channel_code"], r["channel_name"], r["file_row_number"], r["source_system"], r["load_time"])
                 for r in rows.collect())
    assert (" web ", "Web Site ", 2, "crm", NOW) in got
    assert ("STORE", "Retail Store", 1, "crm", NOW) in got
    assert ("WEB", "Website", 1, "crm", NOW) in got
    assert ("APP", None, 4, "crm", NOW) in got
    assert rows.columns == ["channel_code", "channel_name", "channel_type", "source_system", "file_row_number",
                            "load_time"]
    bad = rejects.collect()
    assert len(bad) == 1 and bad[0]["record"].startswith("BAD,too")
    assert all(r[0] != "BAD" for r in got)


def test_json_lines_quarantine_broken_documents(spark):
    folder = tempfile.mkdtemp(prefix="jsonl-in-")
    _write(folder, "r.jsonl", '{"review_id": "R1", "rating": 5}\n{"review_id": "R2", "rat\n[1, 2]\n\n'
                              '{"review_id": "R3", "review_text": "Ünïcödé 👍"}\n')
    docs, rejects = ingest_documents(spark, folder, "review_docs", "reviews_app", NOW)
    assert sorted(r["raw_data"][:18] for r in docs.collect()) == ['{"review_id": "R1"', '{"review_id": "R3"']
    assert docs.columns == ["raw_data", "source_system", "load_ts"]
    assert sorted(r["record"] for r in rejects.collect()) == ['[1, 2]', '{"review_id": "R2", "rat']
