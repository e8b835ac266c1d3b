"""Landing reader: made-up archives, and a brute-force reading of the given listing."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from clickmart.schema import RAW_COLUMNS
from clickmart.sources import landing

HEADER = ",".join(RAW_COLUMNS)
# Made-up export lines for the test; the brand field holds a quote and a comma.
LINE_A = '2019-10-05 06:00:00 UTC,view,10,100,electronics.phone,"kal""ora, ltd",100.00,1,s1'
LINE_B = "2019-10-05 07:00:00 UTC,cart,10,100,,acme,,1,s1"
REORDERED = "event_time,event_type,product_id,category_id,category_code,brand,user_id,price,user_session"
LINE_R = "2019-10-06 08:00:00 UTC,purchase,11,100,toys,zed,2,5.00,s2"
LOADED = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def _zip(members: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    return buffer.getvalue()


@pytest.fixture(scope="module")
def made_up_files(spark):
    archive = _zip(
        {
            "a.csv": f"{HEADER}\r\n{LINE_A}\r\n\r\n",
            "sub/b.csv": f"{HEADER}\n{LINE_B}\n",
            "notes.txt": "not data\n",
            "empty.csv": f"{HEADER}\n",
            "r.csv": f"{REORDERED}\n{LINE_R}\n",
        }
    )
    rows = [
        ("landing/x/drop_1.zip", LOADED, len(archive), archive),
        ("landing/x/drop_1_again.zip", LOADED, len(archive), archive),
        ("landing/x/plain.csv", LOADED, 0, f"{HEADER}\n{LINE_B}\n".encode()),
        ("landing/x/readme.md", LOADED, 0, b"hello"),
    ]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def test_rows_of_made_up_archives(made_up_files):
    rows = landing.landing_to_bronze(made_up_files, LOADED).collect()
    assert len(rows) == 2 * 3 + 1
    a = [r for r in rows if r.event_type == "view"]
    assert len(a) == 2 and all(r.brand == 'kal"ora, ltd' and r.price == "100.00" for r in a)
    b = [r for r in rows if r.event_type == "cart"]
    assert all(r.category_code is None and r.price is None and r.user_session == "s1" for r in b)
    r = [r for r in rows if r.event_type == "purchase"]
    assert all(x.user_id == "2" and x.price == "5.00" for x in r)
    assert all(x.ingestion_date == LOADED.replace(tzinfo=None) for x in rows)


def test_member_audit(made_up_files):
    audit = {(r.path, r.member): r for r in landing.landing_member_audit(made_up_files).collect()}
    z = "landing/x/drop_1.zip"
    assert audit[(z, "notes.txt")].status == "ignored"
    assert audit[(z, "empty.csv")].status == "loaded" and audit[(z, "empty.csv")].data_rows == 0
    assert audit[(z, "r.csv")].reordered is True and audit[(z, "a.csv")].reordered is False
    assert audit[(z, "a.csv")].data_rows == 1
    assert audit[("landing/x/drop_1_again.zip", "a.csv")].first_path == z
    assert audit[("landing/x/readme.md", None)].status == "ignored"


def test_rejected_header(spark):
    bad = f"event_time,event_type\n{LINE_A}\n".encode()
    files = spark.createDataFrame(
        [("landing/bad.csv", LOADED, len(bad), bad)],
        "path string, modification_time timestamp, length bigint, content binary",
    )
    assert landing.rejected_sources(files) == ["landing/bad.csv"]
    assert landing.landing_to_bronze(files, LOADED).count() == 0


def _brute_force(tables_dir):
    """Every CSV source read with Python's csv module, one tuple of nine texts per record."""
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(tables_dir, "landing_files.parquet"), columns=["path", "content"])
    out = []

    def read(text):
        records = list(csv.reader(io.StringIO(text.replace("\r\n", "\n"))))
        header, body = records[0], [r for r in records[1:] if r]
        for record in body:
            value = dict(zip(header, record))
            out.append(tuple(value[c] if value[c] != "" else None for c in RAW_COLUMNS))

    for path, content in zip(table.column("path").to_pylist(), table.column("content").to_pylist()):
        if path.endswith(".zip"):
            with zipfile.ZipFile(io.BytesIO(content)) as z:
                for name in z.namelist():
                    if name.endswith(".csv"):
                        read(z.read(name).decode("utf-8"))
        elif path.endswith(".csv"):
            read(content.decode("utf-8"))
    return sorted(out, key=repr)


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_given_listing_matches_brute_force(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    files = spark.read.parquet(os.path.join(tables_dir, "landing_files.parquet"))
    rows = landing.landing_to_bronze(files, LOADED).select(*RAW_COLUMNS).collect()
    assert sorted((tuple(r) for r in rows), key=repr) == _brute_force(tables_dir)


def test_audit_counts_agree_with_rows(spark, sf0001):
    files = spark.read.parquet(os.path.join(sf0001, "landing_files.parquet"))
    audit = landing.landing_member_audit(files)
    total = audit.agg(F.sum("data_rows")).first()[0]
    assert total == landing.landing_to_bronze(files, LOADED).count()
