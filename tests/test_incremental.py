"""Key merges, incremental landing loads and partition replacement."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pytest
from clickmart.plans import incremental
from clickmart.plans.from_tables import silver


def test_landing_rerun_adds_no_rows(spark, sf0001, scratch_dir):
    files = spark.read.parquet(os.path.join(sf0001, "landing_files.parquet"))
    since = dt.datetime(2019, 12, 2, 0, 1, 30, tzinfo=dt.timezone.utc)
    stamp = dt.datetime(2020, 1, 2, tzinfo=dt.timezone.utc)
    bronze, manifest = os.path.join(scratch_dir, "bronze"), os.path.join(scratch_dir, "manifest")
    incremental.load_landing_incremental(spark, files, bronze, manifest, since, stamp)
    first = spark.read.parquet(bronze).count()
    expected = incremental.landing_incremental_rows(files, since, stamp).count()
    incremental.load_landing_incremental(spark, files, bronze, manifest, since, stamp)
    assert first == expected > 0
    assert spark.read.parquet(bronze).count() == first


def landing_table(spark, *names):
    """Made-up one-line drops; "bad" lacks the event columns."""
    header = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session"
    line = "2019-10-05 06:00:00 UTC,view,{},100,toys,acme,1.00,1,s1"
    arrived = dt.datetime(2019, 10, 6, tzinfo=dt.timezone.utc)
    rows = []
    for name in names:
        content = (f"{header}\n{line.format(name)}\n" if name != "bad" else "a,b\n1,2\n").encode()
        rows.append((f"landing/{name}.csv", arrived, len(content), bytearray(content)))
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


def test_new_files_keep_earlier_loads(spark, scratch_dir, monkeypatch):
    since = dt.datetime(2019, 10, 1, tzinfo=dt.timezone.utc)
    bronze, manifest = os.path.join(scratch_dir, "bronze"), os.path.join(scratch_dir, "manifest")
    load = lambda *names: incremental.load_landing_incremental(spark, landing_table(spark, *names), bronze, manifest, since, since)
    products = lambda: sorted(r.product_id for r in spark.read.parquet(bronze).collect())
    load("1")
    load("1", "2")
    assert products() == ["1", "2"]
    assert [r.status for r in load("1", "2", "bad").collect()] == ["refused"]

    # A stop between the two writes; then another file arrives.
    write = incremental.replace_partitions
    def stopping(table, path, by):
        if path == manifest:
            raise RuntimeError("stopped")
        return write(table, path, by)

    monkeypatch.setattr(incremental, "replace_partitions", stopping)
    with pytest.raises(RuntimeError):
        load("1", "2", "3")
    monkeypatch.setattr(incremental, "replace_partitions", write)
    load("1", "2", "3", "4")
    load("1", "2", "3", "4")
    assert products() == ["1", "2", "3", "4"]


def test_refused_member_keeps_no_other_out(spark, scratch_dir):
    header = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session"
    good = lambda product: f"{header}\n2019-10-05 06:00:00 UTC,view,{product},100,toys,acme,1.00,1,s1\n"
    first, second = (dt.datetime(2019, 10, day, tzinfo=dt.timezone.utc) for day in (6, 9))
    bronze, manifest = os.path.join(scratch_dir, "bronze"), os.path.join(scratch_dir, "manifest")

    def load(arrived, **members):
        """Load one made-up archive, new by an hour."""
        since = arrived - dt.timedelta(hours=1)
        packed = io.BytesIO()
        with zipfile.ZipFile(packed, "w") as archive:
            for name, content in members.items():
                archive.writestr(f"{name}.csv", content)
        row = ("landing/a.zip", arrived, len(packed.getvalue()), bytearray(packed.getvalue()))
        files = spark.createDataFrame([row], "path string, modification_time timestamp, length long, content binary")
        done = incremental.load_landing_incremental(spark, files, bronze, manifest, since, since)
        products = sorted(r.product_id for r in spark.read.parquet(bronze).collect())
        return products, {r.member: r.status for r in done.collect()}

    states = {"one.csv": "loaded", "two.csv": "refused", "three.csv": "refused"}
    assert load(first, one=good(1), two=good(2).replace("brand", "maker"), three="") == (["1"], states)
    # In a corrected archive the refused members load too, and the first one is not repeated.
    assert load(second, one=good(1), two=good(2), three=good(3)) == (["1", "2", "3"], {"two.csv": "loaded", "three.csv": "loaded"})
    assert load(second, one=good(1), two=good(2), three=good(3)) == (["1", "2", "3"], {})


def test_partition_reload_keeps_other_days(spark, sf0001, scratch_dir):
    events = silver(spark, sf0001)
    path = os.path.join(scratch_dir, "silver")
    events.write.partitionBy("event_date").parquet(path)
    before = {r.event_date: r["count"] for r in spark.read.parquet(path).groupBy("event_date").count().collect()}
    since = dt.datetime(2019, 12, 1, tzinfo=dt.timezone.utc)
    incremental.reload_silver_partitions(spark, events, path, since)
    incremental.reload_silver_partitions(spark, events, path, since)
    after = {r.event_date: r["count"] for r in spark.read.parquet(path).groupBy("event_date").count().collect()}
    assert after == before
