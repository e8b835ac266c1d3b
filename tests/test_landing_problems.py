"""Faulty landing files, made up for the tests, never keep good ones from loading."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pytest

from clickmart.plans import incremental, jobs
from clickmart.schema import RAW_COLUMNS
from clickmart.sources import landing

HEADER = ",".join(RAW_COLUMNS)
ARRIVED = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "path string, modification_time timestamp, length bigint, content binary"


def line(user: str, brand: str = "acme") -> str:
    return f"2019-10-05 06:00:00 UTC,view,10,100,,{brand},1.00,{user},s1"


def archive(members: dict[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        for name, content in members.items():
            z.writestr(name, content)
    return buffer.getvalue()


def contents() -> dict[str, bytes]:
    good = f"{HEADER}\n{line('1')}\n".encode()
    # Blank lines don't count as records; a quoted line end doesn't end one.
    mixed = f'{HEADER}\r\n{line("2")}\r\n\r\n{line("3")},extra\r\n{line("4", chr(34) + "a" + chr(10) + "b" + chr(34))}\r\nshort\r\n{line("5")}\r\n'.encode()
    packed = archive({"good.csv": good, "bad.csv": b"a,b\n1,2\n", "none.csv": b"", "mixed.csv": mixed, "notes.txt": b"x,y"})
    damaged = bytearray(archive({"hurt.csv": good.replace(b"acme", b"zzzz"), "well.csv": good}))
    damaged[damaged.index(b"zzzz")] ^= 1
    return {
        "l/broken.zip": b"PK no archive",
        "l/damaged.zip": bytes(damaged),
        "l/packed.zip": packed,
        "l/plain.csv": mixed,
        "l/latin.csv": f"{HEADER}\n{line('6', 'caf')}".encode() + b"\n" + line("7", "caf\xe9").encode("latin-1"),
        "l/empty.csv": f"{HEADER}\n".encode(),
        "l/readme.md": b"1,2\n3",
    }


USERS = sorted(["1"] * 2 + ["2", "4", "5"] * 2 + ["6", "7"])
PROBLEMS = {
    ("l/broken.zip", None, None, "archive"),
    ("l/damaged.zip", "hurt.csv", None, "archive"),
    ("l/packed.zip", "bad.csv", None, "header"),
    ("l/packed.zip", "none.csv", None, "header"),
    *((path, member, record, "fields") for path, member in (("l/packed.zip", "mixed.csv"), ("l/plain.csv", None)) for record in (2, 4)),
}


@pytest.fixture
def files(spark):
    return spark.createDataFrame([(path, ARRIVED, len(c), bytearray(c)) for path, c in contents().items()], SCHEMA)


def users(table) -> list[str]:
    return sorted(r.user_id for r in table.select("user_id").collect())


def problems(table) -> list[tuple]:
    return [tuple(r) for r in table.select("path", "member", "record", "problem").collect()]


def test_batch_load_reports_and_goes_on(spark, files, scratch_dir):
    path = jobs.load_landing(spark, files, f"{scratch_dir}/bronze", ARRIVED)
    bronze = spark.read.parquet(path)
    assert users(bronze) == USERS
    assert {r.brand for r in bronze.where("user_id in ('4', '7')").collect()} == {"a\nb", "caf�"}
    found = problems(spark.read.parquet(f"{path}_problems"))
    assert set(found) == PROBLEMS and len(found) == len(PROBLEMS)
    with pytest.raises(landing.RejectedSourceError, match="broken.zip"):
        jobs.load_landing(spark, files, f"{scratch_dir}/other", ARRIVED, on_rejected="fail")
    assert not os.path.exists(f"{scratch_dir}/other")


def test_incremental_load_reports_and_goes_on(spark, files, scratch_dir):
    bronze, manifest = f"{scratch_dir}/bronze", f"{scratch_dir}/manifest"
    since = ARRIVED - dt.timedelta(days=1)
    done = incremental.load_landing_incremental(spark, files, bronze, manifest, since, ARRIVED)
    status = {(r.path, r.member): r.status for r in done.collect()}
    assert status["l/broken.zip", None] == status["l/packed.zip", "bad.csv"] == status["l/damaged.zip", "hurt.csv"] == "refused"
    assert status["l/packed.zip", "good.csv"] == status["l/plain.csv", None] == "loaded"
    assert users(spark.read.parquet(bronze)) == USERS
    assert set(problems(spark.read.parquet(f"{manifest}-problems"))) == PROBLEMS
    incremental.load_landing_incremental(spark, files, bronze, manifest, since, ARRIVED)
    assert users(spark.read.parquet(bronze)) == USERS


def test_quote_that_never_ends(spark, monkeypatch):
    monkeypatch.setattr(landing, "CSV_BLOCK_BYTES", 1_000)
    text = f'{HEADER}\n{line("1")}\n{line("2")}\n' + "x," * 5 + '"open\n' + f"{line('3')}\n" * 200
    bad: list[int] = []
    stream = io.BytesIO(text.encode())
    rows = [b.num_rows for b in landing._record_batches(stream, landing._header(stream), bad)]
    assert len(bad) == 1 and sum(rows) in (0, 2) and bad[0] == sum(rows) + 1
