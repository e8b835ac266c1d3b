"""CSV exports cut into small byte ranges load like whole files."""

import csv
import datetime as dt
import os
from collections import Counter

import pytest

from clickmart.plans import jobs
from clickmart.schema import RAW_COLUMNS

LOADED_AT = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)

# Made-up values that are hard to cut: quoted line ends, quotes, commas, backslashes, spaces.
HARD = ["a\nb", 'say "hi"', "x,y", "\\", "  padded ", "cr\r\nlf", "é漢", "", "\n\n", '"', 'two\n"quoted"\nlines, and more', "plain"]


def _events(count: int, seed: int):
    return [tuple(HARD[(seed + 7 * row + row // 5 + 3 * column) % len(HARD)] if (row + column) % 4 == 0 else f"v{row}-{column}"
                  for column in range(9)) for row in range(count)]


def _write(path: str, names, rows, line_end="\n") -> None:
    with open(path, "w", encoding="utf-8", newline="") as out:
        writer = csv.writer(out, lineterminator=line_end)
        writer.writerow(names)
        writer.writerows(rows)


@pytest.mark.parametrize("split_bytes", [97, 1000, 1 << 20])
def test_ranges_of_any_size_give_every_record(spark, scratch_dir, split_bytes):
    folder, bronze = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "bronze")
    os.mkdir(folder)
    first, second, long_value = _events(60, 0), _events(40, 5), [("long\n" * 400,) + ("x",) * 8] * 2
    _write(f"{folder}/a.csv", RAW_COLUMNS, first + long_value)
    turned = [("more", *reversed(row)) for row in second]
    _write(f"{folder}/b.csv", ["other", *reversed(RAW_COLUMNS)], turned, "\r\n")
    _write(f"{folder}/refused.csv", RAW_COLUMNS[:8], [row[:8] for row in first])
    _write(f"{folder}/faulty.csv", RAW_COLUMNS, [first[0], ("too", "few"), first[1]])
    open(f"{folder}/empty.csv", "w").close()

    jobs.load_csv_exports(spark, folder, bronze, LOADED_AT, split_bytes)
    loaded = spark.read.parquet(bronze)
    expected = [tuple(v or None for v in row) for row in first + long_value + second + first[:2]]
    assert Counter(tuple(row) for row in loaded.select(*RAW_COLUMNS).collect()) == Counter(expected)
    assert [row.ingestion_date.timestamp() for row in loaded.select("ingestion_date").distinct().collect()] == [LOADED_AT.timestamp()]
    problems = {(os.path.basename(row.path), row.problem) for row in spark.read.parquet(f"{bronze}_problems").collect()}
    assert problems == {("refused.csv", "header"), ("empty.csv", "header"), ("faulty.csv", "fields")}
