"""The landing area: CSV files and zip archives of CSV files, as a binary listing.

The listing has one row per file (``path``, ``modification_time``,
``length``, ``content``), as Spark's ``binaryFile`` source gives it.  Opening
archives and splitting CSV records is the one step that runs Python on
executors: :func:`landing_rows`, :func:`landing_sources` and
:func:`landing_problems` hand each task a share of the files and parse them with
Arrow's CSV reader, streaming each member in bounded blocks.  Typing, stamping
and writing stay in Spark.

Nothing faulty stops a load.  An archive that can't be opened, a source without
the nine columns and a record with too many or too few fields are left out, and
:func:`landing_problems` lists them.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import lzma
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.csv as pacsv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickmart.schema import RAW_COLUMNS

try:
    from pyspark import cloudpickle
except ImportError:
    import cloudpickle

# The parser runs in executor Python workers, which need not have this
# package installed: ship the module's functions by value with each task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Parse in blocks of this many bytes, so a huge member never sits in memory whole.
CSV_BLOCK_BYTES = 8 << 20

SOURCE_ROW_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("member", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS]
)

SOURCE_AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("reordered", T.BooleanType()),
        T.StructField("data_rows", T.LongType()),
    ]
)

PROBLEM_SCHEMA = "path string, member string, record bigint, problem string"

_PROBLEM_ARROW = pa.schema([("path", pa.string()), ("member", pa.string()), ("record", pa.int64()), ("problem", pa.string())])
_ROW_ARROW = pa.schema([pa.field(f.name, pa.string()) for f in SOURCE_ROW_SCHEMA.fields])
_AUDIT_ARROW = pa.schema(
    [
        pa.field("path", pa.string()),
        pa.field("member", pa.string()),
        pa.field("status", pa.string()),
        pa.field("reordered", pa.bool_()),
        pa.field("data_rows", pa.int64()),
    ]
)


def read_landing_area(spark: SparkSession, folder: str) -> DataFrame:
    """List a landing folder recursively with the ``binaryFile`` source."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    )
    return listing.withColumnRenamed("modificationTime", "modification_time")


def _is_csv(name: str) -> bool:
    return name.endswith(".csv")


def _header(stream) -> list[str] | None:
    """The header names of a CSV stream, consuming the header line; None if empty."""
    line = stream.readline()
    while line and not line.strip():
        line = stream.readline()
    if not line:
        return None
    text = line.decode("utf-8", "replace").lstrip("\ufeff").rstrip("\r\n")
    return next(csv.reader([text]))


# What reading a damaged or encrypted archive member may raise.
_UNREADABLE = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, EOFError, OSError, RuntimeError, NotImplementedError)


def _readable(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> bool:
    """Whether a member unpacks to its end with the right checksum."""
    try:
        with archive.open(info) as stream:
            while stream.read(CSV_BLOCK_BYTES):
                pass
    except _UNREADABLE:
        return False
    return True


def _sources(path: str, content: bytes) -> Iterator[tuple[str | None, Callable | None, bool]]:
    """(member, opener, broken) per source of one landing file; opener is None for what isn't read."""
    if path.endswith(".zip"):
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
        except _UNREADABLE:
            yield None, None, True
            return
        for info in archive.infolist():
            if info.is_dir():
                continue
            if not _is_csv(info.filename):
                yield info.filename, None, False
            elif _readable(archive, info):
                yield info.filename, lambda i=info: archive.open(i), False
            else:
                yield info.filename, None, True
    elif _is_csv(path):
        yield None, lambda: io.BytesIO(content), False
    else:
        yield None, None, False


def _texts(column: pa.Array) -> pa.Array:
    """Bytes as text; what is not UTF-8 becomes the replacement character."""
    try:
        return column.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([None if v is None else v.decode("utf-8", "replace") for v in column.to_pylist()], pa.string())


def _record_batches(
    stream, header: list[str], bad: list[int], block_bytes: int = CSV_BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Data records after the header, every column as bytes, empty fields NULL.

    The positions of records with more or fewer fields than the header go to
    ``bad``, counted from 1 over records that are not blank.  So does the record at
    which a source can't be read on: a quote that never ends, over a whole block.
    """

    def skip(row) -> str:
        bad.append(row.number)
        return "skip"

    read = 0
    try:
        for batch in _open_records(stream, header, skip, block_bytes):
            read += batch.num_rows
            if batch.num_rows:
                yield batch
    except pa.ArrowInvalid as error:
        # A header-only source (or one with only blank lines after it) has no records.
        if "Empty CSV" not in str(error):
            bad.append(read + len(bad) + 1)


def _open_records(stream, header: list[str], skip: Callable, block_bytes: int):
    # Columns that don't matter may share a name, which the reader does not take.
    names = [name if header.index(name) == k else f"{name}\0{k}" for k, name in enumerate(header)]
    return pacsv.open_csv(
        stream,
        read_options=pacsv.ReadOptions(column_names=names, block_size=block_bytes, use_threads=False),
        parse_options=pacsv.ParseOptions(newlines_in_values=True, invalid_row_handler=skip),
        convert_options=pacsv.ConvertOptions(
            column_types={name: pa.binary() for name in names},
            strings_can_be_null=True,
            quoted_strings_can_be_null=True,
            null_values=[""],
        ),
    )


def _classify(header: list[str] | None) -> tuple[str, bool | None]:
    if header is None or not set(RAW_COLUMNS) <= set(header):
        return "rejected", None
    return "loaded", [name for name in header if name in RAW_COLUMNS] != list(RAW_COLUMNS)


def _files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for files in batches:
        yield from zip(files.column("path").to_pylist(), files.column("content").to_pylist())


def _parse_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, content in _files(batches):
        for member, opener, _ in _sources(path, content):
            if opener is None:
                continue
            with opener() as stream:
                header = _header(stream)
                if _classify(header)[0] != "loaded":
                    continue
                for batch in _record_batches(stream, header, []):
                    n = batch.num_rows
                    columns = [pa.array([path] * n, pa.string()), pa.array([member] * n, pa.string())]
                    columns += [_texts(batch.column(name)) for name in RAW_COLUMNS]
                    yield pa.RecordBatch.from_arrays(columns, schema=_ROW_ARROW)


def _parse_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, content in _files(batches):
        rows = []
        for member, opener, broken in _sources(path, content):
            status, reordered, count = "rejected" if broken else "ignored", None, 0
            if opener is not None:
                with opener() as stream:
                    header = _header(stream)
                    status, reordered = _classify(header)
                    if status == "loaded":
                        bad: list[int] = []
                        count = sum(b.num_rows for b in _record_batches(stream, header, bad)) + len(bad)
            rows.append(dict(zip(_AUDIT_ARROW.names, (path, member, status, reordered, count))))
        yield pa.RecordBatch.from_pylist(rows, schema=_AUDIT_ARROW)


def _parse_problems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, content in _files(batches):
        for member, opener, broken in _sources(path, content):
            found: list[tuple[int | None, str]] = [(None, "archive")] if broken else []
            if opener is not None:
                with opener() as stream:
                    header = _header(stream)
                    if _classify(header)[0] != "loaded":
                        found.append((None, "header"))
                    else:
                        bad: list[int] = []
                        for _ in _record_batches(stream, header, bad):
                            pass
                        found += [(record, "fields") for record in bad]
            for first in range(0, len(found), 100_000):
                rows = [{"path": path, "member": member, "record": r, "problem": p} for r, p in found[first : first + 100_000]]
                yield pa.RecordBatch.from_pylist(rows, schema=_PROBLEM_ARROW)


def _spread(files: DataFrame) -> DataFrame:
    # Rebalance by path so that files, not input splits, decide the tasks;
    # adaptive execution sizes the partitions.  A stream's micro-batches are
    # already bounded by the number of files per trigger.
    picked = files.select("path", "content")
    return picked if files.isStreaming else picked.hint("rebalance", "path")


def landing_rows(files: DataFrame) -> DataFrame:
    """One row per CSV data record of every loadable source, with its path and member."""
    return _spread(files).mapInArrow(_parse_rows, SOURCE_ROW_SCHEMA)


def landing_sources(files: DataFrame) -> DataFrame:
    """One row per source: status ('loaded', 'rejected', 'ignored'), header order, records.

    An archive that can't be opened is one rejected source without a member.
    Records count whether or not their fields fit the header.
    """
    return _spread(files).mapInArrow(_parse_sources, SOURCE_AUDIT_SCHEMA)


def landing_problems(files: DataFrame) -> DataFrame:
    """What can't be loaded, one row per problem: path, member, record, problem.

    ``archive``: a zip file that can't be opened, or a member of it that doesn't
    unpack.  ``header``: a source without a header line that names the nine
    columns; its records are not looked at.  ``fields``: a record with more or
    fewer fields than its header, by its position among the source's records.
    """
    return _spread(files).mapInArrow(_parse_problems, PROBLEM_SCHEMA)


def landing_to_bronze(files: DataFrame, ingested_at: dt.datetime) -> DataFrame:
    """Bronze text rows of every loadable source, stamped with one load time."""
    rows = landing_rows(files)
    return rows.select(*RAW_COLUMNS, F.lit(ingested_at).cast("timestamp").alias("ingestion_date"))


def landing_member_audit(files: DataFrame) -> DataFrame:
    """Every file and archive member: status, header order, data lines, first copy.

    Copies are found by a SHA-256 digest of the content, computed in Spark;
    ``first_path`` is the smallest path among files with equal bytes.
    """
    digests = files.select("path", F.sha2(F.col("content"), 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("path").alias("first_path"))
    first_path = digests.join(firsts, "digest").select("path", "first_path")
    return landing_sources(files).join(first_path, "path").select(
        "path", "member", "status", "reordered", "data_rows", "first_path"
    )


class RejectedSourceError(ValueError):
    """A landing source that can't be read or whose header lacks one of the nine event columns."""

    def __init__(self, paths: list[str]):
        super().__init__("sources that are unreadable or lack one of the nine event columns: " + ", ".join(paths))
        self.paths = paths


def rejected_sources(files: DataFrame) -> list[str]:
    """Paths (with member) of refused sources."""
    bad = landing_sources(files).where(F.col("status") == "rejected")
    return [
        r.path if r.member is None else f"{r.path}!{r.member}"
        for r in bad.select("path", "member").collect()
    ]
