"""Token-id files: one id array per file, document boundaries in Elias-Fano form.

Layout of a file, all numbers little-endian::

    8 bytes   b"TOKENSEF"
    5 x u64   documents n, ids u, low bits per boundary l, bytes of the high part, bytes per id (2 or 4)
    ...       low part: n boundaries' lowest l bits, packed
    ...       high part: a bit vector with boundary i's remaining bits h set at position h + i
    ...       ids of all documents, one after the other

Boundary i is where document i ends, so n boundaries take about 2 + log2(u / n)
bits each.  ``Boundaries.select`` finds one by counting set bits per 64-bit
word; no table of 64-bit offsets is kept.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.llm.bpe import CACHED_CHUNKS, WORD_AND_SIGN, byte_characters
from clickmart.llm.texts import Recent, groups, made_once

MAGIC = b"TOKENSEF"
HEADER = "<5Q"
IDS_PER_FILE = 16_000_000
END_ID = 1
FILES_SCHEMA = "part int, number int, file string, documents long, ids long"
READ_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


class Boundaries:
    """Rising numbers in Elias-Fano form with random access."""

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray) -> None:
        self.count, self.low_bits, self.low, self.high = count, low_bits, low, high
        words = np.frombuffer(high.tobytes() + bytes(-len(high) % 8), "<u8")
        # Set bits before every eighth word; the words between are counted when asked for.
        self.words, self.before = words, np.concatenate(([0], np.cumsum(np.bitwise_count(words).astype(np.int64))))[::8].copy()

    @classmethod
    def pack(cls, ends: np.ndarray) -> Boundaries:
        count, top = len(ends), int(ends[-1]) if len(ends) else 0
        low_bits = max(0, (top // count).bit_length() - 1) if count else 0
        bits = (ends[:, None] >> np.arange(low_bits)) & 1
        high = np.zeros((top >> low_bits) + count + 1, np.uint8)
        high[(ends >> low_bits) + np.arange(count)] = 1
        return cls(count, low_bits, np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"), np.packbits(high, bitorder="little"))

    def select(self, i: int) -> int:
        """Boundary ``i``, counted from 0."""
        block = int(np.searchsorted(self.before, i, "right")) - 1
        left, word = i - int(self.before[block]), block * 8
        while (ones := int(self.words[word]).bit_count()) <= left:
            left, word = left - ones, word + 1
        value = int(self.words[word])
        for _ in range(left):
            value &= value - 1
        high = word * 64 + (value & -value).bit_length() - 1 - i
        first = i * self.low_bits
        packed = int.from_bytes(self.low[first // 8 : (first + self.low_bits + 7) // 8].tobytes(), "little")
        return high << self.low_bits | packed >> first % 8 & (1 << self.low_bits) - 1

    def all(self) -> np.ndarray:
        """Every boundary at once."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count]
        bits = np.unpackbits(self.low, bitorder="little")[: self.count * self.low_bits].reshape(self.count, self.low_bits)
        return (ones - np.arange(self.count) << self.low_bits) + bits.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))


class TokenFile:
    """A file's documents by position, without reading the others' ids apart."""

    def __init__(self, content: bytes) -> None:
        if content[:8] != MAGIC:
            raise ValueError("not a token-id file")
        count, total, low_bits, high_size, width = struct.unpack_from(HEADER, content, 8)
        at = 8 + struct.calcsize(HEADER)
        low = np.frombuffer(content, np.uint8, (count * low_bits + 7) // 8, at)
        high = np.frombuffer(content, np.uint8, high_size, at + len(low))
        self.bounds = Boundaries(count, low_bits, low, high)
        self.ids = np.frombuffer(content, f"<u{width}", total, at + len(low) + high_size)

    def document(self, i: int) -> np.ndarray:
        return self.ids[self.bounds.select(i - 1) if i else 0 : self.bounds.select(i)]


def pack_file(documents: list[np.ndarray]) -> bytes:
    """The content of a file holding these documents' ids in this order."""
    ids = np.concatenate(documents) if documents else np.zeros(0, np.uint32)
    bounds = Boundaries.pack(np.cumsum([len(x) for x in documents], dtype=np.int64))
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    return b"".join((MAGIC, struct.pack(HEADER, bounds.count, len(ids), bounds.low_bits, len(bounds.high), width), bounds.low.tobytes(), bounds.high.tobytes(), ids.astype(f"<u{width}").tobytes()))


def make_encoder(vocabulary: str):
    """A function from text to its ids with END_ID behind, by the tokenizers library.

    The vocabulary drops white space before it splits, so blanks and line ends
    always part tokens and each stretch between them is encoded once.  Most
    stretches are one word of Latin letters, with a sign behind it or not; normalising
    only lowers their case, so they go to the library's merging model at once.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    merge, byte = tokenizer.model.tokenize, dict(enumerate(byte_characters()))
    last = struct.pack("<I", END_ID)

    def packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_word(word: str) -> bytes:
        return packed([t.id for t in merge(word if word.isascii() else word.encode().decode("latin-1").translate(byte))])

    def encode_stretch(stretch: str) -> bytes:
        if found := WORD_AND_SIGN.fullmatch(stretch):
            word, sign = found.groups()
            return words[word.lower()] + (known[sign] if sign else b"")
        return packed(tokenizer.encode(stretch, add_special_tokens=False).ids)

    words, known = Recent(encode_word, CACHED_CHUNKS), Recent(encode_stretch, CACHED_CHUNKS)

    def encode(text: str) -> np.ndarray:
        return np.frombuffer(b"".join([known[c] for c in text.replace("\n", " ").split(" ")]) + last, "<u4")

    return encode


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and write token-id files in ascending id order.

    Returns the list of files (part, number, file, documents, ids), stored as a
    table in ``folder``; beside it lie a table of document ids per file and the
    files themselves.  ``folder`` must be reachable from every executor.  A task
    that runs twice writes under new names and only the files in the list count.
    Null ids come first, rows of one id are ordered by text, a null text is
    empty and holds just the end id.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast({"source": vocabulary})
    picked = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    ordered = picked.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"), "text")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        encode, part = made_once(shared, make_encoder), TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{root}/ids", recursive=True)
        held: list[np.ndarray] = []
        keys: list[int | None] = []
        size = number = 0

        def flush() -> pd.DataFrame:
            name = f"ids/{part:06d}-{number:05d}-{uuid.uuid4().hex}.bin"
            with store.open_output_stream(f"{root}/{name}") as out:
                out.write(pack_file(held))
            return pd.DataFrame({"part": part, "number": number, "file": name, "documents": len(held), "ids": size, "doc_ids": [pd.array(keys, "Int64").to_numpy(object, na_value=None)]})

        for frame in frames:
            for piece in groups(frame):
                for key, text in zip(piece["doc_id"], piece["text"]):
                    held.append(encode(text))
                    keys.append(None if pd.isna(key) else int(key))
                    size += len(held[-1])
                    if size >= IDS_PER_FILE:
                        yield flush()
                        held.clear()
                        keys.clear()
                        size, number = 0, number + 1
        if held:
            yield flush()

    ordered.mapInPandas(write, f"{FILES_SCHEMA}, doc_ids array<long>").write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files").drop("doc_ids")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder of token-id files: id, position among all ids, length and crc32."""
    files = spark.read.parquet(f"{folder}/files")
    # One row per file of millions of ids, so this running sum is over a short list.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", "number", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("first"))
    listed = files.join(F.broadcast(starts), ["part", "number"]).select("file", "first", "doc_ids")

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for frame in frames:
            for name, first, keys in zip(frame["file"], frame["first"], frame["doc_ids"]):
                with store.open_input_file(f"{root}/{name}") as source:
                    held = TokenFile(source.read())
                ends = held.bounds.all()
                starts = np.concatenate(([0], ends[:-1]))
                sums = [zlib.crc32(held.ids[a:b].astype("<u4")) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pd.DataFrame({"doc_id": pd.array([None if pd.isna(k) else int(k) for k in keys], "Int64"), "start": first + starts, "n_tokens": ends - starts, "ids_crc32": sums})

    return listed.repartition("file").mapInPandas(read, READ_SCHEMA)
