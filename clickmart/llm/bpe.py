"""Exact byte-pair encoding in linear time, and decoding by an offset table.

A piece of text is covered by the longest tokens an Aho-Corasick automaton
finds in it.  Two neighbouring tokens may stand side by side only if merging
from single bytes would have kept them apart; a table of merges answers that.
Where the longest token does not fit its left neighbour, the next shorter one
is tried, and where none fits, the neighbour is taken back.  The result is the
one that merging pair by pair gives.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

from clickmart.llm.texts import Recent, made_once, map_texts

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
END = "\ue000"  # stands for WORD_END as one character; never a byte's character
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
# Most stretches between blanks: a word of letters that only lose their case when normalised, and a sign or none.
WORD_AND_SIGN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]?)")
CACHED_CHUNKS = 300_000
SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
WHOLE = ", token_ids array<int>, decoded string"


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    shifted = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(shifted)) for b in range(256)]


class Encoder:
    """Encodes texts to token ids and decodes them, from a vocabulary file's text."""

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        names: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.byte = dict(enumerate(byte_characters()))
        self.ids = {self._marked(name): i for name, i in names.items()}
        self.length = {i: len(name) for name, i in self.ids.items()}
        # rank[t]: when merging creates t; -1 for single bytes.  parts[t]: what it is merged from.
        self.rank = dict.fromkeys(names.values(), -1)
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(spec["model"]["merges"]):
            pair, made = (names[left], names[right]), names[left + right]
            if made not in self.parts:
                self.rank[made], self.parts[made] = rank, pair
            self.merged[pair] = rank
        self.shorter = {i: self._prefix(name) for name, i in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        for name, i in self.ids.items():
            self.automaton.add_word(name, (len(name), i))
        self.automaton.make_automaton()
        self._offset_table({**names, **self.special})
        self.compatible: dict[tuple[int, int], bool] = {}
        self.pieces = Recent(self._encode_text, CACHED_CHUNKS)
        self.chunks = Recent(self.encode_chunk, CACHED_CHUNKS)

    @staticmethod
    def _marked(name: str) -> str:
        return name[: -len(WORD_END)] + END if name.endswith(WORD_END) and name != WORD_END else name

    def _prefix(self, name: str) -> int | None:
        return next((self.ids[name[:n]] for n in range(len(name) - 1, 0, -1) if name[:n] in self.ids), None)

    def _offset_table(self, names: dict[str, int]) -> None:
        """One buffer of all token texts, each with a space behind it, and where each begins."""
        ordered = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            ordered[i] = name.encode() + b" "
        self.buffer = b"".join(ordered)
        self.offsets = np.concatenate(([0], np.cumsum([len(x) for x in ordered]))).tolist()

    def _kept_apart(self, left: int, right: int) -> bool:
        """Whether merging would leave these two tokens side by side.

        Undo the merges on both sides of the border, latest first.  At each moment the border's two neighbours are ``left`` and ``right``;
        they would have merged if their pair ranks before the merge that next
        replaced one of them.  Equal ranks go to the pair further left.
        """
        next_merge, left_goes_next = float("inf"), False
        while True:
            rank = self.merged.get((left, right))
            if rank is not None and (rank < next_merge or rank == next_merge and not left_goes_next):
                return False
            a, b = self.rank[left], self.rank[right]
            if a < 0 and b < 0:
                return True
            # Of equal ranks the left one was merged first, so the right one is undone first.
            if a > b:
                next_merge, left_goes_next, left = a, True, self.parts[left][1]
            else:
                next_merge, left_goes_next, right = b, False, self.parts[right][0]

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece: its bytes' characters, with END behind the last."""
        size = len(piece)
        if len(self.compatible) > CACHED_CHUNKS:
            self.compatible.clear()
        longest: list[int | None] = [None] * size
        for end, (length, token) in self.automaton.iter(piece):  # by rising end, so the last one is the longest
            longest[end - length + 1] = token
        out: list[int] = []
        length, shorter, compatible = self.length, self.shorter, self.compatible
        dead = bytearray(size + 1)
        at, token = 0, longest[0]
        while at < size:
            while token is not None:
                end = at + length[token]
                if not dead[end]:
                    if not out:
                        break
                    pair = out[-1], token
                    fits = compatible.get(pair)
                    if fits is None:
                        fits = compatible[pair] = self._kept_apart(*pair)
                    if fits:
                        break
                token = shorter[token]
            if token is None:  # nothing continues from here: take the last token back
                dead[at] = 1
                token = out.pop()
                at -= length[token]
                token = shorter[token]
                continue
            out.append(token)
            at = end
            token = longest[at] if at < size else None
        return out

    def _encode_text(self, piece: str) -> tuple[int, ...]:
        marked = piece if piece.isascii() and piece.isprintable() else piece.encode().decode("latin-1").translate(self.byte)
        return tuple(self.encode_piece(marked + END))

    def encode_chunk(self, chunk: str) -> tuple[int, ...]:
        """Ids of a stretch of text without blanks or line ends."""
        if found := WORD_AND_SIGN.fullmatch(chunk):
            word, sign = found.groups()
            # Both caches then hold the same word and ids, not copies of them.
            ids = self.pieces[word if word.islower() else word.lower()]
            return ids + self.pieces[sign] if sign else ids
        out: list[int] = []
        for part in self.split_special.split(chunk) if self.split_special and "<" in chunk else (chunk,):
            if part in self.special:
                out.append(self.special[part])
                continue
            plain = part.lower() if part.isascii() else "".join(c.lower() for c in unicodedata.normalize("NFC", part))
            for piece in PIECES.findall(plain):
                out += self.pieces[piece]
        return tuple(out)

    def encode(self, text: str) -> list[int]:
        """Token ids of a text of any length.  No token spans a blank, so stretches repeat and are kept."""
        known, out = self.chunks, []
        for chunk in text.replace("\n", " ").split(" "):
            out += known[chunk]
        return out

    def decode(self, ids: list[int]) -> bytes:
        """The tokens' texts in UTF-8, joined by one space."""
        buffer, offsets = self.buffer, self.offsets
        return b"".join([buffer[offsets[i] : offsets[i + 1]] for i in ids])[:-1]


def round_trips(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", whole: bool = False) -> DataFrame:
    """Encode and decode every whole text: token count and digests of both results.

    One row for each row of ``docs``, repeated and null ids included; a null
    text counts as empty, with no tokens.  ``vocabulary`` is the text of a
    tokenizer file, a few megabytes, sent to each task with the code.  With
    ``whole`` the rows also hold both results themselves, ``token_ids`` and ``decoded``.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"source": vocabulary})

    def make():
        encoder = made_once(shared, Encoder)
        digits = [str(i) for i in range(len(encoder.offsets))]

        def digests(ids, texts):
            rows = []
            for text in texts:
                tokens = encoder.encode(text or "")
                decoded = encoder.decode(tokens)
                row = (len(tokens), hashlib.sha256(" ".join([digits[i] for i in tokens]).encode()).hexdigest(), hashlib.sha256(decoded).hexdigest())
                rows.append((*row, np.array(tokens, np.int32), decoded.decode()) if whole else row)
            names = ["n_tokens", "ids_sha256", "decoded_sha256", "token_ids", "decoded"]
            return pd.DataFrame(rows, columns=names if whole else names[:3]).assign(doc_id=ids.to_numpy())

        return digests

    return map_texts(docs, make, SCHEMA + WHOLE if whole else SCHEMA, id_col, text_col)
