"""License scans: notices matched by templates with optional and replaceable regions.

A template is plain wording with three kinds of markup: ``[[...]]`` may be left
out, ``{{n}}`` stands for one to n words of any kind, and ``!word`` at the end
refuses a text that goes on with that word.  Each template is
compiled into an automaton over words, which accepts a stretch of text only
where all mandatory wording matches exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from clickmart.llm.texts import map_texts

#: Phrases that place a label wherever their words stand side by side.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label and wording of public license notices.
TEMPLATES = (
    ("mit-notice", "released under the [[terms of the]] mit license"),
    ("mit-notice", "licensed under the [[terms of the]] mit license"),
    (
        "mit-text",
        "permission is hereby granted free of charge to any person obtaining a copy of {{12}} to deal in {{4}} without restriction "
        "including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of {{4}} "
        "and to permit persons to whom {{4}} is furnished to do so subject to the following conditions "
        "[[1]] the above copyright notice and this permission notice [[including the next paragraph]] shall be included in all copies or substantial portions of {{4}} "
        "[[2]] {{4}} is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability "
        "fitness for a particular purpose and noninfringement in no event shall {{20}} be liable for any claim damages or other liability "
        "whether in an action of contract tort or otherwise arising from out of or in connection with {{4}} or the use or other dealings in {{4}}",
    ),
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("gpl-3", "licensed under the [[terms of the]] gnu general public license version 3 [[or later]]"),
    ("gpl-2", "licensed under the [[terms of the]] gnu general public license version 2 [[or later]]"),
    (
        "gpl-notice",
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met "
        "[[1]] [[a]] redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer "
        "[[[[2]] [[b]] redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer "
        "in the documentation and or other materials provided with the distribution]] "
        "[[[[3]] [[c]] all advertising materials mentioning features or use of this software must display the following acknowledgement this product includes software developed by {{20}}]] "
        "[[[[3]] [[4]] [[c]] [[d]] neither the name {{20}} nor the names {{8}} may be used to endorse or promote products derived from this software without specific prior written permission]] "
        "[[[[3]] [[4]] [[c]] [[d]] the name of {{20}} may not be used to endorse or promote products derived from this software without specific prior written permission]] "
        "this software is provided by {{20}} as is and any express or implied warranties including but not limited to the implied warranties of merchantability "
        "and fitness for a particular purpose are disclaimed in no event shall {{20}} be liable for any direct indirect incidental special exemplary or consequential damages "
        "including but not limited to procurement of substitute goods or services loss of use data or profits or business interruption "
        "however caused and on any theory of liability whether in contract strict liability or tort including negligence or otherwise "
        "arising in any way out of the use of this software even if advised of the possibility of such damage",
    ),
    (
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies "
        "the software is provided as is and {{20}} disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness "
        "in no event shall {{20}} be liable for any special direct indirect or consequential damages or any damages whatsoever resulting from loss of use data or profits "
        "whether in an action of contract negligence or other tortious action arising out of or in connection with the use or performance of this software",
    ),
    ("cc0", "licensed under [[a]] [[creative commons]] cc0 [[1 0]]"),
    ("cc-by", "licensed under [[a]] cc by !sa !nc !nd"),
    ("cc-by-sa", "licensed under [[a]] cc by sa !nc"),
    ("cc-by-nc", "licensed under [[a]] cc by nc !sa !nd"),
    ("cc-by-nd", "licensed under [[a]] cc by nd !nc"),
    ("cc-by-nc-sa", "licensed under [[a]] cc by nc sa"),
    ("cc-by-nc-sa", "licensed under [[a]] cc by sa nc"),
    ("cc-by-nc-nd", "licensed under [[a]] cc by nc nd"),
    ("cc-by-nc-nd", "licensed under [[a]] cc by nd nc"),
    ("cc-by", "licensed under a creative commons attribution {{1}} 0 [[international]] license"),
)
SCHEMA = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"

MARKUP = re.compile(r"\[\[|\]\]|\{\{\d+\}\}|[^\s\[\]{}]+")
# Words are runs of ASCII letters and digits and of anything beyond ASCII; A-Z is lowered.
AS_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

# Typographic marks that part words of a notice as their plain forms do.
MARKS = re.compile("[\u00a0\u00a9\u00ab\u00b7\u00bb\u2010-\u2015\u2018-\u201f\u2022\u2028\u2029]")
# Other spellings of words in notices.
SPELLINGS = {b" non infringement ": b" noninfringement ", b" sub license ": b" sublicense ", b" acknowledgment ": b" acknowledgement ", b" disclaim ": b" disclaims "}


def words_from(joined: bytes, at: int) -> Iterator[bytes]:
    """The words behind the blank at ``at``, one by one."""
    while (end := joined.find(b" ", at + 1)) > 0:
        yield joined[at + 1 : end]
        at = end


class Template:
    """An automaton over words.  ``edges[s]`` holds (word or None for any, next state); ``free[s]`` states reached without a word."""

    def __init__(self, label: str, wording: str) -> None:
        self.label = label
        self.edges: list[list[tuple[bytes | None, int]]] = [[]]
        self.free: list[list[int]] = [[]]
        opened: list[int] = []
        leading: list[str] = []
        self.barred: set[bytes] = set()
        plain = True
        state = 0
        for token in MARKUP.findall(wording):
            if token == "[[":
                opened.append(state)
                plain = False
            elif token == "]]":
                self.free[opened.pop()].append(state)
            elif token.startswith("{{"):
                skips = []
                for _ in range(int(token[2:-2])):
                    state = self._step(state, None)
                    skips.append(state)
                for early in skips[:-1]:
                    self.free[early].append(state)
                plain = False
            elif token.startswith("!"):
                self.barred.add(token[1:].encode())
            else:
                state = self._step(state, token.encode())
                if plain:
                    leading.append(token)
        if opened or not leading:
            raise ValueError(f"template {label!r} must begin with mandatory wording and close its regions")
        self.last = state
        #: The wording every match begins with, as it stands in a text's joined words.
        self.opening = f" {' '.join(leading)} ".encode()

    def _step(self, state: int, word: bytes | None) -> int:
        self.edges.append([])
        self.free.append([])
        self.edges[state].append((word, len(self.edges) - 1))
        return len(self.edges) - 1

    def _close(self, states: set[int]) -> set[int]:
        waiting = list(states)
        while waiting:
            for nxt in self.free[waiting.pop()]:
                if nxt not in states:
                    states.add(nxt)
                    waiting.append(nxt)
        return states

    def accepts(self, words: Iterable[bytes]) -> bool:
        """Whether a stretch from the first of these words on matches the template."""
        states = self._close({0})
        for word in words:
            if self.last in states and word not in self.barred:
                return True
            states = self._close({nxt for s in states for wanted, nxt in self.edges[s] if wanted is None or wanted == word})
            if not states:
                return False
        return self.last in states

    def found(self, joined: bytes) -> bool:
        """Whether any place of a text, given as words between single blanks, matches."""
        at = joined.find(self.opening)
        while at >= 0:
            if self.accepts(words_from(joined, at)):
                return True
            at = joined.find(self.opening, at + 1)
        return False


def scan_licenses(
    docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, phrases: dict[str, str] = PHRASES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """License phrases and notices of every whole text, one row per row of ``docs``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell where
    phrases stand, counting words from 0; ``labels`` adds those of matching
    templates.  ``score`` is 1 where a template matches, 0.5 where only a phrase
    does, else 0.  A null text has no words, and no labels are an empty string.
    """

    def make():
        compiled = [Template(label, wording) for label, wording in templates]
        wanted = [(f" {phrase} ".encode(), label) for phrase, label in phrases.items()]

        def scan(ids, texts):
            rows = []
            for text in texts:
                words = (text or "").encode().translate(AS_WORDS).split()
                joined = b" " + b" ".join(words) + b" "
                places, base = [], set()
                for phrase, label in wanted:
                    at, last, word = joined.find(phrase), 0, 0
                    while at >= 0:
                        word += joined.count(b" ", last, at)
                        places.append(word)
                        base.add(label)
                        last, at = at, joined.find(phrase, at + 1)
                if text and not text.isascii():
                    joined = b" " + b" ".join(MARKS.sub(" ", text).encode().translate(AS_WORDS).split()) + b" "
                for other, usual in SPELLINGS.items():
                    joined = joined.replace(other, usual)
                notices = {t.label for t in compiled if t.found(joined)}
                rows.append((len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(base | notices)), 1.0 if notices else 0.5 if base else 0.0))
            out = pd.DataFrame(rows, columns=["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]).assign(doc_id=ids.to_numpy())
            return out.astype({"first_word": "Int64", "last_word": "Int64"})

        return scan

    return map_texts(docs, make, SCHEMA, id_col, text_col)
