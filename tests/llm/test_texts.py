"""Operators that look at one text at a time."""

import os
import re
import zlib

import numpy as np
from tokenizers import Tokenizer

from clickmart.llm import bpe, language, licenses, quality, token_files, toxicity
from clickmart.llm.queries import read_vocabulary
from clickmart.session import scratch_path
from tests.llm.rows import odd_texts, prose, table

MIXED = ["The thing's 12 naïve CAFÉS...", "a<|endoftext|>b", "漢字 🙂 ｆｕｌｌ", "don't‍stop\x1cnow İ", "The Cat's. Ab, É. é, İ. \u0958. x1, A. . , ǅ! 'll, s.", "!!!!????", "  ", ""]


def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_byte_pairs_equal_the_tokenizers_library():
    encoder, library = bpe.Encoder(read_vocabulary()), tokenizer()
    for text in [*MIXED, *(t or "" for _, t in odd_texts())]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == ids
        assert encoder.decode(ids).decode() == library.decode(ids, skip_special_tokens=False)


def test_byte_pair_digests_keep_every_row(spark):
    rows = odd_texts()
    found = bpe.round_trips(table(spark, rows), read_vocabulary()).collect()
    assert len(found) == len(rows) and {r["n_tokens"] for r in found if r["doc_id"] in (5, 6, 7)} == {0}
    assert bpe.round_trips(table(spark, []), read_vocabulary()).count() == 0


def test_byte_pairs_are_returned_whole(spark):
    library, rows = tokenizer(), list(enumerate(MIXED))
    found = bpe.round_trips(table(spark, rows), read_vocabulary(), whole=True).collect()
    assert len(found) == len(rows)
    for row in found:
        ids = library.encode(dict(rows)[row.doc_id], add_special_tokens=False).ids
        assert row.token_ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)


def test_words_and_ids_are_held_once():
    encoder = bpe.Encoder(read_vocabulary())
    encoder.encode("some plain words")
    for kept, piece in zip(encoder.chunks, encoder.pieces, strict=True):
        assert kept is piece and encoder.chunks[kept] is encoder.pieces[piece]


def test_token_files_read_back(spark, monkeypatch):
    monkeypatch.setattr(token_files, "IDS_PER_FILE", 500)
    rows = [(i, t) for i, t in odd_texts() if i is not None and i < 13] + [(k, m) for k, m in enumerate(MIXED, 20)]
    folder, library = scratch_path(spark, "token-test"), tokenizer()
    token_files.write_token_files(table(spark, rows), folder, read_vocabulary())
    at, expected = 0, []
    for key, text in sorted(rows):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected.append((key, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    assert [tuple(r) for r in token_files.read_token_files(spark, folder).orderBy("doc_id").collect()] == expected


def test_boundaries_select():
    ends = np.cumsum(np.random.default_rng(1).integers(0, 5_000, 700))
    packed = token_files.Boundaries.pack(ends)
    assert packed.all().tolist() == ends.tolist() == [packed.select(i) for i in range(len(ends))]


def test_quality_measures_equal_a_plain_count(spark):
    rows = [(i, t) for i, t in odd_texts() if i is not None and i < 12] + [(20, "a b c d e\n" * 7 + "#$ x"), (21, "a\n\nb\n \na\nc a b")]
    for found in quality.judge(table(spark, rows).select("doc_id", "text")).collect():
        text = dict(rows)[found["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (found["n_words"], found["word_chars"], found["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert (found["n_dup_lines"], found["n_symbols"]) == (len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text)))
        assert found["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (found["base_failed"] and found["kept"])


def test_languages_of_held_out_texts(spark):
    vocabulary = {"en": "the house and river walk under green light with people", "de": "das haus und fluss gehen unter gruenem licht mit leuten"}
    draw = np.random.default_rng(3)
    texts = [(lang, " ".join(draw.choice(words.split(), 30))) for lang, words in vocabulary.items() for _ in range(40)]
    learned = language.learn_dictionaries(spark.createDataFrame(texts[::2], "lang string, text string"))
    asked = table(spark, [*enumerate(t for _, t in texts[1::2]), (900, None), (901, "12 !"), (None, "das haus")])
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(asked, learned).collect()}
    assert [found[k] for k in range(40)] == [lang for lang, _ in texts[1::2]] and found[900] == found[901] == "und"
    assert {r["lang_pred"] for r in language.identify_languages(asked, {}).collect()} == {"und"}


def test_languages_behind_a_common_opening(spark):
    vocabulary = {"en": "the house and river walk under green light with people", "de": "das haus und fluss gehen unter gruenem licht mit leuten"}
    draw = np.random.default_rng(4)
    opening = "avis de la bibliotheque " * 50
    texts = [(lang, opening + " ".join(draw.choice(words.split(), 1_500))) for lang, words in vocabulary.items() for _ in range(20)]
    learned = language.learn_dictionaries(spark.createDataFrame(texts, "lang string, text string"))
    asked = table(spark, list(enumerate(vocabulary.values())))
    assert {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(asked, learned).collect()} == {0: "en", 1: "de"}


def test_license_phrases_and_notices(spark):
    rows = [(1, "Released under the terms of the MIT License. (MIT-License)"), (2, "under an apache, license"), (3, "Licensed under the GNU General Public License version 3"), (4, None), (5, "summit license")]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(table(spark, rows)).collect()}
    assert (found[1]["n_base"], found[1]["first_word"], found[1]["last_word"], found[1]["labels"]) == (2, 6, 8, "mit,mit-notice")
    assert (found[2]["base_labels"], found[2]["score"]) == ("apache", 0.5)
    assert found[3]["labels"] == "gpl,gpl-3" and found[4]["n_words"] == 0 and found[5]["base_labels"] == ""


def test_creative_commons_notices_keep_their_restrictions(spark):
    kinds = ["BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"]
    rows = [(k, f"Licensed under CC {kind}{version}") for version in (" 4.0.", ".", " 2.5", "") for k, kind in enumerate(kinds)]
    found = {(r["doc_id"], r["labels"]) for r in licenses.scan_licenses(table(spark, rows)).collect()}
    assert found == {(k, f"cc-{kind.lower()}") for k, kind in enumerate(kinds)}


def test_license_texts_with_changed_conditions_are_refused(spark):
    liable = "IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY"
    texts = {
        "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the “Software”), "
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and "
        "this permission notice shall be included in all copies or substantial portions of the Software. @ THE SOFTWARE IS PROVIDED “AS IS”, WITHOUT WARRANTY OF ANY KIND, "
        "EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NON-INFRINGEMENT. "
        f"{liable} CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE "
        "OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
        "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
        "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation "
        "and/or other materials provided with the distribution. @ THIS SOFTWARE IS PROVIDED BY THE AUTHORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, "
        "BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. "
        f"{liable} DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; "
        "LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT "
        "(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright "
        "notice and this permission notice appear in all copies. @ THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE "
        f"INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. {liable} SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER "
        "RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE "
        "OR PERFORMANCE OF THIS SOFTWARE.",
    }
    # The added condition is made up for the test.
    rows = [(k, text.replace("@", added)) for added in ("", "It must not be used on Sundays.") for k, text in enumerate(texts.values(), 10 * bool(added))]
    found = {r["doc_id"]: r["labels"] for r in licenses.scan_licenses(table(spark, rows)).collect()}
    assert found == {0: "mit-text", 1: "bsd", 2: "isc", 10: "", 11: "", 12: ""}


def test_toxicity_sees_through_disguise(spark):
    # "zorgle" is a made-up insult for the test.
    clean, rude = [prose(k, 20) for k in range(60)], [f"{prose(100 + k, 20)} you zorgle" for k in range(60)]
    docs = table(spark, list(enumerate(clean + rude)))
    labels = spark.createDataFrame([(k, int(k >= 60)) for k in range(120)], "doc_id long, toxic int")
    model = toxicity.learn(labels, docs)
    asked = table(spark, [(1, prose(500)), (2, "you Z0RGL3 there"), (3, "zоrgle"), (4, None), (5, "")])  # the last "о" is Cyrillic
    score = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(asked, model).collect()}
    assert min(score[2], score[3]) > 0.5 > 0.3 > max(score[1], score[4], score[5])
    assert toxicity.learn(labels.where("toxic = 0"), docs).lexicon == {}
