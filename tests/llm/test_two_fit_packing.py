"""Packing against the tokenizer library and against the fewest possible sequences."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from revtide.llm import two_fit_packing
from tests.llm.texts import SCHEMA, documents


@pytest.mark.parametrize("size,group", [(64, 7), (4096, 20_000)])
def test_all_tokens_once_and_without_gaps(spark, monkeypatch, size, group):
    monkeypatch.setattr(two_fit_packing, "PIECES_PER_GROUP", group)
    docs = documents(spark)
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = []
    for r in docs.collect():
        ids = [*model.encode(r.text or "", add_special_tokens=False).ids, 1]
        for k in range(0, len(ids), size):
            own = ids[k : k + size]
            want.append((str(r.doc_id), k // size, k, len(own), zlib.crc32(np.array(own, "<u4").tobytes()), own))
    got = two_fit_packing.pack(docs, size=size).collect()
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32, r.ids) for r in got) == sorted(want)
    ends: dict[int, int] = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= size
    assert len(ends) <= 1 + -(-sum(ends.values()) // size)


def test_words_of_all_latin_characters():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        words = two_fit_packing.WordIds(f.read())
    marks = "".join(map(chr, range(0x300, 0x303)))
    for c in map(chr, range(0x260)):
        for word in (f"a{c}b", f"{c}1'S{c}", f"E{c}{marks}", c):
            own = np.frombuffer(b"".join(words[w] for w in word.encode().split()), "<u4").tolist()
            assert own == words.tokenizer.encode(word, add_special_tokens=False).ids, ascii(word)


def test_odd_texts(spark):
    """Blanks of other scripts, case, joined marks and special tokens in the text."""
    texts = ["a b c\x1cd", "İSTANBUL ΟΔΟΣ Straße", "é ́x", "x<|endoftext|>y", "it's 2024—don't", "word " * 3]
    rows = [(i, t, None, None, None, None, None, None) for i, t in enumerate(texts)]
    got = two_fit_packing.pack(spark.createDataFrame(rows, SCHEMA)).collect()
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert {r.doc_id: r.ids for r in got} == {i: [*model.encode(t, add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    assert two_fit_packing.pack(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_short_piece_makes_room_for_two():
    """6 + 3 leaves a gap in a sequence of 10; 6 + (2 + 2) leaves none."""
    assert two_fit_packing.fill_one(np.bincount([6, 3, 2, 2], minlength=11), 10) == {6: 1, 2: 2}
    assert two_fit_packing.fill_one(np.bincount([6, 3, 2], minlength=11), 10) == {6: 1, 3: 1}
    assert two_fit_packing.fill_one(np.bincount([7, 2, 1, 1], minlength=11), 10) == {7: 1, 2: 1, 1: 1}


def test_plan_needs_few_sequences():
    rng = np.random.default_rng(5)
    for size in (50, 700):
        lengths = np.minimum(size, rng.lognormal(np.log(size / 4), 1, 20_000).astype(int) + 1)
        there = np.bincount(lengths, minlength=size + 1)
        rows = two_fit_packing.plan(there, size)
        sequences = 0
        for length in range(1, size + 1):
            own = rows[rows[:, 0] == length]
            ends = np.append(own[1:, 1], there[length])
            sequences = max([sequences, *(own[:, 3] + -(-(ends - own[:, 1]) // own[:, 2]))])
        assert lengths.sum() / size <= sequences <= 1.002 * lengths.sum() / size + 1
