"""What tasks remember stays small, whatever the texts are."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from habitat.llm import bpe, near_duplicates, toxicity

# Made up for this test: long passages without spaces, each different, with some that repeat.
PASSAGES = ["".join(chr(0x4E00 + (i * 37 + k * k) % 5000) for k in range(1500)) for i in range(40)]
TEXTS = [*PASSAGES, PASSAGES[0] + " and some words, " + PASSAGES[1], "and some words", "", "x" * 5000, *PASSAGES[:5]]


@pytest.mark.parametrize("kind", [bpe.Vocabulary, bpe.LibraryVocabulary])
def test_encoder_forgets_long_pieces(kind):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, "rb") as f:
        vocabulary = kind(f.read())
    library = Tokenizer.from_file(path)
    library.no_truncation()
    for texts in (TEXTS[:20], TEXTS[20:], TEXTS):
        got = [np.frombuffer(ids, "<u4").tolist() for ids in vocabulary.encode_all(texts)]
        assert got == [library.encode(t, add_special_tokens=False).ids for t in texts]
    kept = {**vocabulary.pieces, **vocabulary.chunks}
    assert kept and max(map(len, kept)) <= bpe.LONGEST


def test_word_tables_forget_long_words():
    hashes, tagger = near_duplicates.Words(), toxicity.Tagger(toxicity.Field({}, -1.0, np.zeros((2, 2)), np.zeros(3)))
    for known in (hashes, tagger):
        first = [known[w] for t in TEXTS for w in t.split()]
        assert first == [known[w] for t in TEXTS for w in t.split()]
        assert known and max(map(len, known)) <= 24
