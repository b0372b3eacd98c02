"""Word splitting, hashing and token ids against plain Python."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from tillstream.llm.shingles import text_groups
from tillstream.llm.tokens import SpacedEncoder, WordEncoder, encoder, tokenizer_path

TEXTS = ["a b c d e f", None, "", "  lead", "x", "x y", "a b c d e", "A B c d e f", "é\xa0ü a\x1cb c\td\ne f", "a b c d e f"]


@pytest.mark.parametrize("group_bytes", [1, 20, 1 << 20])
def test_shingles_equal_only_for_equal_words(group_bytes):
    seen = {}
    for group in text_groups(pa.array(TEXTS), lower=True, group_bytes=group_bytes):
        hashes, firsts = group.shingles()
        for i in range(len(group)):
            words = (TEXTS[group.first_row + i] or "").replace("A B", "a b").replace("\t", " ").replace("\n", " ").split(" ")
            words = [w for w in words if w]
            expected = [tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))] if words else []
            own = hashes[firsts[i] : firsts[i + 1]].tolist()
            assert len(own) == len(expected)
            for shingle, value in zip(expected, own):
                assert seen.setdefault(shingle, value) == value
    assert len(set(seen.values())) == len(seen)


@pytest.mark.parametrize(("kind", "name"), [(SpacedEncoder, "byte_bpe_50k.json"), (WordEncoder, "word_bpe_49k.json")])
def test_ids_equal_those_of_the_whole_text(kind, name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs tokenizer files")
    own = encoder(kind, tokenizer_path(name))
    rng = random.Random(3)
    texts = ["", " ", "don't  I'll\tgo\r\nnow", "x\n\n y \n z ", "ΟΔΟΣ İ Straße é", "1234 5,6 !? <|endoftext|> a"]
    texts += ["".join(rng.choice("ab1.'\n\t \xa0é!s") for _ in range(14)) for _ in range(3000)]
    for text in texts:
        expected = np.array(own.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        assert own.encode(text) == expected, repr(text)
