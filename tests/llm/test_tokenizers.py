"""The sentencepiece encoder and the alignment of two tokenizers, against the libraries themselves."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.conftest import prose
from tillstream.llm import alignment, pieces
from tillstream.llm.tokens import tokenizer_path

# Letters that merge in many ways, unknown letters, runs of spaces, and the mark that stands for a space.
ALPHABETS = ["the intion", "aab ", "漢字仮名 の", "0123456789", "()[]{};=+-*/<>\n\t ", "éèüößñ ", "😀😃▁ a", "  ", " .,\n", "é\x00​ x"]
ODD_TEXTS = [None, "", " ", " a", "a ", "\n", "\na", "a\n\n b", "x" + " " * 40 + "y", "<s></s><unk><0x41><|endoftext|>", "a▁b", "ﬁ ｆ", "don't"]


@pytest.fixture(scope="module")
def encoder():
    return pieces.piece_encoder(tokenizer_path("piece_bpe_32k.model"))


def mixed_texts(n):
    rng = random.Random(4)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(1, 30))) for letters in ALPHABETS for _ in range(n)]


def test_ids_equal_those_of_the_library(encoder):
    texts = [*mixed_texts(400), *filter(None, ODD_TEXTS), *(" " * n + "the" for n in range(120)), prose(1, 3000)]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.library.encode(text), text


def test_documents_decode_to_what_the_library_decodes(frame, encoder):
    rows = list(enumerate([*ODD_TEXTS, "same", "same", prose(2, 50_000)]))
    found = {row.doc_id: row for row in pieces.encode_pieces(frame(rows), tokenizer_path("piece_bpe_32k.model")).collect()}
    for doc_id, text in rows:
        ids = encoder.library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(found[doc_id].ids, "<u4").tolist() == ids and found[doc_id].decoded == encoder.library.decode(ids)
    assert pieces.encode_pieces(frame([]), tokenizer_path("piece_bpe_32k.model")).count() == 0


def plain_alignment(aligner, text):
    """Links and groups from the byte span of every token."""
    mark = alignment.SPACE
    if not text or mark in text:
        return [], [], [], []
    a = aligner.a.tokenizer.encode(" " + text, add_special_tokens=False).ids
    b = aligner.b.library.encode(text)
    a_ends, b_ends = np.cumsum(aligner.a_sizes[a]).tolist(), np.cumsum(aligner.b_sizes[b]).tolist()
    assert a_ends[-1] == b_ends[-1] == len(text.encode()) + 1
    spans = [list(zip(ids, [0, *ends], ends)) for ids, ends in ((a, a_ends), (b, b_ends))]
    links = [(x, y) for x, start, end in spans[0] for y, other, other_end in spans[1] if start < other_end and other < end]
    groups, start = [], 0
    for cut in sorted(set(a_ends) & set(b_ends)):
        groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= cut) for side in spans))
        start = cut
    return a, b, links, groups


def test_alignments_equal_the_plain_overlap_of_spans(spark, frame, scratch):
    texts = [*ODD_TEXTS, *mixed_texts(6), prose(5, 300), prose(5, 300), prose(6, 30) + "\n" + prose(7, 30)]
    docs = frame([(i % 90, text) for i, text in enumerate(texts)])
    paths = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    alignment.align_texts(docs, *paths).write.parquet(f"{scratch}/texts")
    aligned = spark.read.parquet(f"{scratch}/texts")
    alignment.pair_counts(aligned).write.parquet(f"{scratch}/pairs")
    counts = spark.read.parquet(f"{scratch}/pairs")
    plain = {text: plain_alignment(alignment.aligner(*paths), text) for text in texts}
    expected = Counter(link for text in texts for link in set(plain[text][2]))
    assert {(row.a, row.b): row["count"] for row in counts.collect()} == expected
    most = Counter()
    for (a, _), n in expected.items():
        most[a] = max(most[a], n)
    rows = {bytes(row.key): row for row in aligned.collect()}
    assert sum(row.copies for row in rows.values()) == sum(bool(text) for text in texts)
    for measured in (alignment.link_measures(aligned, counts), alignment.link_measures(aligned, counts, pairs_at_once=100)):
        sums = {bytes(row.key): row for row in measured.collect()}
        for text in filter(None, texts):
            key, (a, b, links, groups) = hashlib.sha256(text.encode()).digest(), plain[text]
            row = rows[key]
            assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(groups), len(links))
            assert row.groups_sha256 == (hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            assert sums[key].n_best == sum(expected[link] == most[link[0]] for link in links)
            assert sums[key].count_sum == sum(expected[link] for link in links)
