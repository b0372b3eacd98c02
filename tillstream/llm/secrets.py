"""Finds passwords, keys and tokens in text, source code and configuration files.

Fixed patterns find the usual forms. Beyond them the text is read as code:
assignments in many syntaxes become pairs of a name and a literal, a name that
stands for an earlier literal is followed back to it, and a literal counts as a
secret if the names it ends up under are sensitive and it looks random enough.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from heapq import merge
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.shingles import LOWER, TextGroup, text_groups
from tillstream.tables import read_table

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "literal")
MASK = "[SECRET]"

# How strongly a part of a name says that its value is a secret.
SENSITIVE = {
    "password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "credential": 3, "apikey": 3, "api_key": 3,
    "private_key": 3, "access_key": 3, "token": 2, "auth": 1, "key": 1,
}
# Every sensitive name, and every fixed form but the hexadecimal one, holds one of these.
MARKERS = [word.encode() for word in (*SENSITIVE, "akia") if not any(part in word for part in SENSITIVE if part != word)]
PLACEHOLDER = re.compile(r"(?i)x+|\*+|\.+|<.*>|\$.*|%.*|.*(?:example|changeme|placeholder|your[_-]).*|true|false|none|null")
_NAME, _QUOTED = r"[A-Za-z_][\w.-]*+", r"""("[^"\n]*"|'[^'\n]*')"""
_VALUE = _QUOTED[:-1] + r"""|[^\s"',;#(){}\[\]<>]++)"""
# The forms in which a name meets its value: name = value and name: value, with a type between
# (name: type = "value", name type = "value"), as a key in brackets, and as an element of XML.
PAIRS = [
    re.compile(form, re.ASCII)
    for form in (
        rf"""(?<![\w.-])["']?({_NAME})["']?[ \t]*+(?::=|=>|[:=])[ \t]*+{_VALUE}""",
        rf"""(?<![\w.-])({_NAME})(?:[ \t]*+:[ \t]*+|[ \t]++){_NAME}(?:\[[^\]\n]{{0,40}}\]|<[^>\n]{{0,40}}>)?[ \t]*+=[ \t]*+{_QUOTED}""",
        rf"""\[[ \t]*+["']({_NAME})["'][ \t]*+\][ \t]*+=[ \t]*+{_VALUE}""",
        rf"<({_NAME})>([^<>\s][^<>\n]*+)</",
    )
]
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
READABLE = re.compile(r"[a-z]{4}")
MIN_SCORE = 5.0

HEX_BYTES = np.zeros(256, dtype=bool)
HEX_BYTES[list(b"0123456789abcdef")] = True

Span = tuple[int, int, str]


def _base_spans(text: str) -> list[Span]:
    spans = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return spans + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


def _looks_random(literal: str) -> float:
    """Points for length, mixed characters and entropy."""
    if len(literal) < 8 or PLACEHOLDER.fullmatch(literal):
        return 0.0
    entropy = -sum(n / len(literal) * math.log2(n / len(literal)) for n in Counter(literal).values())
    kinds = sum(any(map(test, literal)) for test in (str.isdigit, str.islower, str.isupper))
    return entropy + kinds - 2


def _sensitivity(name: str) -> int | None:
    """How strongly a name says that its value is a secret; None if not at all.

    The shorter words occur in harmless ones, as in "monkey" and "author", and
    say nothing by themselves unless they are a whole part of the name: without that a
    value with a readable word in it is no secret.
    """
    parts, lowered = {part.lower() for part in NAME_PART.findall(name)}, name.lower()
    return max((points if points > 2 or word in parts else 0 for word, points in SENSITIVE.items() if word in lowered), default=None)


def _assigned_literals(text: str) -> Iterator[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through other names."""
    literals: dict[str, tuple[int, int]] = {}
    found = set()
    for pair in merge(*(form.finditer(text) for form in PAIRS), key=re.Match.start):
        name, value = pair[1], pair[2]
        quoted = value[0] in "\"'"
        if not quoted and value in literals:
            start, end = literals[value]
        else:
            start, end = pair.start(2) + quoted, pair.end(2) - quoted
        literals[name] = start, end
        weight, literal = _sensitivity(name), text[start:end]
        if weight is None or (weight == 0 and READABLE.search(literal)):
            continue
        if weight + _looks_random(literal) >= MIN_SCORE and (start, end) not in found:
            found.add((start, end))
            yield start, end


def find_secrets(text: str) -> list[Span]:
    """(start, end, kind) of every secret, by start and then by kind; positions count characters."""
    spans = _base_spans(text)
    starts = sorted(start for start, _, _ in spans)
    reached = [0, *accumulate((end for _, end, _ in sorted(spans)), max)]
    for start, end in _assigned_literals(text):
        if reached[bisect_right(starts, start)] < end:  # no span that begins before it covers it
            spans.append((start, end, "literal"))
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def suspicious_texts(group: TextGroup) -> np.ndarray:
    """Numbers of the texts that hold a marker word or a long run of hexadecimal digits; no other text has a secret."""
    starts, ends, _ = group.runs(~HEX_BYTES[group.data])
    places = starts[ends - starts >= 24].tolist()
    data = LOWER[group.data].tobytes()
    for marker in MARKERS:
        at = data.find(marker)
        while at >= 0:
            places.append(at)
            at = data.find(marker, at + 1)
    return np.unique(np.searchsorted(group.offsets, places, side="right") - 1).astype(np.int64)


def _describe(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def secret_spans(docs: DataFrame) -> DataFrame:
    """One row per document: counts of the fixed forms, a checksum of their places, and all spans.

    A null or empty text has no secrets. Repeated rows each get their own row.
    """
    names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = (0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
        for batch in batches:
            rows = [nothing] * batch.num_rows
            for group in text_groups(batch.column(1)):
                for row in (suspicious_texts(group) + group.first_row).tolist():
                    spans = find_secrets(batch.column(1)[row].as_py())
                    counts = Counter(kind for _, _, kind in spans)
                    base = _describe([span for span in spans if span[2] != "literal"])
                    digest = hashlib.sha256(base.encode()).hexdigest()
                    rows[row] = (counts["assign"], counts["access"], counts["hex"], digest, _describe(spans))
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64()] * 3 + [pa.string()] * 2
            arrays = [pa.array(column, kind) for column, kind in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=names)

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def mask(text: str, spans: list[Span]) -> str:
    """The text with every span, and every overlap of spans, replaced by ``MASK``."""
    parts, done = [], 0
    for start, end, _ in spans:
        if start >= done:
            parts += [text[done:start], MASK]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_secrets(docs: DataFrame) -> DataFrame:
    """All documents with their columns; secrets in ``text`` are masked."""
    at = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at)
            changed = {}
            for group in text_groups(texts):
                for row in (suspicious_texts(group) + group.first_row).tolist():
                    text = texts[row].as_py()
                    changed[row] = mask(text, find_secrets(text))
            if changed:
                marked = np.zeros(len(texts), dtype=bool)
                marked[list(changed)] = True
                new = pa.array([changed[row] for row in sorted(changed)], texts.type)
                batch = batch.set_column(at, batch.schema.field(at), pc.replace_with_mask(texts, pa.array(marked), new))
            yield batch

    return docs.mapInArrow(clean, docs.schema)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all of ``documents``."""
    return secret_spans(read_table(spark, tables_dir, "documents"))
