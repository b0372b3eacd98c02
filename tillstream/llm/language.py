"""Tells the language of a text with a small convolutional network over bytes.

A text is cut into windows of fixed length. Filters of several widths slide
over the bytes of a window, each filter keeps its strongest answer, and a
softmax over those answers gives the language. A text gets the mean over all of
its windows, weighted by their length. The network is trained in numpy on
labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.shingles import TextGroup, text_groups
from tillstream.tables import read_table

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 16
CODES = 8
TEXTS_PER_LANGUAGE = 300
WINDOWS_PER_TEXT = 6
EPOCHS = 6
BATCH = 64
WINDOWS_AT_ONCE = 2048
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """Embedding of bytes, one filter bank per width, and the softmax layer."""

    languages: list[str]
    codes: np.ndarray
    banks: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str]) -> ByteNetwork:
        rng = np.random.default_rng(4)

        def drawn(*shape: int, scale: float) -> np.ndarray:
            return (rng.standard_normal(shape) * scale).astype(np.float32)

        banks = [drawn(width * CODES, FILTERS, scale=(width * CODES) ** -0.5) for width in WIDTHS]
        output = drawn(FILTERS * len(WIDTHS), len(languages), scale=0.1)
        return cls(languages, drawn(256, CODES, scale=1.0), banks, output, np.zeros(len(languages), np.float32))

    def _answers(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """The strongest answer of every filter, where it was, and the embedded spans of each width."""
        coded = self.codes[windows].reshape(len(windows), -1)
        best, places, spans = [], [], []
        for width, bank in zip(WIDTHS, self.banks):
            steps = windows.shape[1] - width + 1
            shape, strides = (len(windows), steps, width * CODES), (coded.strides[0], CODES * 4, 4)
            span = np.lib.stride_tricks.as_strided(coded, shape, strides)
            answers = span.reshape(-1, width * CODES) @ bank
            answers = answers.reshape(len(windows), steps, FILTERS)
            best.append(answers.max(axis=1))
            places.append(answers)
            spans.append(span)
        return np.maximum(np.concatenate(best, axis=1), 0), places, spans

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        scores = self._answers(windows)[0] @ self.output + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS, rate: float = 0.01) -> None:
        """Adam on the cross entropy; the same input always gives the same network."""
        rng = np.random.default_rng(5)
        weights = [self.codes, *self.banks, self.output, self.bias]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), BATCH):
                rows = order[at : at + BATCH]
                step += 1
                for i, slope in enumerate(self._slopes(windows[rows], labels[rows])):
                    means[i] += 0.1 * (slope - means[i])
                    squares[i] += 0.001 * (slope * slope - squares[i])
                    scale = rate * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
                    weights[i] -= scale * means[i] / (np.sqrt(squares[i]) + 1e-8)

    def _slopes(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        strongest, places, spans = self._answers(windows)
        scores = strongest @ self.output + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = scores / scores.sum(axis=1, keepdims=True)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ self.output.T) * (strongest > 0)
        codes, banks = np.zeros_like(self.codes), []
        rows = np.arange(len(windows))[:, None]
        for i, (width, bank) in enumerate(zip(WIDTHS, self.banks)):
            own = back[:, i * FILTERS : (i + 1) * FILTERS]
            where = places[i].argmax(axis=1)
            banks.append(np.einsum("nfk,nf->kf", spans[i][rows, where], own))
            to_codes = (own[:, :, None] * bank.T[None]).reshape(len(windows), FILTERS, width, CODES)
            for offset in range(width):
                np.add.at(codes, windows[rows, where + offset], to_codes[:, :, offset])
        return [codes, *banks, strongest.T @ error, error.sum(axis=0)]


def cut_windows(group: TextGroup) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of a group's texts, the text of each, and its bytes; the last one of a text is filled up with spaces."""
    sizes = np.diff(group.offsets)
    counts = -(-sizes // WINDOW)
    texts = np.repeat(np.arange(len(group)), counts)
    within = np.arange(len(texts)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = group.offsets[texts] + within * WINDOW
    lengths = np.minimum(WINDOW, group.offsets[texts + 1] - starts)
    padded = np.concatenate([group.data, np.full(WINDOW, 0x20, np.uint8)])
    windows = padded[starts[:, None] + np.arange(WINDOW)]
    windows[np.arange(WINDOW) >= lengths[:, None]] = 0x20
    return windows, texts, lengths


def train_network(docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> ByteNetwork:
    """Learns from ``text`` and ``lang`` of at most about ``texts_per_language`` documents of each language.

    The documents are drawn by a hash of their id, over the whole table. At
    most about ``WINDOWS_PER_TEXT`` windows of each, from a drawn place, enter the training.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return ByteNetwork.fresh([UNKNOWN])
    languages = sorted(counts)
    share = F.lit(0.0)
    for language in languages:
        share = F.when(F.col("lang") == language, min(1.0, texts_per_language / counts[language])).otherwise(share)
    drawn = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(4)), F.lit(1 << 20)) < share * (1 << 20)
    size = WINDOW * WINDOWS_PER_TEXT
    start = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(5)), F.greatest(F.length("text") - size, F.lit(0)) + 1) + 1
    part = F.substr("text", start.cast("int"), F.lit(size)).alias("text")
    rows = sorted(labelled.filter(drawn).select("doc_id", "lang", part).collect())
    network = ByteNetwork.fresh(languages)
    windows, labels = [], []
    for group in text_groups(pa.array([r["text"] for r in rows], pa.string())):
        own, texts, _ = cut_windows(group)
        windows.append(own)
        labels.append(np.array([languages.index(rows[group.first_row + t]["lang"]) for t in texts], dtype=np.int64))
    if windows:
        network.train(np.concatenate(windows), np.concatenate(labels))
    return network


def predict_language(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """One row per document: ``lang_pred``, a language the network knows, and ``score`` from 0 to 1.

    A text without a letter, an empty or a null one gets ``und`` and score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        names = np.array([*network.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for group in text_groups(batch.column(1)):
                windows, texts, lengths = cut_windows(group)
                total = np.zeros((len(group), len(network.languages)))
                for at in range(0, len(windows), WINDOWS_AT_ONCE):
                    part = slice(at, at + WINDOWS_AT_ONCE)
                    np.add.at(total, texts[part], network.probabilities(windows[part]) * lengths[part, None])
                total /= np.maximum(np.diff(group.offsets), 1)[:, None]
                ids = batch.column(0).slice(group.first_row, len(group))
                own = batch.column(1).slice(group.first_row, len(group))
                letters = np.array([any(map(str.isalpha, text.as_py() or "")) for text in own], dtype=bool)
                best = np.where(letters, total.argmax(axis=1), len(network.languages))
                score = np.where(letters, np.minimum(total.max(axis=1), 1.0), 0.0)
                columns = [ids, pa.array(names[best], pa.string()), pa.array(score, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def fold(parts: int) -> Column:
    """A fixed part of the documents, from 0 on, by the checksum of the id's text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; the others are held out."""
    docs = read_table(spark, tables_dir, "documents")
    predicted = predict_language(docs, train_network(docs.filter(fold(3) != 1)))
    return predicted.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")
