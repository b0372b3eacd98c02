"""Scores texts for insults with a string-kernel support vector machine.

Two words are alike if they share many subsequences of three characters, and a
subsequence counts less the more characters it skips. So an insult stays close
to its disguised forms, with characters put in or left out. The kernel is
approximated from a few landmark words (Nyström), and the trained machine is
folded back into one weight for each triple of characters, which makes a score
a sum of table entries.

A text is as toxic as its two worst words are on average, since a single word
can resemble an insult by chance. Labels are known for whole texts only, so
training picks the word that gives each toxic text away and repeats that choice
as the machine improves; every word of the other texts is a counterexample.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.language import fold
from tillstream.llm.shingles import TextGroup, text_groups
from tillstream.tables import read_table

DECAY = 0.6
STEPS = [(1 + a, 2 + a + b, DECAY ** (a + b)) for a in range(3) for b in range(3 - a)]
# Pairs near the start or the end of a word, with the edge itself as the third character.
EDGES = [(0, 1, 1.0), (0, 2, DECAY), (1, 2, DECAY)]
# Enough for the insults of several languages; with fewer, those of the most frequent one take all places.
LANDMARKS = 600
TOXIC_TEXTS = 600
OTHER_TEXTS = 2400
COUNTEREXAMPLES = 6000
ROUNDS = 4
FEATURE_BLOCK = 2000
LEAST_TEXTS = 3
LONGEST_TRAINING_TEXT = 50_000

# Letters fold to 1-26, digits and signs to the letters that they stand in for, anything else to 27-31.
CODES = (np.arange(256) % 5 + 27).astype(np.int64)
for _char, _code in [*zip("abcdefghijklmnopqrstuvwxyz", range(1, 27)), *((a, ord(b) - 96) for a, b in zip("013457@$", "oieastas"))]:
    CODES[ord(_char)] = _code


def word_scores(group: TextGroup, weights: np.ndarray) -> np.ndarray:
    """For each word the normed sum of the weights of its gapped triples; ``weights`` has a row for each triple."""
    starts, ends, _ = group.words
    shape = (len(starts), *weights.shape[1:])
    if not len(starts):
        return np.zeros(shape, dtype=np.float32)
    codes = np.concatenate([CODES[group.data], np.zeros(4, np.int64)])
    n = len(group.data)
    word = np.full(n + 4, -1, dtype=np.int32)
    word[:n] = np.searchsorted(starts, np.arange(n), side="right") - 1
    total, norm = np.zeros(shape, dtype=np.float32), np.zeros(len(starts), dtype=np.float32)
    sizes = ends - starts
    for second, third, decay in STEPS:
        at = np.flatnonzero(word[third : n + third] == word[:n])
        at = at[at < ends[word[at]] - third]
        triples = (codes[at] << 10) | (codes[at + second] << 5) | codes[at + third]
        owners = word[at]
        if len(at):
            heads = np.flatnonzero(np.concatenate([[True], owners[1:] != owners[:-1]]))
            total[owners[heads]] += np.add.reduceat(weights[triples], heads, axis=0) * np.float32(decay)
        norm += np.maximum(sizes - third, 0) * np.float32(decay * decay)
    for first, second, decay in EDGES:
        at = np.flatnonzero(sizes > second)
        total[at] += weights[(codes[starts[at] + first] << 5) | codes[starts[at] + second]] * np.float32(decay)
        total[at] += weights[(codes[ends[at] - 1 - second] << 10) | (codes[ends[at] - 1 - first] << 5)] * np.float32(decay)
        norm[at] += np.float32(2 * decay * decay)
    norm = np.sqrt(np.maximum(norm, 1))
    return total / (norm[:, None] if weights.ndim == 2 else norm)


def _as_group(words: list[str]) -> TextGroup:
    [group] = text_groups(pa.array(words), lower=True, group_bytes=1 << 40)
    return group


def _triple_vectors(words: list[str]) -> np.ndarray:
    """The normed triple weights of each word, one column per word."""
    vectors = np.zeros((1 << 15, len(words)), dtype=np.float32)
    for column, word in enumerate(words):
        codes, norm = CODES[np.frombuffer(word.lower().encode(), np.uint8)], 0.0
        for second, third, decay in STEPS:
            for i in range(len(codes) - third):
                vectors[(codes[i] << 10) | (codes[i + second] << 5) | codes[i + third], column] += decay
                norm += decay * decay
        for first, second, decay in EDGES:
            if len(codes) > second:
                vectors[(codes[first] << 5) | codes[second], column] += decay
                vectors[(codes[-1 - second] << 10) | (codes[-1 - first] << 5), column] += decay
                norm += 2 * decay * decay
        vectors[:, column] /= max(norm, 1) ** 0.5
    return vectors


def _train_machine(features: np.ndarray, labels: np.ndarray, costs: np.ndarray, epochs: int = 15) -> np.ndarray:
    """Linear support vector machine by dual coordinate descent; the last feature is the constant."""
    rng = np.random.default_rng(7)
    weights, alpha = np.zeros(features.shape[1]), np.zeros(len(features))
    squares = (features * features).sum(axis=1) + 1e-9
    for _ in range(epochs):
        for i in rng.permutation(len(features)).tolist():
            slope = labels[i] * (features[i] @ weights) - 1
            new = min(max(alpha[i] - slope / squares[i], 0.0), costs[i])
            if new != alpha[i]:
                weights += (new - alpha[i]) * labels[i] * features[i]
                alpha[i] = new
    return weights


@dataclass
class InsultModel:
    """One weight per character triple, and the line from the worst words' score to a probability."""

    weights: np.ndarray
    offset: float
    scale: float

    def worst(self, group: TextGroup) -> np.ndarray:
        """The mean score of each text's two worst words; a text without words gets the lowest score there is."""
        scores, bounds = word_scores(group, self.weights), group.words[2]
        worst, sizes = np.full(len(group), -np.inf), np.diff(bounds)
        filled = sizes > 0
        if filled.any():
            heads = bounds[:-1][filled]
            first = np.maximum.reduceat(scores, heads)
            at = np.flatnonzero(scores == np.repeat(first, sizes[filled]))
            scores[at[np.searchsorted(at, heads)]] = -np.inf
            second = np.maximum.reduceat(scores, heads)
            worst[filled] = (first + np.where(np.isfinite(second), second, first)) / 2
        return worst

    def probability(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip(self.scale * (self.offset - worst), -50, 50)))


def _disguises(word: str, rng: np.random.Generator) -> list[str]:
    """The word with a character put in, and with one left out."""
    at = int(rng.integers(1, max(2, len(word) - 1)))
    return [word[:at] + str(rng.choice(list(".-*x"))) + word[at:], word[:at] + word[at + 1 :]]


def _telling_words(bags: list[list[str]], clean: Counter) -> set[str]:
    """Words that give toxic texts away: they are in several of them and rare elsewhere.

    Copies of one text share all their words, so only one of them counts.
    """
    distinct: list[set[str]] = []
    for bag in map(set, bags):
        if all(2 * len(bag & other) < min(len(bag), len(other)) for other in distinct):
            distinct.append(bag)
    shown = Counter(w for bag in distinct for w in bag)
    return {w for w, n in shown.items() if n / (1 + 20 * clean[w]) >= LEAST_TEXTS}


def train_insult_model(toxic: list[str], others: list[str]) -> InsultModel:
    """Learns from whole texts that are toxic and whole texts that are not."""
    rng = np.random.default_rng(8)
    bags = [sorted({w for w in text.lower().split() if 3 <= len(w) <= 40}) for text in toxic]
    clean = Counter(w for text in others for w in set(text.lower().split()) if len(w) <= 40)
    bags = [bag for bag in bags if bag]
    if not bags or not clean:
        return InsultModel(np.zeros(1 << 15, np.float32), 1.0, 1.0)
    telling = _telling_words(bags, clean)
    bags = [own for bag in bags if (own := [w for w in bag if w in telling])] or bags
    witnesses = [w for bag in bags for w in bag]
    vocabulary = sorted(clean)
    known = _as_group(vocabulary)
    counter = [vocabulary[i] for i in rng.permutation(len(vocabulary))[:COUNTEREXAMPLES]]
    for _ in range(ROUNDS):
        frequent = [w for w, _ in Counter(witnesses).most_common(2 * LANDMARKS // 3)]
        landmarks = frequent + counter[-(LANDMARKS - len(frequent)) :]
        vectors = _triple_vectors(landmarks)
        values, axes = np.linalg.eigh(vectors.T @ vectors)
        whiten = axes[:, values > 1e-4] / np.sqrt(values[values > 1e-4])
        positive = witnesses + [d for w in frequent for _ in range(4) for d in _disguises(w, rng)]
        examples = positive + counter
        blocks = [examples[i : i + FEATURE_BLOCK] for i in range(0, len(examples), FEATURE_BLOCK)]
        features = np.concatenate([word_scores(_as_group(block), vectors) @ whiten for block in blocks])
        features = np.concatenate([features, np.ones((len(features), 1))], axis=1)
        labels = np.repeat([1.0, -1.0], [len(positive), len(counter)])
        costs = np.full(len(labels), 10.0)
        machine = _train_machine(features, labels, costs)
        weights = (vectors @ (whiten @ machine[:-1])).astype(np.float32)
        # The words of clean texts that score highest become counterexamples, and each toxic text shows its worst word.
        scores = word_scores(known, weights)
        counter = list(dict.fromkeys(counter + [vocabulary[i] for i in np.argsort(-scores)[:500]]))
        witnesses = [bag[int(np.argmax(word_scores(_as_group(bag), weights)))] for bag in bags] + [w for bag in bags for w in bag]
    model = InsultModel(weights, 0.0, 1.0)
    worst = [np.concatenate([model.worst(g) for g in text_groups(pa.array(texts), lower=True)]) for texts in (toxic, others)]
    return InsultModel(weights, *_best_line(*worst))


def _best_line(toxic: np.ndarray, others: np.ndarray) -> tuple[float, float]:
    """The score with the fewest mistakes on either side, a false alarm counting double, and the slope there."""
    toxic, others = np.sort(toxic), np.sort(others)
    cuts = np.unique(np.concatenate([toxic, others]))
    cuts = (cuts[1:] + cuts[:-1])[np.isfinite(cuts[:-1])] / 2 if len(cuts) > 1 else cuts
    missed = np.searchsorted(toxic, cuts)
    alarms = len(others) - np.searchsorted(others, cuts)
    mistakes = missed + 2 * alarms
    best = cuts[mistakes == mistakes.min()]
    return float(np.median(best)), 3.0


def labelled_texts(docs: DataFrame, labels: DataFrame, toxic: int, limit: int) -> list[str]:
    """About ``limit`` texts with this label, drawn by a hash of the id over the whole table."""
    chosen = labels.filter(F.col("toxic") == toxic).select("doc_id")
    share = min(1.0, limit / max(chosen.count(), 1))
    chosen = chosen.filter(F.pmod(F.xxhash64(F.col("doc_id"), F.lit(9)), F.lit(1 << 20)) < share * (1 << 20))
    rows = docs.join(chosen.distinct(), "doc_id").filter(F.length("text") <= LONGEST_TRAINING_TEXT)
    return [r["text"] for r in sorted(rows.select("doc_id", "text").collect())]


def score_toxicity(docs: DataFrame, model: InsultModel) -> DataFrame:
    """One row per document: ``score`` from 0 to 1 and ``predicted``, 1 from a score of 0.5 on.

    Null and empty texts score 0. Repeated rows each get their own row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch.column(1), lower=True):
                scores = shared.value.probability(shared.value.worst(group))
                ids = batch.column(0).slice(group.first_row, len(group))
                columns = [ids, pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "score", "predicted"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(score, "doc_id long, score double, predicted int")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones; the others are held out."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").filter(fold(5) != 0)
    model = train_insult_model(labelled_texts(docs, labels, 1, TOXIC_TEXTS), labelled_texts(docs, labels, 0, OTHER_TEXTS))
    return score_toxicity(docs, model).select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")
