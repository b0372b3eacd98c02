"""Finds personal data in texts: e-mail and IP addresses, card and phone numbers, and look-alikes.

Strict patterns decide the usual forms. Looser generators propose further
spans, overlapping ones included, such as a phone number without a plus sign or
an address written with "at" and "dot". Gradient-boosted trees judge these
candidates by their format and by what stands around them. The trees learn
from candidates that the strict patterns accept, from the same phone numbers and
addresses rewritten in loose forms, and from candidates that nothing speaks for.
A threshold is set for each kind, numbers and addresses, on candidates that took
no part in training. Everything runs as column expressions; the trained trees
become one, too.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.tables import read_table

# Possessive repeats and the look-behinds keep long runs of one character from being tried again from every place.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
LOOSE_NUMBER = r"(?<![A-Za-z0-9+.])\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,18}(?![A-Za-z0-9])"
LOOSE_ADDRESS = r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{2,40}+ ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]{2,40}+(?: ?[\[(](?:dot|DOT)[\])] ?|\.)[A-Za-z]{2,10}+"

SPANS = "array<struct<start:int,end:int,match:string>>"
CONTEXT = 24
CUES = r"(?i)phone|tel|mobile|call|fax|contact|mail|card|visa|account|ssn|passport|address"
TREES, DEPTH = 8, 3
MIN_PRECISION = 0.99
KINDS = ("number", "address")
FEATURES = ("digits", "length", "groups", "spaces", "dots", "dashes", "brackets", "longest", "at", "cue", "quoted")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def spans(text: Column, pattern: str) -> Column:
    """All matches from left to right, as structs of ``start``, ``end`` and ``match``; positions count characters."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    gaps = F.arrays_zip(found.alias("match"), F.transform(F.slice(between, 1, F.size(found)), F.length).alias("gap"))

    def step(state: Column, item: Column) -> Column:
        start = state["end"] + item["gap"]
        end = start + F.length(item["match"])
        new = F.struct(start.alias("start"), end.alias("end"), item["match"].alias("match"))
        return F.struct(end.alias("end"), F.concat(state["spans"], F.array(new)).alias("spans"))

    empty = F.struct(F.lit(0).alias("end"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(gaps, empty, step)["spans"]


def _is_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: F.coalesce(F.regexp_replace(part, "^0+(?=.)", "").try_cast("int") <= 255, F.lit(False)))


def _is_card(match: Column) -> Column:
    digits = F.reverse(_digits(match))

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    luhn = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0
    return F.when(F.length(digits).between(13, 19), luhn).otherwise(False)


def _is_phone(match: Column) -> Column:
    return F.length(_digits(match)).between(9, 15)


STRICT = {
    "email": (EMAIL, lambda match: F.lit(True)),
    "ip": (IP, _is_ip),
    "card": (CARD, _is_card),
    "phone": (PHONE, _is_phone),
}


def _features(text: Column, span: Column) -> dict[str, Column]:
    """Format of the span and its surroundings, as numbers."""
    match = span["match"]

    def count(pattern: str) -> Column:
        return F.length(match) - F.length(F.regexp_replace(match, pattern, ""))

    before = F.substr(text, F.greatest(span["start"] - CONTEXT, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT)))
    return {
        "digits": count("[0-9]"),
        "length": F.length(match),
        "groups": F.size(F.split(match, "[^0-9]+")),
        "spaces": count(" "),
        "dots": count(r"\."),
        "dashes": count("-"),
        "brackets": count("[()]"),
        "longest": F.array_max(F.transform(F.split(match, "[^0-9]+"), F.length)),
        "at": count("@") + F.when(match.rlike(r"[\[(](?:at|AT)[\])]"), 1).otherwise(0),
        "cue": F.when(before.rlike(CUES), 1).otherwise(0),
        "quoted": F.when(before.rlike("[\"'=]$"), 1).otherwise(0),
    }


def _described(text: Column, found: Column) -> Column:
    """The spans with the features of each."""

    def describe(span: Column) -> Column:
        own = (span[name].alias(name) for name in ("start", "end", "match"))
        return F.struct(*own, *(value.cast("double").alias(name) for name, value in _features(text, span).items()))

    return F.transform(found, describe)


def _candidates(text: Column) -> Column:
    """Overlapping proposals of all generators, with the features of each."""
    everything = F.concat(*(spans(text, pattern) for pattern in (EMAIL, IP, CARD, PHONE, LOOSE_NUMBER, LOOSE_ADDRESS)))
    return _described(text, F.filter(everything, lambda span: F.length(span["match"]) >= 7))


def _strict(text: Column, kind: str) -> Column:
    pattern, check = STRICT[kind]
    return F.filter(spans(text, pattern), lambda span: check(span["match"]))


def _loosened(strict: dict[str, Column]) -> Column:
    """Strict phone numbers and addresses at their places, but written in loose forms."""

    def phone(match: Column) -> list[Column]:
        whole = [F.regexp_replace(match, start, "") for start in (r"^\+", r"^\+[0-9]+[ .-]*")]
        return whole + [F.regexp_replace(F.regexp_replace(number, r"^\(", ""), "[ ().-]+", mark) for number in whole for mark in " .-"]

    def email(match: Column) -> list[Column]:
        return [F.regexp_replace(match, r"^(.*)@(.*)\.(.*)$", f"$1{at}$2{dot}$3") for at, dot in ((" [at] ", " [dot] "), ("(at)", "(dot)"), (" [at] ", "."))]

    def rewritten(found: Column, forms: Callable[[Column], list[Column]], loose: str) -> Column:
        def rewrite(span: Column) -> Column:
            return F.array(*(F.struct(span["start"].alias("start"), span["end"].alias("end"), form.alias("match")) for form in forms(span["match"])))

        return F.filter(F.flatten(F.transform(found, rewrite)), lambda span: span["match"].rlike(f"^(?:{loose})$"))

    return F.concat(rewritten(strict["phone"], phone, LOOSE_NUMBER), rewritten(strict["email"], email, LOOSE_ADDRESS))


def _touches(known: Column, candidate: Column) -> Column:
    return F.exists(known, lambda span: (span["start"] < candidate["end"]) & (candidate["start"] < span["end"]))


def _valid(match: Column) -> Column:
    """Whether a strict rule accepts the whole span."""
    accepted = (match.rlike(f"^(?:{pattern})$") & check(match) for pattern, check in STRICT.values())
    return reduce(Column.__or__, accepted)


def _decided(match: Column) -> Column:
    """Numbers that a checksum or a range has settled: as long as a card number, or shaped like an IP address."""
    return F.length(_digits(match)).between(13, 19) | match.rlike(r"^[0-9]+(?:\.[0-9]+){3}$")


class CandidateModel:
    """Boosted trees as a column expression, and the score from which a candidate of each kind counts."""

    def __init__(self, model: GBTClassificationModel | None, thresholds: dict[str, float]):
        self.thresholds = thresholds
        self.trees = [] if model is None else [(w, tree._call_java("rootNode")) for w, tree in zip(model.treeWeights, model.trees)]

    def score(self, candidate: Column) -> Column:
        def value(node) -> Column:
            if node.subtreeDepth() == 0:
                return F.lit(float(node.prediction()))
            split = node.split()
            left = candidate[FEATURES[split.featureIndex()]] <= float(split.threshold())
            return F.when(left, value(node.leftChild())).otherwise(value(node.rightChild()))

        return sum((value(root) * weight for weight, root in self.trees), F.lit(0.0))

    def accepts(self, candidate: Column) -> Column:
        number, address = (F.lit(self.thresholds.get(kind, float("inf"))) for kind in KINDS)
        return self.score(candidate) >= F.when(candidate["at"] > 0, address).otherwise(number) if self.trees else F.lit(False)


def _examples(docs: DataFrame) -> DataFrame:
    """Labelled candidates of the documents, with ``part``, ``kind`` and the features.

    What only may be personal data is no counterexample: pieces of a strict span,
    addresses written with "at", and numbers grouped like a known phone number.
    """
    found = docs.withColumns({kind: _strict(F.col("text"), kind) for kind in STRICT})
    found = found.withColumn("known", F.concat(*STRICT))
    loose = _described(F.col("text"), _loosened({kind: F.col(kind) for kind in STRICT}))
    loose = found.select("part", F.explode(loose).alias("c")).select("part", "c.*").withColumn("label", F.lit(1.0))

    open_question = _touches(F.col("known"), F.col("c")) | (F.col("c.at") > 0)
    label = F.when(_valid(F.col("c.match")), 1.0).when(~open_question, 0.0)
    rows = found.select("part", "known", F.explode(_candidates(F.col("text"))).alias("c")).select("part", "c.*", label.alias("label"))
    shape = F.regexp_replace("match", "[0-9]", "9")
    shapes = loose.select(shape.alias("shape"), F.lit(0.0).alias("label")).distinct()
    rows = rows.filter("label is not null").withColumn("shape", shape).join(F.broadcast(shapes), ["shape", "label"], "left_anti")
    kind = F.when(F.col("at") > 0, KINDS[1]).when(~_decided(F.col("match")), KINDS[0])
    return rows.drop("shape").unionByName(loose).select("part", "label", kind.alias("kind"), *FEATURES)


def train_candidate_model(docs: DataFrame) -> CandidateModel:
    """Learns from the candidates of all documents.

    A fifth of them, by a hash of their id, is held out to set the threshold of
    each kind: the lowest score from which 99% of its candidates are valid, but
    none that speaks against a candidate.
    """
    part = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(7)), F.lit(1 << 20))
    rows = _examples(docs.filter(F.col("text").rlike("[0-9@]")).select(part.alias("part"), "text"))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows).select("part", "kind", "label", "features").persist()
    try:
        learn, held = rows.filter("part % 5 <> 0"), rows.filter("part % 5 = 0")
        if learn.select("label").distinct().count() < 2:
            return CandidateModel(None, {})
        model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7).fit(learn)
        scored = model.transform(held.filter("kind is not null")).select("kind", "label", F.round(vector_to_array("rawPrediction")[1] / 2, 3).alias("score"))
        steps = scored.groupBy("kind", "score").agg(F.count("*").alias("n"), F.sum("label").alias("valid")).collect()
    finally:
        rows.unpersist()
    thresholds = {}
    for kind in KINDS:
        total, valid = 0, 0.0
        for step in sorted((step for step in steps if step["kind"] == kind and step["score"] >= 0), key=lambda step: -step["score"]):
            total, valid = total + step["n"], valid + step["valid"]
            if valid >= MIN_PRECISION * total:
                # Scores were rounded to three places.
                thresholds[kind] = step["score"] - 0.0005
    return CandidateModel(model, thresholds)


def personal_data(docs: DataFrame, model: CandidateModel) -> DataFrame:
    """One row per document: counts of the strict forms, a checksum of their places, and all spans.

    Spans that only the trees accept are of kind ``other``; those that touch a
    strict span, numbers that a strict rule has refused, and pieces of a longer
    such span are left out. Null and empty texts have none.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    none = F.array().cast(SPANS)

    def strict(kind: str) -> Column:
        return F.when(F.col("text").rlike("[0-9@]"), _strict(F.col("text"), kind)).otherwise(none)

    found = docs.withColumns({kind: strict(kind) for kind in STRICT})
    known = F.concat(*STRICT)

    def is_new(candidate: Column) -> Column:
        return model.accepts(candidate) & ~_touches(F.col("known"), candidate) & ~_decided(candidate["match"])

    def is_whole(span: Column) -> Column:
        size = span["end"] - span["start"]
        return ~F.exists(F.col("other"), lambda s: (s["start"] <= span["start"]) & (span["end"] <= s["end"]) & (s["end"] - s["start"] > size))

    extra = F.filter(_candidates(F.col("text")), is_new)
    extra = F.array_distinct(F.transform(extra, lambda c: F.struct(*(c[name].alias(name) for name in ("start", "end", "match")))))
    found = found.withColumn("known", known).withColumn("other", F.when(F.col("text").rlike("[0-9@]|(?i)[(\\[]at[)\\]]"), extra).otherwise(none))
    found = found.withColumn("other", F.filter("other", is_whole))

    def told(kind: str) -> Column:
        return F.transform(F.col(kind), lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    base = F.concat_ws(",", *(told(kind) for kind in STRICT))
    counts = [F.size(kind).cast("long").alias(f"n_{kind}") for kind in STRICT]
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), F.concat_ws(",", *(told(k) for k in [*STRICT, "other"])).alias("spans"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all of ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    return personal_data(docs, train_candidate_model(docs))
