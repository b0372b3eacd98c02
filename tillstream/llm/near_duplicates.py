"""Groups near-duplicate documents and keeps one of each group.

Two documents are linked if they share at least 75% of their five-word
shingles. Candidates come from min-hashing with tensored bands: two small
collections of min-hashes, and a table for every pair of one from each. Six
and six hash functions thus serve 36 tables. Most documents share no min-hash
with any other and leave after a count of single min-hashes, before any table
is built.

Within a table, documents that share a key are sorted by a sketch of their
shingles, turned differently for each table, and each is held against the ones
that follow it. So a key that very many documents share costs as much per
document as a rare one and is dealt out over many tasks. Candidates are then
confirmed on the full shingle sets: first those that look like close copies,
and after joining these up, those that could still join two groups.

Where a key still spans several groups, a last search leaves nothing to chance.
Sort the shingles of each set from rare to common: two linked sets then share
one among the first quarter of each. The documents with such a shingle are held
against each other in blocks of bounded size. How many of a set's shingles fall
into each of a few hundred buckets bounds what two sets can share, so only pairs
that are linked, or nearly so, leave the task that compares them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.shingles import mix, text_groups
from tillstream.session import new_work_dir
from tillstream.tables import read_table

MIN_SIMILARITY_PERCENT = 75
HALF = 6
SKETCH = 128
FOLLOWERS = 32
LEAST_ESTIMATE = 600
SURE_ESTIMATE = 870
FIRST_ESTIMATE = 780
LIKELIEST = 4
WANTED_BITS = 1 << 25
ORDER_SAMPLE = 8000
ORDER_SHINGLES = 1 << 17
BUCKETS = 256
BLOCK_ROWS = 4096

_SEEDS = np.random.default_rng(10).integers(1, 1 << 63, 2 * HALF, dtype=np.uint64)
_EMPTY_SLOT = 0


class Tables:
    """Writes intermediate results to the session's shared folder and reads them back, which cuts their lineage."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folder, self.count = spark, new_work_dir(spark, "near-duplicates"), 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: the size and a fingerprint of its shingle set, the min-hashes and the sketch.

    The sketch splits the range of hashes into slots and keeps a byte of the
    smallest hash in each.
    """
    edges = (np.arange(SKETCH, dtype=np.uint64) << np.uint64(64 - SKETCH.bit_length() + 1)).astype(np.uint64)
    for batch in batches:
        sizes, prints, halves, sketches = [], [], [], []
        for group in text_groups(batch.column(1), lower=True):
            hashes, firsts = group.shingles()
            for i in range(len(group)):
                own = np.unique(hashes[firsts[i] : firsts[i + 1]])
                sizes.append(len(own))
                if not len(own):
                    prints.append(None)
                    halves.append([])
                    sketches.append(None)
                    continue
                mixed = mix(own + np.uint64(1))
                prints.append(np.array([own.sum(dtype=np.uint64), mixed.sum(dtype=np.uint64)]).tobytes())
                halves.append([int(mix((own ^ seed) * (seed | np.uint64(1))).min() >> np.uint64(1)) for seed in _SEEDS])
                at = np.searchsorted(own, edges)
                filled = np.append(at[1:], len(own)) > at
                slots = np.full(SKETCH, _EMPTY_SLOT, dtype=np.uint8)
                slots[filled] = mixed[at[filled]] % np.uint64(255) + np.uint64(1)
                sketches.append(slots.tobytes())
        columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary())]
        columns += [pa.array(halves, pa.list_(pa.int64())), pa.array(sketches, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_id", "halves", "sketch"])


def _table_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each table in which both halves of a text's key are shared with other texts."""
    for batch in batches:
        halves = np.array(batch.column("halves").flatten(), dtype=np.int64).astype(np.uint64).reshape(-1, 2 * HALF)
        shared = batch.column("shared").to_numpy(zero_copy_only=False)
        sketches = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(-1, SKETCH)
        rows, keys, turned, first = [], [], [], []
        for left in range(HALF):
            for right in range(HALF, 2 * HALF):
                at = np.flatnonzero((shared >> left) & (shared >> right) & 1)
                table = np.uint64(left * 2 * HALF + right + 1)
                rows.append(at)
                first.append(np.full(len(at), right == left + HALF))
                keys.append(mix(mix(halves[at, left] + table) + halves[at, right]).view(np.int64))
                turned.append(np.roll(sketches[at], -int(table * np.uint64(37) % np.uint64(SKETCH)), axis=1))
        rows, turned = np.concatenate(rows), np.concatenate(turned)
        sketch = pa.FixedSizeBinaryArray.from_buffers(pa.binary(SKETCH), len(rows), [None, pa.py_buffer(turned.tobytes())])
        columns = [pa.array(np.concatenate(keys)), batch.column("id").take(pa.array(rows)), sketch.cast(pa.binary())]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate(first))], names=["key", "id", "sketch", "first"])


def _thin_out(pairs: np.ndarray, sure_estimate: int) -> np.ndarray:
    """Leaves out pairs that cannot change the groups; rows hold two ids, their groups and the estimate.

    Pairs of ``sure_estimate`` or more join their groups first, each only where it
    joins something new. Of the others, those inside a group so formed say
    nothing, and between two such groups the ``LIKELIEST`` are enough.
    """
    pairs = pairs[np.argsort(-pairs[:, 4], kind="stable")]
    names, ends = np.unique(pairs[:, 2:4], return_inverse=True)
    ends = ends.reshape(-1, 2)
    root = list(range(len(names)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    sure = int((pairs[:, 4] >= sure_estimate).sum())
    joining = []
    for at, (a, b) in enumerate(ends[:sure].tolist()):
        a, b = top(a), top(b)
        if a != b:
            root[max(a, b)] = min(a, b)
            joining.append(at)
    groups = np.sort(np.array([top(i) for i in range(len(names))], dtype=np.int64)[ends[sure:]], axis=1)
    apart = np.flatnonzero(groups[:, 0] != groups[:, 1])
    order = apart[np.lexsort((apart, groups[apart, 1], groups[apart, 0]))]
    codes = groups[order, 0] * len(names) + groups[order, 1]
    place = np.arange(len(order)) - np.searchsorted(codes, codes)
    return pairs[np.concatenate([np.array(joining, dtype=np.int64), sure + order[place < LIKELIEST]])]


def _likely_pairs(rows: DataFrame, least: int, sure: int) -> DataFrame:
    """Pairs of different groups with an estimate of ``least`` or more, among rows close together in the order of key and sketch."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 3), np.int64)
        sketches = np.zeros((0, SKETCH), np.uint8)
        for batch in batches:
            new = np.column_stack([batch.column(name).to_numpy() for name in ("key", "id", "group")])
            held = np.concatenate([held[-FOLLOWERS:], new])
            own = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(-1, SKETCH)
            sketches = np.concatenate([sketches[-FOLLOWERS:], own])
            found = [np.zeros((0, 5), np.int64)]
            for step in range(1, min(FOLLOWERS, len(held) - 1) + 1):
                near, far = held[:-step], held[step:]
                at = np.flatnonzero((near[:, 0] == far[:, 0]) & (near[:, 2] != far[:, 2]))
                for part in np.array_split(at, len(at) // 8192 + 1):
                    a, b = sketches[part], sketches[part + step]
                    same = ((a == b) & (a != _EMPTY_SLOT)).sum(axis=1)
                    share = 1000 * same // np.maximum(((a != _EMPTY_SLOT) | (b != _EMPTY_SLOT)).sum(axis=1), 1)
                    good = part[share >= least]
                    found.append(np.column_stack([near[good, 1], far[good, 1], near[good, 2], far[good, 2], share[share >= least]]))
            pairs = np.unique(np.concatenate(found), axis=0)
            pairs = np.sort(_thin_out(pairs, sure)[:, :2], axis=1) if len(pairs) else pairs[:, :2]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in pairs.T.copy()], names=["a", "b"])

    ordered = rows.select("key", "id", "group", "sketch").repartitionByRange("key", "sketch").sortWithinPartitions("key", "sketch", "id")
    return ordered.mapInArrow(search, "a long, b long").distinct()


def _shingle_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The shingle sets of the documents in ``ids``, and of a few others.

    A bitmap of fixed size, set at a hash of each wanted id, tells nearly all
    other documents apart while they are read, so their texts are never moved.
    """

    def place(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(WANTED_BITS)) + 1

    places = ids.select(place("id").alias("at")).groupBy(F.bitmap_bucket_number("at").alias("part"))
    wanted = np.zeros((WANTED_BITS // 32768, 4096), dtype=np.uint8)
    for row in places.agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")).collect():
        wanted[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(wanted.ravel())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(2).to_numpy() - 1
            batch = batch.filter(pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1))
            sets = []
            for group in text_groups(batch.column(1), lower=True):
                hashes, firsts = group.shingles()
                sets += [np.unique(hashes[firsts[i] : firsts[i + 1]]).tobytes() for i in range(len(group))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["id", "shingles"])

    return docs.select("doc_id", "text", place("doc_id")).mapInArrow(build, "id long, shingles binary")


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose full shingle sets are similar enough."""
    for batch in batches:
        linked = []
        for a, b in zip(batch.column("left"), batch.column("right")):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            linked.append(100 * shared >= MIN_SIMILARITY_PERCENT * (len(a) + len(b) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _confirm(pairs: DataFrame, docs: DataFrame, tables: Tables) -> DataFrame:
    """Links among the pairs, decided on the full shingle sets of just the documents that occur in them."""
    pairs = tables.keep(pairs)
    return _links(pairs, tables.keep(_shingle_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")))), tables)


def _links(pairs: DataFrame, sets: DataFrame, tables: Tables) -> DataFrame:
    left = pairs.join(sets.withColumnsRenamed({"id": "a", "shingles": "left"}), "a")
    both = left.join(sets.withColumnsRenamed({"id": "b", "shingles": "right"}), "b")
    return tables.keep(both.mapInArrow(_confirmed, "a long, b long"))


def _common_shingles(sets: DataFrame, n_sets: int) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles of a sample and their counts, sorted by shingle.

    They only serve to order shingles. Any order leads to the same links, a better one sooner.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in batch.column(0):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(own.as_buffer(), np.int64))], names=["shingle"])

    share = int(min(1.0, ORDER_SAMPLE / max(n_sets, 1)) * (1 << 20))
    sample = sets.filter(F.pmod(F.xxhash64("id", F.lit(3)), F.lit(1 << 20)) < share).select("shingles")
    counts = sample.mapInArrow(spread, "shingle long").groupBy("shingle").agg(F.count("*").alias("n")).filter("n > 2")
    found = counts.orderBy(F.desc("n"), "shingle").limit(ORDER_SHINGLES).toArrow()
    shingles, n = found.column(0).to_numpy().view(np.uint64), found.column(1).to_numpy()
    order = np.argsort(shingles)
    return shingles[order], n[order]


def _rarest_quarters(sets: DataFrame, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Each set's size, its shingles per bucket and its rarest shingles, as many as it needs to share one with every set linked to it."""
    shared = sets.sparkSession.sparkContext.broadcast(common)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, counts = shared.value
        for batch in batches:
            sizes, buckets, firsts = [], [], []
            for own in batch.column(1):
                own = np.frombuffer(own.as_buffer(), np.uint64)
                n = np.zeros(len(own), np.int64)
                if len(shingles):
                    at = np.minimum(np.searchsorted(shingles, own), len(shingles) - 1)
                    n = np.where(shingles[at] == own, counts[at], 0)
                needed = -(-MIN_SIMILARITY_PERCENT * len(own) // 100)
                sizes.append(len(own))
                buckets.append(_bucket_counts(own).tobytes())
                firsts.append(own[np.lexsort((own, n))][: len(own) - needed + 1].view(np.int64))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(buckets, pa.binary()), pa.array(firsts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "size", "buckets", "rarest"])

    return sets.mapInArrow(select, "id long, size long, buckets binary, rarest array<long>")


def _bucket_counts(shingles: np.ndarray) -> np.ndarray:
    """How many shingles fall into each bucket; 255 stands for that many or more."""
    return np.minimum(np.bincount((shingles % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS), 255).astype(np.uint8)


def _possible_links(rows: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Pairs of ids in different groups that may be linked, by their sizes and buckets.

    Rows hold a cell, an id, its group, the size of its set and its side, sorted
    by cell. Only rows of one cell are compared, and those with a side only with
    the other side.
    """
    cell, ids, group, size, side = rows.T
    full = (buckets == 255).any(axis=1)
    near, found = np.arange(len(rows)), [np.zeros((0, 2), np.int64)]
    for step in range(1, len(rows)):
        near = near[: np.searchsorted(near, len(rows) - step)]
        near = near[cell[near] == cell[near + step]]
        if not len(near):
            break
        far = near + step
        apart = (group[near] != group[far]) & ((side[near] == 0) | (side[near] != side[far]))
        alike = 100 * np.minimum(size[near], size[far]) >= MIN_SIMILARITY_PERCENT * np.maximum(size[near], size[far])
        at = near[apart & alike]
        for a in np.array_split(at, len(at) // 8192 + 1):
            b = a + step
            most = np.minimum(buckets[a], buckets[b]).sum(axis=1, dtype=np.int64)
            good = (100 * most >= MIN_SIMILARITY_PERCENT * (size[a] + size[b] - most)) | (full[a] & full[b])
            found.append(np.column_stack([ids[a[good]], ids[b[good]]]))
    return np.unique(np.sort(np.concatenate(found), axis=1), axis=0)


def _compare_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The possible links of each cell; a cell that goes on in the next batch waits for it."""
    rows, buckets = np.zeros((0, 5), np.int64), np.zeros((0, BUCKETS), np.uint8)
    for batch in chain(batches, [None]):
        whole = len(rows)
        if batch is not None and batch.num_rows:
            rows = np.concatenate([rows, np.column_stack([batch.column(name).to_numpy() for name in ("cell", "id", "group", "size", "side")])])
            own = np.frombuffer(b"".join(batch.column("buckets").to_pylist()), np.uint8).reshape(-1, BUCKETS)
            buckets = np.concatenate([buckets, own])
            whole = int(np.searchsorted(rows[:, 0], rows[-1, 0]))
        pairs = _possible_links(rows[:whole], buckets[:whole])
        rows, buckets = rows[whole:], buckets[whole:]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in pairs.T.copy()], names=["a", "b"])


def _remaining_links(rows: DataFrame, groups: DataFrame, docs: DataFrame, tables: Tables, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every link between different groups among the documents whose table keys still span several groups."""
    grouped = rows.select("key", "id").join(groups, "id", "left").select("key", "id", F.coalesce("component", "id").alias("group"))
    mixed = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low <> high")
    unsettled = tables.keep(grouped.join(mixed, "key", "left_semi").select("id", "group").distinct())
    sets = tables.keep(_shingle_sets(docs, unsettled))
    rarest = tables.keep(_rarest_quarters(sets, _common_shingles(sets, unsettled.count())).join(unsettled, "id"))

    places = rarest.select("id", "group", F.explode("rarest").alias("shingle"))
    mixed = places.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("n")).filter("low <> high")
    places = places.join(mixed.select("shingle", F.ceil(F.col("n") / block_rows).alias("blocks")), "shingle")
    # The documents of a common shingle are dealt into blocks, and each two blocks meet in a cell of their own.
    places = places.withColumn("own", F.pmod(F.xxhash64("id"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = F.xxhash64("shingle", F.least("own", "other"), F.greatest("own", "other")).alias("cell")
    side = F.signum(F.col("own") - F.col("other")).cast("long").alias("side")
    placed = places.select("id", cell, side).join(rarest.select("id", "group", "size", "buckets"), "id")
    pairs = placed.repartition("cell").sortWithinPartitions("cell").mapInArrow(_compare_cells, "a long, b long").distinct()
    return _links(tables.keep(pairs), sets, tables)


def connected_components(links: DataFrame, tables: Tables) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id in ``links`` (``a``, ``b``).

    Every id hangs itself on the smallest neighbour, and neighbours follow,
    until each group is a star. The number of passes grows with the logarithm
    of the longest path.
    """
    edges = tables.keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct())
    before = None
    while True:
        # Larger neighbours of each id move on to its smallest one.
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        # Then smaller neighbours of each id do the same.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = tables.keep(small.filter("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id that links lead to, the document's own
    included; ``kept`` is true where the two are equal. Words are compared
    with A-Z in lower case. Texts of one to four words count as one shingle.
    Null and empty texts are linked with nothing and kept. Rows that repeat an
    id share its fate; a row without an id is kept unless a numbered document
    has the same shingles.
    """
    tables = Tables(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, n_shingles long, set_id binary, halves array<long>, sketch binary"
    signed = tables.keep(docs.mapInArrow(_signatures, schema))

    # Documents with equal sets form a class, which the smallest id stands for.
    classes = signed.filter("set_id is not null and doc_id is not null").groupBy("set_id")
    classes = tables.keep(classes.agg(F.min("doc_id").alias("id"), F.first("halves").alias("halves"), F.first("sketch").alias("sketch")))

    halves = classes.select("id", F.posexplode("halves").alias("place", "half"))
    repeated = halves.groupBy("place", "half").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    shared = halves.join(repeated, ["place", "half"], "left_semi").groupBy("id").agg(F.expr("bit_or(shiftleft(1L, place))").alias("shared"))
    left, right = (1 << HALF) - 1, ((1 << HALF) - 1) << HALF
    shared = shared.filter((F.col("shared").bitwiseAND(left) != 0) & (F.col("shared").bitwiseAND(right) != 0))
    rows = tables.keep(classes.join(shared, "id").select("id", "halves", "sketch", "shared").mapInArrow(_table_rows, "key long, id long, sketch binary, first boolean"))

    # Close copies come together by a few tables; then all tables show what could still join two groups.
    # The first pass may guess too high, since the second sees every pair that it failed to join.
    sure = _confirm(_likely_pairs(rows.filter("first").withColumn("group", F.col("id")), FIRST_ESTIMATE, FIRST_ESTIMATE), docs, tables)
    groups = connected_components(sure, tables)
    rows = rows.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id"))
    found = _confirm(_likely_pairs(rows, LEAST_ESTIMATE, SURE_ESTIMATE), docs, tables)
    groups = connected_components(found.union(groups.toDF("a", "b")), tables)
    found = _remaining_links(rows, groups, docs, tables)
    groups = connected_components(found.union(groups.toDF("a", "b")), tables)

    members = classes.select("set_id", "id").join(groups, "id", "left")
    members = members.select("set_id", F.coalesce("component", "id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id").alias("component_id")
    result = signed.select("doc_id", "n_shingles", "set_id").join(members, "set_id", "left").select("doc_id", "n_shingles", component)
    return result.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with all columns; rows without an id stay."""
    groups = near_duplicate_groups(docs).filter("not kept and doc_id is not null")
    return docs.join(groups.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate groups of all ``documents``."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
