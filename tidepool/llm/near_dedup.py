"""Near duplicates by one-permutation MinHash, banded buckets, star-shaped links and a join on rare shingles.

1. Each text becomes a set of word-shingle hashes. One pass over the set
   fills ``BINS`` minima: the hash range is cut into bins and each keeps its
   smallest hash. An empty bin copies that of a bin chosen by a fixed random
   sequence (optimal densification), so sets with few shingles compare too.
2. ``ROWS`` minima at a time form a band key. Texts that share a key fall in
   one bucket; equal sets are one member there, however many copies exist.
3. In each bucket every member is paired with one centre only, so a bucket of
   n members gives n - 1 pairs. Pairs are confirmed on full shingle sets, and
   confirmed links are joined into components.
   Buckets that hold several components then get another centre.
4. Members of buckets that still hold several components are joined on their
   rarest shingles: two sets that are similar enough share one of those. Every
   such pair from two components is confirmed on full sets too, so no link
   depends on which members were centres.

Before full sets travel, a sketch of each rules pairs out: bit i tells whether
an odd number of shingles fall in slot i. Every bit in which two sketches differ
takes a shingle that only one set has, so no similar pair is lost.

With 32 bands of 4 minima a pair at similarity 0.8 shares a bucket with
probability over 0.9999999.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import bloom, tables
from tidepool.llm.links import components
from tidepool.llm.words import hash_windows, hash_words, mix

BINS, ROWS = 128, 4
SKETCH = 1024  # bits; they rule out most pairs of texts of up to about 2000 words
SLOTS = 1 << 20  # counters for how common shingles are; several shingles may share one


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words; a shorter text is one run."""
    words, first = hash_words(column)
    windows = hash_windows(words, size)
    return [np.unique(windows[a:b - size + 1]) if b - a >= size else hash_windows(words[a:b], b - a) if b > a
            else windows[:0] for a, b in zip(first[:-1], first[1:], strict=True)]


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """The band keys of non-empty shingle sets, one row each."""
    minima, filled = np.zeros((len(sets), BINS), np.uint64), np.zeros((len(sets), BINS), bool)
    for i, hashes in enumerate(sets):
        bins = (hashes >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
        at = np.flatnonzero(np.diff(bins, prepend=-1))  # hashes are sorted: the first of a bin is its minimum
        minima[i, bins[at]] = hashes[at]
        filled[i, bins[at]] = True
    rows, bins = np.nonzero(~filled)
    turn = 0
    while len(rows):
        donors = (mix(np.uint64(turn * BINS) + bins.astype(np.uint64)) % np.uint64(BINS)).astype(np.int64)
        found = filled[rows, donors]
        minima[rows[found], bins[found]] = minima[rows[found], donors[found]]
        rows, bins, turn = rows[~found], bins[~found], turn + 1
    keys = np.arange(BINS // ROWS, dtype=np.uint64) + np.zeros((len(sets), 1), np.uint64)
    for k in range(ROWS):
        keys = mix(keys ^ minima[:, k::ROWS])
    return keys.view(np.int64)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """For each shingle set, ``SKETCH`` bits as 64-bit integers: whether an odd number of hashes fall in each slot."""
    out = np.zeros((len(sets), SKETCH), np.uint8)
    for i, hashes in enumerate(sets):
        out[i] = np.bincount((hashes % np.uint64(SKETCH)).astype(np.int64), minlength=SKETCH) & 1
    return np.packbits(out, axis=1).view(np.int64)


def _can_be_similar(x: str, y: str, n: str, m: str, percent: int) -> Column:
    """Whether sets with sketches ``x`` and ``y`` and sizes ``n`` and ``m`` can share ``percent`` % of their union."""
    differ = sum((F.bit_count(F.col(x)[i].bitwiseXOR(F.col(y)[i])) for i in range(SKETCH // 64)), F.lit(0))
    return ((100 + percent) * differ <= (100 - percent) * (F.col(n) + F.col(m))) & (
        100 * F.least(n, m) >= percent * F.greatest(n, m))


def _describe(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.small_batches(batches):
            sets = shingle_sets(batch.column("text"), size)
            some = [i for i, s in enumerate(sets) if len(s)]
            keys = iter(band_keys([sets[i] for i in some]))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array(map(len, sets), pa.int64()),
                "content": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                "bands": pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64()))})

    return describe


def _full_sets(texts: DataFrame, size: int, wanted: np.ndarray) -> DataFrame:
    """(doc_id, n, sketch, shingles) for the texts whose ids a Bloom filter may hold.

    The filter is asked where the sets are made: a test of its own would keep
    a second Python process busy in every task.
    """
    sent = texts.sparkSession.sparkContext.broadcast(wanted.tobytes())

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.frombuffer(sent.value, np.uint64)
        for batch in tables.small_batches(batches):
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).view(np.uint64)
            some = batch.filter(pa.array(bloom.holds(held, ids)))
            sets = shingle_sets(some.column("text"), size)
            yield pa.RecordBatch.from_pydict({
                "doc_id": some.column("doc_id"), "n": pa.array(map(len, sets), pa.int64()),
                "sketch": pa.array(list(sketches(sets)), pa.list_(pa.int64())),
                "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})

    return texts.mapInArrow(full_sets, "doc_id long, n long, sketch array<long>, shingles binary")


def _similar(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                one, two = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                shared = np.intersect1d(one, two, assume_unique=True).size
                keep.append(100 * shared >= percent * (len(one) + len(two) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return similar


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "x", "y").mapInArrow(
        _similar(percent), "a long, b long")


def _plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that sketches and sizes do not rule out."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("sketch").alias("x"), "n")
    two = sets.select(F.col("doc_id").alias("b"), F.col("sketch").alias("y"), F.col("n").alias("m"))
    return pairs.join(one, "a").join(two, "b").filter(_can_be_similar("x", "y", "n", "m", percent)).select("a", "b")


def _slot_counts(sets: DataFrame) -> np.ndarray:
    """How many sets hold a shingle of each slot: only an order of rarity, so shared slots do no harm."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for x in batch.column("shingles"):
                np.add.at(counts, np.frombuffer(x.as_buffer(), np.uint64) % np.uint64(SLOTS), 1)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"slot": pa.array(held, pa.int32()), "n": pa.array(counts[held], pa.int64())})

    out = np.zeros(SLOTS, np.int64)
    total = sets.select("shingles").coalesce(256).mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n"))
    slots, n = total.toArrow().columns
    out[slots.to_numpy()] = n.to_numpy()
    return out


def _rarest(sets: DataFrame, percent: int) -> DataFrame:
    """For each set the rarest shingles, of which any two similar sets share one: member, component, n, place, shingle.

    All sets are put in the same order, rarest first. Two sets that share
    ``percent`` % of their union share as much of the larger set, so the first
    shingle they share stands before the last ``percent`` % of either.
    """
    sent = sets.sparkSession.sparkContext.broadcast(_slot_counts(sets))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.small_batches(batches, "shingles", 1 << 20):
            firsts, sizes = [], []
            for x in batch.column("shingles"):
                hashes = np.frombuffer(x.as_buffer(), np.uint64)
                order = np.lexsort((hashes, sent.value[hashes % np.uint64(SLOTS)]))
                firsts.append(hashes[order[:len(hashes) * (100 - percent) // 100 + 1]])
                sizes.append(len(hashes))
            lengths = [len(x) for x in firsts]
            rows = np.repeat(np.arange(len(firsts)), lengths)
            yield pa.RecordBatch.from_pydict({
                "member": batch.column("doc_id").take(pa.array(rows)),
                "component": batch.column("component").take(pa.array(rows)),
                "n": pa.array(np.repeat(sizes, lengths), pa.int64()),
                "place": pa.array(np.concatenate([np.arange(n) for n in lengths]), pa.int64()),
                "shingle": pa.array(np.concatenate(firsts).view(np.int64))})

    return sets.mapInArrow(rarest, "member long, component long, n long, place long, shingle long")


def _pairs_apart(sets: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) from two components that can be similar enough, by their rarest shingles, sizes and sketches.

    Of the members that share a shingle, those outside the largest component
    are paired with the others, so a large component costs no pairs of its own.
    """
    rare = tables.saved(_rarest(tables.saved(sets, "apart"), percent), "rarest")
    held = rare.groupBy("shingle", "component").agg(F.count("*").alias("held"))
    mixed = held.groupBy("shingle").agg(F.max_by("component", F.struct("held", "component")).alias("largest"),
                                        F.count("*").alias("parts")).filter("parts > 1")
    sketch = sets.select(F.col("doc_id").alias("member"), "sketch")
    rare = tables.saved(rare.join(mixed.drop("parts"), "shingle").join(sketch, "member"), "mixed")
    y = rare.select("shingle", F.struct("member", "component", "n", "place", "sketch").alias("y"))
    both = rare.filter("component <> largest").join(y, "shingle").filter(
        "component <> y.component and (y.component = largest or y.member < member)")
    most = F.least(F.col("n") - F.col("place"), F.col("y.n") - F.col("y.place"))  # shingles that both can hold
    return both.filter((100 + percent) * most >= percent * (F.col("n") + F.col("y.n"))).filter(
        _can_be_similar("sketch", "y.sketch", "n", "y.n", percent)).select(
        F.greatest("member", "y.member").alias("a"), F.least("member", "y.member").alias("b")).distinct()


def _placed(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """(key, member, component) for every member of a bucket."""
    return buckets.join(groups, buckets["member"] == groups["node"], "left").select(
        "key", "member", F.coalesce("component", "member").alias("component"))


def _known(groups: DataFrame) -> DataFrame:
    """Components as links (a, b)."""
    return groups.select(F.col("node").alias("a"), F.col("component").alias("b"))


def _with_another_centre(placed: DataFrame) -> DataFrame:
    """Pairs (a, b) of one member of each bucket, chosen by hash, with all of other components."""
    centre = F.max_by(F.struct("member", "component"), F.xxhash64("member")).alias("centre")
    open_buckets = placed.groupBy("key").agg(
        centre, F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high")
    return placed.join(open_buckets, "key").filter("component <> centre.component").select(
        F.greatest("member", "centre.member").alias("a"), F.least("member", "centre.member").alias("b")).distinct()


def group_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                      percent: int = 80) -> DataFrame:
    """One row per row of ``docs``, with the component of near copies it belongs to.

    Texts are linked when their sets of distinct ``words``-word shingles, A-Z
    lower-cased, share ``percent`` % of their union. A text with fewer words
    is one shingle; null, empty and blank texts are linked with nothing. An id
    that occurs with several texts has the links of each. A row without an id
    belongs to the component of its exact copies that have one, else to none,
    and then it is kept. Returns doc_id, n_shingles, component_id (the
    smallest id of the component) and kept (that id is the row's own).
    """
    texts = tables.id_and_text(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    described = tables.saved(texts.mapInArrow(
        _describe(words), "doc_id long, n_shingles long, content binary, bands array<long>"), "shingled")

    # Equal sets are one member: the row with their smallest id.
    classes = tables.saved(described.filter("content is not null and doc_id is not null").groupBy("content").agg(
        F.min("doc_id").alias("member"), F.min_by("bands", "doc_id").alias("bands"), F.count("*").alias("copies")),
        "classes")
    members = classes.select("member", F.explode("bands").alias("key"))
    crowded = members.groupBy("key").agg(F.min("member").alias("centre"), F.count("*").alias("n")).filter("n > 1")
    buckets = tables.saved(members.join(crowded, "key").select("key", "member", "centre"), "buckets")

    candidates = buckets.select("member").distinct()
    wanted = bloom.build(candidates, "member")
    sets = tables.saved(_full_sets(texts.dropna(subset=["doc_id"]), words, wanted).dropDuplicates(), "sets")

    pairs = buckets.filter("member <> centre").select(F.col("member").alias("a"), F.col("centre").alias("b"))
    groups = tables.saved(components(_confirmed(_plausible(pairs.distinct(), sets, percent), sets, percent)), "groups")
    pairs = _plausible(_with_another_centre(_placed(buckets, groups)), sets, percent)
    groups = tables.saved(components(_known(groups).unionByName(_confirmed(pairs, sets, percent))), "groups")
    # Buckets with one component are done.
    placed = _placed(buckets, groups)
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter(
        "low <> high")
    apart = placed.join(mixed, "key", "left_semi").select(F.col("member").alias("doc_id"), "component").distinct()
    pairs = tables.saved(_pairs_apart(sets.join(apart, "doc_id"), percent), "pairs")
    groups = tables.saved(components(_known(groups).unionByName(_confirmed(pairs, sets, percent))), "groups")

    own = (classes.join(groups, classes["member"] == groups["node"], "left").filter("copies > 1 or node is not null")
           .select("content", F.coalesce("component", "member").alias("component")))
    out = described.select("doc_id", "n_shingles", "content").join(own, "content", "left")
    component = F.coalesce("component", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      component.eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_copies(docs: DataFrame, text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, columns unchanged, that stay when each group of near copies keeps one, its first row.

    Rows count one by one, whatever their ids.
    """
    docs, row = tables.numbered(docs)
    groups = tables.saved(group_near_copies(docs, row, text_col, words, percent), "near-copies")
    return bloom.without(docs, row, groups.filter("not kept").select("doc_id")).drop(row)


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies (runs of four words, 80 % shared) over the whole ``documents`` table."""
    return group_near_copies(tables.documents(spark, folder), words=4)
