"""Near-duplicate documents by MinHash banding and exact verification.

Each document's distinct two-word shingles fill a sketch by rounds of hashed bin
placement: in every round each shingle falls into one bin with one value, a bin
keeps the value of the earliest round, least first, and late rounds aim at one
bin each, so every bin fills. Documents that share a band of bins are compared.

Documents with equal shingle sets form one class, of which only the first goes
on. In a bucket everything is first compared with the bucket's first document and
what that leaves open with some members of its component, which settles groups of
copies in linear time. Only what then still belongs to different components is
compared pairwise, after a glance at the sketches.
Every link is confirmed on the whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.operators.components import connected_components
from hotgrid.llm.segments import SegmentHash, mixed, text_blocks, word_spans
from hotgrid.sources.stored import stored
from hotgrid.session import ship_by_value
from hotgrid.sources.tables import read_table

ship_by_value(__name__)

BANDS, BAND_ROWS = 25, 4
BINS = BANDS * BAND_ROWS
#: Bins of the fine sketches for pairwise comparison, of which the low byte is kept. How far below the
#: threshold the share of agreeing bins may lie: five standard deviations, for the first 128 bins and for all.
FINE_BINS, FIRST_BINS = 2048, 128
SLACK = {FIRST_BINS: 0.18, FINE_BINS: 0.0445}
#: Documents of a bucket that meet in one task.
BUCKET_BLOCK = 2_000
#: Members of a bucket's main component that the rest is compared with before all pairs are, and how often.
HELPERS, HELPER_TURNS = 4, 2


def shingle_sets(texts: list[bytes], hashed: SegmentHash, width: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of the distinct `width`-word shingles of several texts, in order of text.

    A text with fewer words has all its words as one shingle.
    """
    data, starts, ends, text = word_spans(texts)
    word = hashed(data, starts, ends)
    if not len(word):
        return text, word
    count = np.bincount(text, minlength=len(texts))
    value, size = word.copy(), np.minimum(count[text], width)
    padded = np.r_[word, np.zeros(width, np.uint64)]
    for i in range(1, width):
        more = size > i
        value[more] = mixed(value[more] + np.uint64(i)) + padded[i:i + len(word)][more]
    place = np.arange(len(word)) - (np.cumsum(count) - count)[text]
    whole = place + size <= count[text]
    text, value = text[whole], mixed(value[whole])
    first = np.unique(mixed(value + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    first.sort()
    return text[first], value[first]


def sketches(text: np.ndarray, value: np.ndarray, n: int, bins: int = BINS) -> np.ndarray:
    """The sketch (uint64 per bin) of each of `n` non-empty sets given as (text number, hash)."""
    out = np.full(n * bins, np.iinfo(np.uint64).max, np.uint64)
    for turn in range(2 * bins):
        h = mixed(value ^ mixed(np.array([turn + 1], np.uint64)))
        at = (((h >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)).astype(np.int64) if turn < bins else turn - bins
        np.minimum.at(out, text * bins + at, (h & np.uint64(0xFFFFFFFF)) | np.uint64(turn << 32))
        open_ = (out.reshape(n, bins) == np.iinfo(np.uint64).max).any(1)
        if not open_.any():
            break
        keep = open_[text]
        text, value = text[keep], value[keep]
        if not len(text):
            break
    return out.reshape(n, bins)


def _describe(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    hashed = SegmentHash()
    for batch in batches:
        texts = [t.encode() if t else b"" for t in batch.column(1).to_pylist()]
        for a, b in text_blocks(np.fromiter(map(len, texts), np.int64, len(texts))):
            text, value = shingle_sets(texts[a:b], hashed, width)
            count = np.bincount(text, minlength=b - a)
            full = np.flatnonzero(count)
            sketch, key = [b""] * (b - a), [None] * (b - a)
            if len(full):
                number = np.cumsum(count > 0) - 1
                s = sketches(number[text], value, len(full))
                low = (s & np.uint64(0xFFFFFFFF)).astype(np.uint32)
                first = np.searchsorted(text, full)
                one, two = np.add.reduceat(value, first), np.add.reduceat(mixed(value), first)
                for i, row in enumerate(full.tolist()):
                    sketch[row] = low[i].tobytes()
                    key[row] = one[i].tobytes() + two[i].tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[a:b], pa.array(count), pa.array(key, pa.binary()), pa.array(sketch, pa.binary())],
                ["doc_id", "n_shingles", "set_key", "sketch"])


def band_buckets(sketch: list[bytes]) -> np.ndarray:
    """The bucket of every band of each sketch, one row per sketch."""
    s = np.frombuffer(b"".join(sketch), np.uint32).reshape(len(sketch), BANDS, BAND_ROWS)
    h = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(sketch), BANDS))
    for i in range(BAND_ROWS):
        h = mixed(h + s[:, :, i])
    return h.view(np.int64)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets = band_buckets(batch.column(1).to_pylist())
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch.column(0).to_numpy(), BANDS)), pa.array(buckets.ravel())], ["doc_id", "bucket"])


def _confirm(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs (a, b, text_a, text_b) whose shingle sets are similar enough."""
    hashed, step = SegmentHash(), np.uint64(0x9E3779B97F4A7C15)
    for batch in batches:
        left, right = ([t.encode() for t in batch.column(i).to_pylist()] for i in (2, 3))
        size = np.array([len(x) + len(y) for x, y in zip(left, right)], np.int64)
        good = np.zeros(len(left), bool)
        for a, b in text_blocks(size):
            (ta, va), (tb, vb) = (shingle_sets(t[a:b], hashed, width) for t in (left, right))
            keys = np.concatenate([mixed(va + ta.astype(np.uint64) * step), mixed(vb + tb.astype(np.uint64) * step)])
            _, first, times = np.unique(keys, return_index=True, return_counts=True)
            common = np.bincount(ta[first[times == 2]], minlength=b - a)
            union = np.bincount(ta, minlength=b - a) + np.bincount(tb, minlength=b - a) - common
            good[a:b] = 100 * common >= percent * union
        yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(good)), batch.column(1).filter(pa.array(good))],
                                         ["a", "b"])


def _fine_sketches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    hashed = SegmentHash()
    for batch in batches:
        texts = [t.encode() for t in batch.column(1).to_pylist()]
        for a, b in text_blocks(np.fromiter(map(len, texts), np.int64, len(texts))):
            for c in range(a, b, 256):
                d = min(b, c + 256)
                s = sketches(*shingle_sets(texts[c:d], hashed, width), d - c, FINE_BINS).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[c:d], pa.array([x.tobytes() for x in s], pa.binary())], ["doc_id", "fine"])


def _similar_pairs(rows: pd.DataFrame, share: float) -> pd.DataFrame:
    """Pairs of different components in a block of a bucket whose sketches agree well enough.

    Documents that share several buckets are paired in the one with the least number,
    and of two outsiders only the first asks, so every pair comes once.
    """
    sketch = np.frombuffer(b"".join(rows["fine"]), np.uint8).reshape(len(rows), -1)
    start = np.ascontiguousarray(sketch[:, :FIRST_BINS])
    buckets, bucket = band_buckets(rows["sketch"].tolist()), rows["bucket"].iloc[0]
    ids, component = rows["doc_id"].to_numpy(), rows["component"].to_numpy()
    settled, asks = component == rows["leading"].to_numpy(), rows["asks"].to_numpy()
    right = np.flatnonzero(~asks)
    found = [np.zeros((0, 2), np.int64)]
    for i in np.flatnonzero(asks).tolist():
        near = right[(component[right] != component[i]) & (settled[right] | (ids[right] > ids[i]))]
        near = near[(start[near] == start[i]).sum(1) >= FIRST_BINS * (share - SLACK[FIRST_BINS])]
        earlier = (buckets[near] == buckets[i]) & (buckets[i] < bucket)
        near = near[~earlier.any(1)]
        near = near[(sketch[near] == sketch[i]).sum(1) >= FINE_BINS * (share - SLACK[FINE_BINS])]
        found.append(np.stack([np.minimum(ids[i], ids[near]), np.maximum(ids[i], ids[near])], 1))
    pairs = np.concatenate(found)
    return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})


def duplicate_groups(docs: DataFrame, width: int = 2, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of `docs` (doc_id, text).

    Documents are linked if 100 * |intersection| >= percent * |union| of their sets
    of `width`-word shingles; component_id is the smallest doc_id reachable over
    links, and kept marks that document. Null, empty and blank texts have no
    shingles and are linked with nothing. doc_id is expected to be unique.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = stored(texts.mapInArrow(lambda it: _describe(it, width),
                                        "doc_id long, n_shingles long, set_key binary, sketch binary"), "sketches")
    classes = described.where("set_key is not null").groupBy("set_key").agg(
        F.min(F.struct("doc_id", "sketch")).alias("first"))
    firsts = stored(classes.select("set_key", "first.*"), "classes")
    bands = firsts.select("doc_id", "sketch").mapInArrow(_bands, "doc_id long, bucket long")
    shared = bands.groupBy("bucket").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    buckets = stored(bands.join(shared, "bucket"), "buckets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        named = (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
                 .select("a", "b", "text_a", "text_b"))
        return named.mapInArrow(lambda it: _confirm(it, width, percent), "a long, b long")

    stars = stored(confirmed(buckets.where("leader < doc_id").select(F.col("leader").alias("a"),
                                                                     F.col("doc_id").alias("b")).distinct()), "links")

    def placed_by(links: DataFrame) -> DataFrame:
        """Every bucket's documents with their component and that of the bucket's first document."""
        groups = connected_components(links)
        return stored(buckets.join(groups.toDF("doc_id", "component"), "doc_id", "left")
                      .join(groups.toDF("leader", "leading"), "leader", "left")
                      .select("bucket", "doc_id", "n", F.coalesce("component", "doc_id").alias("component"),
                              F.coalesce("leading", "leader").alias("leading")), "placed")

    for turn in range(HELPER_TURNS):
        placed = placed_by(stars)
        order = [F.min_by("doc_id", F.xxhash64("doc_id", F.lit(turn * HELPERS + i))) for i in range(HELPERS)]
        helpers = placed.where("component = leading").groupBy("bucket").agg(
            F.array_distinct(F.array(*order)).alias("helpers"))
        asked = placed.where("component <> leading").join(helpers, "bucket").select(
            "doc_id", F.explode("helpers").alias("helper"))
        pairs = asked.select(F.least("doc_id", "helper").alias("a"), F.greatest("doc_id", "helper").alias("b"))
        stars = stored(confirmed(pairs.distinct()).union(stars), "links")
    placed = placed_by(stars)
    outside = placed.where("component <> leading")
    # Outsiders are compared with their whole bucket, block by block.
    open_ = outside.groupBy("bucket").agg(F.count("*").alias("n_out"))
    met = stored(placed.join(open_, "bucket"), "open")
    fine = texts.join(met.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(
        lambda it: _fine_sketches(it, width), "doc_id long, fine binary")
    described_fine = stored(fine.join(firsts.select("doc_id", "sketch"), "doc_id"), "fine")
    cut = met.join(described_fine, "doc_id").select(
        "bucket", "doc_id", "component", "leading", "sketch", "fine",
        F.ceil(F.col("n") / BUCKET_BLOCK).alias("parts"), F.ceil(F.col("n_out") / BUCKET_BLOCK).alias("out_parts"))
    key = F.xxhash64("doc_id")

    def spread(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    every = cut.select("bucket", F.pmod(key, "parts").alias("part"), spread("out_parts").alias("out_part"),
                       "doc_id", "component", "leading", "sketch", "fine", F.lit(False).alias("asks"))
    asking = cut.where("component <> leading").select(
        "bucket", spread("parts").alias("part"), F.pmod(key, "out_parts").alias("out_part"), "doc_id", "component",
        "leading", "sketch", "fine", F.lit(True).alias("asks"))
    rest = every.union(asking).groupBy("bucket", "part", "out_part").applyInPandas(
        lambda block: _similar_pairs(block, percent / 100), "a long, b long")
    links = stored(confirmed(stored(rest, "pairs")).union(stars), "links")
    final = connected_components(links)
    by_set = (firsts.select("set_key", F.col("doc_id").alias("first"))
              .join(final.toDF("first", "component"), "first", "left")
              .select("set_key", F.coalesce("component", "first").alias("component")))
    return (described.select("doc_id", "n_shingles", "set_key").join(by_set, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def document_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents (two-word shingles, similarity 0.8 or more)."""
    return duplicate_groups(read_table(spark, tables_dir, "documents", "doc_id", "text"))
