"""Text scores under a context-tree weighting model over bytes.

A byte is eight binary decisions, each made in the context of the bytes before
it. Every context of 0 to DEPTH bytes has a Krichevsky-Trofimov estimate of its
decisions; context-tree weighting mixes the estimates of all depths by how well
they predicted the training texts. The counts of all training texts are
gathered by context, so the tree is spread over tasks; each shard of documents
gets back the code lengths of just the byte sequences that occur in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm.segments import SegmentHash, mixed, runs, text_blocks, word_spans
from hotgrid.sources.stored import stored
from hotgrid.session import ship_by_value
from hotgrid.sources.tables import read_table

ship_by_value(__name__)

DEPTH = 5
#: Bytes of text that are scored together in one task, on average.
SHARD_BYTES = 24 << 20
#: Bytes whose contexts are sorted at a time.
SORT_BYTES = 1 << 19
#: Keys whose counts are merged at a time.
MERGED_KEYS = 1 << 19
END = 0xFF
WORDS, GRAMS = 0, 1
#: Counts of words travel as doubles, which hold them exactly; code lengths as single floats.
ANSWERS = {WORDS: np.float64, GRAMS: np.float32}
_U = np.uint64


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for x > 0, by Stirling's series after shifting x up by 6."""
    shift = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    z = x + 6
    return (z - 0.5) * np.log(z) - z + 0.9189385332046727 + 1 / (12 * z) - 1 / (360 * z ** 3) - np.log(shift)


def kt_log_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives a sequence with these counts."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts and one end mark each, with its context: (code, text number).

    A code holds the last DEPTH bytes, latest first, then the byte itself. Before
    a text stand end marks.
    """
    gap = bytes([END]) * DEPTH
    data = np.frombuffer(gap + b"".join(t + gap for t in texts), np.uint8).astype(_U)
    n = len(data) - DEPTH
    code = np.zeros(n, _U)
    for back in range(1, DEPTH + 1):
        code = (code << _U(8)) | data[DEPTH - back:DEPTH - back + n]
    code = (code << _U(8)) | data[DEPTH:]
    size = np.fromiter(map(len, texts), np.int64, len(texts)) + DEPTH
    text = np.repeat(np.arange(len(texts)), size)
    place = np.arange(n) - np.repeat(np.cumsum(size) - size, size)
    real = place <= (size - DEPTH)[text]
    return code[real], text[real]


def counted(keys: np.ndarray, training: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and how often each occurs in training texts. Keys use the upper 63 bits."""
    both = np.sort(keys | training)
    key = both & ~_U(1)
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, np.int64)
    return key[first], np.add.reduceat((both & _U(1)).astype(np.uint32), first) if len(first) else first.astype(np.uint32)


def word_keys(texts: list[bytes], hashed: SegmentHash) -> tuple[np.ndarray, np.ndarray]:
    """(key, text number) of every word and of one end per text, whose key is 0."""
    data, starts, ends, text = word_spans(texts)
    word = hashed(data, starts, ends) & ~_U(1)
    word[word == 0] = _U(2)
    return np.r_[word, np.zeros(len(texts), _U)], np.r_[text, np.arange(len(texts))]


def packed_numbers(x: np.ndarray) -> bytes:
    """Sorted numbers as bytes that compress well: differences, all their lowest bytes first."""
    return np.diff(x, prepend=x.dtype.type(0)).view(np.uint8).reshape(len(x), -1).T.tobytes()


def unpacked_numbers(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(data, np.uint8).reshape(size, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(kind).ravel(), dtype=kind)


def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Add up the counts of several sorted lists of distinct keys, one range of keys after the other."""
    largest = max((keys for keys, _ in parts), key=len)
    ranges = -(-sum(len(keys) for keys, _ in parts) // MERGED_KEYS)
    bounds = largest[np.arange(1, ranges) * len(largest) // ranges] if ranges > 1 else largest[:0]
    edges = [np.r_[0, np.searchsorted(keys, bounds), len(keys)] for keys, _ in parts]
    for i in range(len(bounds) + 1):
        both = [(keys[e[i]:e[i + 1]], counts[e[i]:e[i + 1]]) for (keys, counts), e in zip(parts, edges)]
        keys = np.concatenate([k for k, _ in both])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else order
        if len(first):
            yield keys[first], np.add.reduceat(np.concatenate([c for _, c in both])[order], first)


def _blocks(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, list[bytes]]]:
    """First row, end and texts of blocks of about SORT_BYTES, so that only one block is held besides the column."""
    length = np.asarray(pc.fill_null(pc.binary_length(column), 0))
    for a, b in text_blocks(length, SORT_BYTES):
        yield a, b, [t.encode() if t else b"" for t in column.slice(a, b - a).to_pylist()]


def _requests(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The distinct words and grams of each shard's documents with their training counts, dealt to buckets."""
    for batch in batches:
        shards = batch.column("shard").to_numpy()
        for shard in np.unique(shards).tolist():
            yield from _shard_requests(batch.filter(pa.array(shards == shard)), shard, buckets)


def _shard_requests(rows: pa.RecordBatch, shard: int, buckets: int) -> Iterator[pa.RecordBatch]:
    learn = (~rows.column("held_out").to_numpy(zero_copy_only=False)).astype(_U)
    found: dict[int, list] = {WORDS: [], GRAMS: []}
    hashed = SegmentHash()
    for a, b, texts in _blocks(rows.column("text")):
        word, text = word_keys(texts, hashed)
        found[WORDS].append(counted(word, learn[a:b][text]))
        gram, source = grams(texts)
        found[GRAMS].append(counted(gram << _U(1), learn[a:b][source]))
        for parts in found.values():
            # Blocks share most keys, so that lists added up in time stay short.
            if sum(len(keys) for keys, _ in parts[1:]) > len(parts[0][0]) + MERGED_KEYS:
                parts[:] = [tuple(map(np.concatenate, zip(*merged(parts))))]
    for kind, parts in found.items():
        for key, count in merged(parts):
            # All grams with the same two latest context bytes meet in one bucket.
            near = key if kind == WORDS else key >> _U(1 + 8 * (DEPTH - 1))
            out = [(kind, b, shard, packed_numbers(key[own]), packed_numbers(count[own].astype(np.uint32)))
                   for b, own in runs((mixed(near) % _U(buckets)).astype(np.int64))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                ["kind", "bucket", "shard", "keys", "counts"])


def _joined(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """All keys of a bucket's requests: (distinct keys, summed counts, number of each request's keys, edges)."""
    parts = [unpacked_numbers(x, _U) for x in bucket["keys"].to_pylist()]
    keys = np.concatenate(parts)
    counts = np.concatenate([unpacked_numbers(x, np.uint32) for x in bucket["counts"].to_pylist()])
    distinct, number = np.unique(keys, return_inverse=True)
    edges = np.cumsum([0, *map(len, parts)]).tolist()
    return distinct, np.bincount(number, counts, len(distinct)), number, edges


def _count_words(bucket: pa.Table) -> pa.Table:
    """Answer each shard's words with their counts in all training texts; a first row has the bucket's totals."""
    distinct, count, number, edges = _joined(bucket)
    answer = [count[number[a:b]].astype(ANSWERS[WORDS]).tobytes() for a, b in zip(edges, edges[1:])]
    totals = np.array([count.sum(), (count > 0).sum()], np.float64).tobytes()
    return pa.table({"kind": pa.array([WORDS] * (1 + len(answer)), pa.int32()),
                     "shard": pa.array([-1, *bucket["shard"].to_pylist()], pa.int64()),
                     "keys": pa.array([b"", *bucket["keys"].to_pylist()], pa.binary()),
                     "answers": pa.array([totals, *answer], pa.binary())})


class ContextTree:
    """Weighted nodes of all contexts of 2 to DEPTH bytes below some two-byte contexts."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray) -> None:
        seen = counts > 0
        code, count = codes[seen], counts[seen]
        self.nodes: dict[int, tuple[np.ndarray, ...]] = {}
        below = None
        for depth in range(DEPTH, 1, -1):
            context, symbol = code >> _U(8 * (DEPTH - depth + 1)), code & _U(0xFF)
            keys = np.concatenate([(context << _U(8)) | (_U(1 << j) | (symbol >> _U(8 - j))) for j in range(8)])
            bits = np.concatenate([(symbol >> _U(7 - j)) & _U(1) for j in range(8)]).astype(bool)
            node, number = np.unique(keys, return_inverse=True)
            total = np.tile(count, 8)
            ones = np.bincount(number, total * bits, len(node))
            zeros = np.bincount(number, total * ~bits, len(node))
            own = kt_log_probability(zeros, ones)
            weighted, weight = own, np.ones(len(node))
            if below is not None:
                children = np.bincount(np.searchsorted(node, below[0]), below[1], len(node))
                weighted = np.logaddexp(own, children) - np.log(2)
                weight = np.exp(own - np.log(2) - weighted)
            self.nodes[depth] = node, (ones + 0.5) / (zeros + ones + 1), weight
            below = ((node >> _U(16)) << _U(8)) | (node & _U(0xFF)), weighted
        #: Nodes of one-byte contexts with the weighted log probability of all their children.
        self.upper, number = np.unique(below[0], return_inverse=True)
        self.children = np.bincount(number, below[1], len(self.upper))
        self.ones, self.zeros = (np.bincount(number, x, len(self.upper)) for x in (ones, zeros))

    def code_lengths(self, codes: np.ndarray, top: dict[int, tuple[np.ndarray, ...]]) -> np.ndarray:
        """log10 of the probability of each code's byte in its context; `top` has the nodes of depths 0 and 1."""
        total = np.zeros(len(codes))
        symbol = codes & _U(0xFF)
        for j in range(8):
            chance = np.full(len(codes), 0.5)
            known = np.zeros(len(codes), bool)
            for depth in range(DEPTH, -1, -1):
                node, one, weight = self.nodes[depth] if depth > 1 else top[depth]
                key = ((codes >> _U(8 * (DEPTH - depth + 1))) << _U(8)) | (_U(1 << j) | (symbol >> _U(8 - j)))
                at = np.minimum(np.searchsorted(node, key), max(len(node) - 1, 0))
                here = node[at] == key if len(node) else np.zeros(len(codes), bool)
                if here.any():
                    at = at[here]
                    # Where the next deeper context is new, this one decides alone.
                    share = np.where(known[here], weight[at], 1.0)
                    chance[here] = share * one[at] + (1 - share) * chance[here]
                    known |= here
            bit = ((symbol >> _U(7 - j)) & _U(1)).astype(bool)
            total += np.log10(np.where(bit, chance, 1 - chance))
        return total


def _summarise(bucket: pa.Table) -> pa.Table:
    distinct, count, _, _ = _joined(bucket)
    tree = ContextTree(distinct >> _U(1), count)
    return pa.table({"node": tree.upper.astype(np.int64), "zeros": tree.zeros, "ones": tree.ones,
                     "children": tree.children})


def top_nodes(summary: pd.DataFrame) -> dict[int, tuple[np.ndarray, ...]]:
    """Nodes of the contexts of one byte and of none: (node, chance of a one, weight) by depth."""
    out = {}
    s = summary.sort_values("node")
    node, zeros, ones, children = (s[c].to_numpy() for c in ("node", "zeros", "ones", "children"))
    for depth in (1, 0):
        own = kt_log_probability(zeros, ones)
        weighted = np.logaddexp(own, children) - np.log(2)
        out[depth] = node.astype(_U), (ones + 0.5) / (zeros + ones + 1), np.exp(own - np.log(2) - weighted)
        upper, number = np.unique(node & 0xFF, return_inverse=True)
        zeros, ones, children = (np.bincount(number, x, len(upper)) for x in (zeros, ones, weighted))
        node = upper
    return out


def _measure(bucket: pa.Table, top: dict[int, tuple[np.ndarray, ...]]) -> pa.Table:
    """Answer each shard's grams with their code lengths."""
    distinct, count, number, edges = _joined(bucket)
    length = ContextTree(distinct >> _U(1), count).code_lengths(distinct >> _U(1), top)
    return pa.table({"kind": pa.array([GRAMS] * (len(edges) - 1), pa.int32()), "shard": bucket["shard"],
                     "keys": bucket["keys"],
                     "answers": pa.array([length[number[a:b]].astype(ANSWERS[GRAMS]).tobytes() for a, b in zip(edges, edges[1:])], pa.binary())})


def _score(docs: pa.Table, answers: pa.Table, totals: tuple[float, float]) -> pa.Table:
    """Sum up what the answers say about the words and grams of each document of a shard."""
    tokens, distinct = totals
    kinds = answers["kind"].to_numpy()
    table = {}
    for kind in (WORDS, GRAMS):
        own = answers.filter(pa.array(kinds == kind))
        keys = np.concatenate([unpacked_numbers(x, _U) for x in own["keys"].to_pylist()])
        order = np.argsort(keys)
        table[kind] = keys[order], np.frombuffer(b"".join(own["answers"].to_pylist()), ANSWERS[kind])[order]
    n = docs.num_rows
    base, score = np.zeros(n), np.zeros(n)
    n_tokens, n_known, n_bytes = (np.zeros(n, np.int64) for _ in range(3))
    hashed = SegmentHash()
    for a, b, texts in _blocks(docs["text"]):
        n_bytes[a:b] = [len(t) for t in texts]
        word, text = word_keys(texts, hashed)
        keys, count = table[WORDS]
        count = count[np.searchsorted(keys, word)].astype(np.float64)
        base[a:b] = np.bincount(text, np.log10((count + 1) / (tokens + distinct + 1)), b - a)
        n_tokens[a:b] = np.bincount(text, minlength=b - a)
        n_known[a:b] = np.bincount(text, count > 0, b - a)
        keys, length = table[GRAMS]
        code, source = grams(texts)
        order = np.argsort(code)
        code = code[order]
        first = np.flatnonzero(np.r_[True, code[1:] != code[:-1]])
        value = length[np.searchsorted(keys, code[first] << _U(1))].astype(np.float64)
        score[a:b] = np.bincount(source[order], np.repeat(value, np.diff(np.r_[first, len(code)])), b - a)
    return pa.table({
        "doc_id": docs["doc_id"], "held_out": docs["held_out"], "n_tokens": n_tokens, "n_known": n_known,
        "train_tokens": np.full(n, int(tokens)),
        "base_score": base, "score": score, "n_bytes": n_bytes})


def score_texts(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Scores of every row of `docs` (doc_id, text, held_out), learned from the rows not held out.

    score is the log10 probability of the whole text and its end under the context
    tree; base_score that of its words under smoothed word frequencies. n_tokens
    counts words and the end, n_known those seen in training. Null texts count as
    empty. Without training rows all bytes are equally likely.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce("held_out", F.lit(False)).alias("held_out"))
    volume = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, -(-volume // shard_bytes))
    buckets = max(24, shards // 2)
    # Neighbouring ids share a shard, so that a task that reads them in order asks once for what they share.
    parts = min(shards, 1000)
    bounds = rows.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 1e-4) if parts > 1 else []
    range_ = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b < F.col("doc_id"))) if bounds else F.lit(0)
    finer = -(-shards // 1000)
    rows = rows.withColumn("shard", (range_ * finer + F.pmod(F.floor(F.col("doc_id") / 4096), F.lit(finer))).cast("long"))
    schema = "kind int, bucket long, shard long, keys binary, counts binary"
    requests = stored(rows.drop("doc_id").mapInArrow(lambda it: _requests(it, buckets), schema), "requests")
    grams_of = requests.where(F.col("kind") == GRAMS).groupBy("bucket")
    summary = grams_of.applyInArrow(_summarise, "node long, zeros double, ones double, children double")
    # At most 255 nodes for each of 256 contexts.
    top = top_nodes(summary.groupBy("node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "children"))).toPandas())
    reply = "kind int, shard long, keys binary, answers binary"
    words = requests.where(F.col("kind") == WORDS).groupBy("bucket").applyInArrow(_count_words, reply)
    answers = stored(words.union(grams_of.applyInArrow(lambda t: _measure(t, top), reply)), "answers")
    sums = answers.where("shard = -1").select("answers").toPandas()["answers"]
    totals = tuple(np.frombuffer(b"".join(sums), np.float64).reshape(-1, 2).sum(0).tolist()) if len(sums) else (0.0, 0.0)
    return rows.groupBy("shard").cogroup(answers.where("shard >= 0").groupBy("shard")).applyInArrow(
        lambda d, a: _score(d, a, totals), "doc_id long, held_out boolean, n_tokens long, n_known long, "
        "train_tokens long, base_score double, score double, n_bytes long")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents after learning from six sevenths of them."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
    return score_texts(docs)
