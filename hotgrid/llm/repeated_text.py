"""Removal of passages that also stand in an earlier document, by suffix arrays.

A passage is any string of LENGTH bytes. Its anchor is the byte sequence within
it whose hash is least, so equal passages have equal anchors, and all passages
around one anchor form a short snippet. Anchors that occur in one document only
are left out; the snippets of the others are dealt to shards by anchor.

A shard sorts the suffixes of its distinct snippets, block by block, by doubling
the sorted prefix of still unsorted groups (Larsson and Sadakane), takes the
common prefixes of neighbours in the manner of Kasai, and merges the blocks'
passages by binary search. From this follows, for every passage, the first
document that holds it.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm.segments import SegmentHash, gather_runs, mixed, runs, text_blocks, text_slices
from hotgrid.sources.stored import discard, stored
from hotgrid.session import ship_by_value
from hotgrid.sources.tables import read_table

ship_by_value(__name__)

LENGTH, ANCHOR = 50, 20
SPAN = LENGTH - ANCHOR + 1
#: Bytes of documents per shard of anchors, and bytes of snippets in one suffix array.
SHARD_BYTES, BLOCK_BYTES = 12 << 20, 4 << 20
#: Bytes of text whose snippets are found at a time, and distinct snippets that a task remembers to have sent.
SNIPPED, REMEMBERED = 1 << 20, 2_000_000
#: Bits of the filter that spares documents without shared anchors a shuffle.
FILTER_BITS = 1 << 23
_U = np.uint64


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """At each place the next eight bytes as one number whose order is that of the bytes; zeros follow the end."""
    key = np.r_[data, np.zeros(8, np.uint8)].astype(_U)
    for step in (1, 2, 4):
        key[:-step] = (key[:-step] << _U(8 * step)) | key[step:]
    return key[:len(data)]


def snippets(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """The passages of several texts, grouped by anchor.

    Returns the joined bytes and, per group, the text number, the place of its
    first passage in the joined bytes, the number of passages (each one byte
    further on) and the anchor's hash.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    size = np.fromiter(map(len, texts), np.int64, len(texts))
    passages = np.maximum(size - LENGTH + 1, 0)
    start = gather_runs(np.cumsum(size) - size, passages)
    if not len(start):
        none = np.zeros(0, np.int64)
        return data, none, none, none, none.astype(_U)
    key = np.r_[eight_bytes(data), np.zeros(ANCHOR, _U)]
    n = len(data)
    hashed = mixed(mixed(key[:n] ^ mixed(key[8:8 + n])) ^ (key[ANCHOR - 8:ANCHOR - 8 + n] + _U(1)))
    bits = _U(int(n).bit_length())
    least = (hashed >> bits << bits) | np.arange(n, dtype=_U)
    reach = 1
    while reach < SPAN:
        step = min(reach, SPAN - reach)
        least[:-step] = np.minimum(least[:-step], least[step:])
        reach += step
    anchor = (least[start] & ((_U(1) << bits) - _U(1))).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), passages)
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])
    return data, text[first], start[first], np.diff(np.r_[first, len(start)]), hashed[anchor[first]]


def _encoded(column: pa.Array) -> list[bytes]:
    return [t.encode() if t else b"" for t in column.to_pylist()]


def _anchors(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """For each shard the anchors of a block of documents: ids, number of anchors each, 32 bits of every hash."""
    for batch in text_slices(batches, "text"):
        ids, texts = batch.column(0).to_numpy(), _encoded(batch.column(1))
        out = []
        blocks = [(a, b, *snippets(texts[a:b])[1::3]) for a, b in
                  text_blocks(np.fromiter(map(len, texts), np.int64, len(texts)), SNIPPED)]
        text = np.concatenate([a + t for a, _, t, _ in blocks])
        code = np.concatenate([h for *_, h in blocks])
        for s, own in runs(((code & _U(0xFFFFFFFF)) % _U(shards)).astype(np.int64)):
            docs, count = np.unique(text[own], return_counts=True)
            # A block goes by its first document.
            out.append((s, int(ids[0]), ids[docs].tobytes(), count.astype(np.int32).tobytes(),
                        (code[own] >> _U(32)).astype(np.uint32).tobytes()))
        yield from _packed(out).to_batches()


_SHARED = "shard long, block long, docs binary, counts binary, codes binary"


def _shared_anchors(rows: pa.Table) -> pa.Table:
    """The anchors of a shard that occur in several documents, for each block of documents that has some."""
    docs, counts, codes = (b"".join(rows[c].to_pylist()) for c in ("docs", "counts", "codes"))
    doc = np.repeat(np.frombuffer(docs, np.int64), np.frombuffer(counts, np.int32))
    code = np.frombuffer(codes, np.uint32)
    order = np.argsort(code, kind="stable")
    first = np.flatnonzero(np.r_[True, np.diff(code[order]) != 0])
    several = np.minimum.reduceat(doc[order], first) < np.maximum.reduceat(doc[order], first)
    keep = np.empty(len(code), bool)
    keep[order] = np.repeat(several, np.diff(np.r_[first, len(code)]))
    out, end = [], 0
    for block, own in zip(rows["block"].to_pylist(), rows["codes"].to_pylist()):
        start, end = end, end + len(own) // code.itemsize
        if (kept := keep[start:end]).any():
            ids, count = np.unique(doc[start:end][kept], return_counts=True)
            by_doc = np.argsort(doc[start:end][kept], kind="stable")
            out.append((rows["shard"][0].as_py(), block, ids.tobytes(), count.astype(np.int32).tobytes(),
                        code[start:end][kept][by_doc].tobytes()))
    return _packed(out)


def _packed(rows: list[tuple]) -> pa.Table:
    types = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)],
                    [x.split()[0] for x in _SHARED.split(", ")])


def _by_document(rows: pa.Table) -> pa.Table:
    """What all shards say about a block of documents, as one row for each document."""
    docs, counts = (np.frombuffer(b"".join(rows[c].to_pylist()), t) for c, t in (("docs", np.int64), ("counts", np.int32)))
    codes = [np.frombuffer(c, np.uint32).astype(np.int64) << 32 | s for c, s in zip(rows["codes"].to_pylist(), rows["shard"].to_pylist())]
    doc = np.repeat(docs, counts)
    order = np.argsort(doc, kind="stable")
    ids, first = np.unique(doc[order], return_index=True)
    return pa.table({"doc_id": pa.array(ids, pa.int64()), "codes": pa.array(
        [c.tobytes() for c in np.split(np.concatenate(codes)[order], first[1:])], pa.binary())})


_CUT = ("doc_id long, keys array<long>, places array<int>, passages array<int>, "
        "shard long, firsts binary, sizes binary, contents binary")


def _cut(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Snippets around shared anchors: a row per document that lists them, and per shard their distinct contents."""
    hashed = SegmentHash()
    sent, sent_first = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in text_slices(batches, "text"):
        ids, texts = batch.column(0).to_numpy(), _encoded(batch.column(1))
        shared = batch.column(2).to_pylist()
        if len(sent) > REMEMBERED:
            sent, sent_first = sent[:0], sent_first[:0]
        for a, b in text_blocks(np.fromiter(map(len, texts), np.int64, len(texts)), SNIPPED):
            data, text, start, count, code = snippets(texts[a:b])
            code = ((code >> _U(32) << _U(32)) | ((code & _U(0xFFFFFFFF)) % _U(shards))).view(np.int64)
            edge = np.searchsorted(text, np.arange(b - a + 1)).tolist()
            keep = np.concatenate([np.isin(code[x:y], np.frombuffer(b"".join(c), np.int64)) for x, y, c in
                                   zip(edge, edge[1:], shared[a:b])])
            text, start, count, code = text[keep], start[keep], count[keep], code[keep]
            if not len(text):
                continue
            size = count + LENGTH - 1
            key = hashed(data, start, start + size).view(np.int64)
            begin = np.cumsum([0, *map(len, texts[a:b])])
            docs, first = np.unique(text, return_index=True)
            edge = pa.array(np.r_[first, len(text)].astype(np.int32))
            lists = [pa.ListArray.from_arrays(edge, pa.array(x)) for x in (
                key, (start - begin[text]).astype(np.int32), count.astype(np.int32))]
            none = [pa.nulls(len(docs), t) for t in (pa.int64(), pa.binary(), pa.binary(), pa.binary())]
            names = [x.split()[0] for x in _CUT.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(ids[a:b][docs]), *lists, *none], names)
            # Copies within the task collapse to one content with the first document that has it.
            order = np.lexsort((ids[a:b][text], key))
            order = order[np.r_[True, key[order][1:] != key[order][:-1]]]
            found, first = key[order], ids[a:b][text[order]]
            at = np.searchsorted(sent, found)
            met = np.append(sent, 0)[at] == found
            met[at == len(sent)] = False
            known = met.copy()
            known[met] = sent_first[at[met]] <= first[met]
            sent_first[at[met]] = np.minimum(sent_first[at[met]], first[met])
            sent, sent_first = np.insert(sent, at[~met], found[~met]), np.insert(sent_first, at[~met], first[~met])
            order = order[~known]
            if not len(order):
                continue
            shard = code[order] & 0xFFFFFFFF
            rows = []
            for s, own in runs(shard):
                own = order[own]
                content = data[gather_runs(start[own], size[own])].tobytes()
                rows.append((key[own].tolist(), s, ids[a:b][text[own]].tobytes(), size[own].tobytes(),
                             zlib.compress(content, 1)))
            keys, s, firsts, sizes, contents = zip(*rows)
            yield pa.RecordBatch.from_arrays([
                pa.nulls(len(rows), pa.int64()), pa.array(keys, pa.list_(pa.int64())),
                *[pa.nulls(len(rows), pa.list_(pa.int32()))] * 2, pa.array(s, pa.int64()), pa.array(firsts, pa.binary()),
                pa.array(sizes, pa.binary()), pa.array(contents, pa.binary())], names)


def suffix_order(data: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Order of the suffixes at `starts` by their first `length` bytes, which must lie within `data`.

    All places are ranked by eight bytes. Places that are still equal are then ranked by
    the known rank of the place that many bytes further on, which doubles the bytes
    compared each time (Larsson and Sadakane); places that stand alone are left as they are.
    """
    key = eight_bytes(data)
    order = np.argsort(key, kind="stable")
    key = key[order]
    head = np.maximum.accumulate(np.where(np.r_[True, key[1:] != key[:-1]][:len(key)], np.arange(len(key)), 0))
    rank = np.full(len(data) + 1, -1, np.int32)
    rank[order] = head
    open_, depth = np.arange(len(order)), 8
    while depth < length:
        # A place is equal to others if the one before or after it in order has its rank.
        same = np.r_[False, head[1:] == head[:-1], False][:len(head) + 1]
        equal = same[:-1] | same[1:]
        open_, head = open_[equal], head[equal]
        if not len(open_):
            break
        step = min(depth, length - depth)
        at = order[open_]
        further = rank[np.minimum(at + step, len(data))]
        again = np.argsort(head.astype(np.int64) << 32 | (further + 1), kind="stable")
        at, further = at[again], further[again]
        new = np.r_[True, (head[1:] != head[:-1]) | (further[1:] != further[:-1])]
        head = open_[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        order[open_], rank[at] = at, head
        depth += step
    number = np.full(len(data), -1, np.int32)
    number[starts] = np.arange(len(starts))
    number = number[order]
    return number[number >= 0].astype(np.int64)


def common_prefixes(data: np.ndarray, starts: np.ndarray, order: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Bytes, up to `length`, that each sorted suffix shares with the one before it (0 for the first).

    As in Kasai's method, a suffix one byte further on shares at most one byte less
    with its neighbour. So every eighth suffix of the text is compared from the
    start, and the others from what that one leaves them.
    """
    before = np.full(len(order), -1)
    before[order[1:]] = order[:-1]
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    shared = np.zeros(len(order), np.int64)
    padded = np.r_[data, np.zeros(length, np.uint8)]
    for turn in range(8):
        own = np.arange(turn, len(order), 8)
        known = np.zeros(len(own), np.int64)
        if turn:
            near = before[own - 1]
            after = np.minimum(near + 1, len(order) - 1)
            # That holds where both suffixes one byte on are among those sorted, in the same order.
            carried = ((starts[own] == starts[own - 1] + 1) & (near >= 0) & (starts[after] == starts[near] + 1)
                       & (rank[after] < rank[own]))
            known = np.where(carried, np.maximum(shared[own - 1] - 1, 0), 0)
        live = before[own] >= 0
        own, known = own[live], known[live]
        left, right = starts[own], starts[before[own]]
        going = np.flatnonzero(known < length)
        while len(going):
            same = padded[left[going] + known[going]] == padded[right[going] + known[going]]
            going = going[same]
            known[going] += 1
            going = going[known[going] < length]
        shared[own] = known
    return np.r_[0, shared[order[1:]]]


def first_holders(contents: np.ndarray, sizes: np.ndarray, firsts: np.ndarray,
                  block: int = BLOCK_BYTES) -> np.ndarray:
    """For each passage of the joined snippets, in order, the least document that holds it."""
    passages = sizes - LENGTH + 1
    begin = np.cumsum(sizes) - sizes
    edge = np.r_[0, np.cumsum(passages)]
    sorted_blocks = []
    blocks = list(text_blocks(sizes, block))
    for a, b in blocks:
        data = contents[begin[a]:begin[b - 1] + sizes[b - 1]]
        starts = gather_runs(begin[a:b] - begin[a], passages[a:b])
        order = suffix_order(data, starts)
        group = np.cumsum(common_prefixes(data, starts, order) < LENGTH) - 1
        head = np.flatnonzero(np.r_[True, np.diff(group) != 0])
        least = np.minimum.reduceat(np.repeat(firsts[a:b], passages[a:b])[order], head)
        text = _searchable(data, starts[order[head]]) if len(blocks) > 1 else None
        sorted_blocks.append((edge[a] + order, group, text, least))
    out = np.empty(edge[-1], np.int64)
    for i, (_, _, text, least) in enumerate(sorted_blocks):
        for _, _, other, others_least in sorted_blocks[:i]:
            at = np.minimum(np.searchsorted(other, text), len(other) - 1)
            hit = other[at] == text
            both = np.minimum(least[hit], others_least[at[hit]])
            least[hit] = both
            others_least[at[hit]] = both
    for place, group, _, least in sorted_blocks:
        out[place] = least[group]
    return out


def _searchable(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The passages at `starts` as strings for binary search; a last byte 1 keeps zeros at their ends."""
    out = np.ones((len(starts), LENGTH + 1), np.uint8)
    out[:, :LENGTH] = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[starts]
    return out.view(f"S{LENGTH + 1}").ravel()


def _sort_shard(rows: pa.Table) -> pa.Table:
    """For each distinct snippet its first document and, as bits, which passages stand in a still earlier one."""
    key = np.concatenate([np.array(k, np.int64) for k in rows["keys"].to_pylist()])
    first, size = (np.frombuffer(b"".join(rows[c].to_pylist()), np.int64) for c in ("firsts", "sizes"))
    data = np.frombuffer(b"".join(map(zlib.decompress, rows["contents"].to_pylist())), np.uint8)
    order = np.lexsort((first, key))
    order = order[np.r_[True, key[order][1:] != key[order][:-1]]]
    begin = (np.cumsum(size) - size)[order]
    key, first, size = key[order], first[order], size[order]
    holder = first_holders(data[gather_runs(begin, size)], size, first)
    passages = size - LENGTH + 1
    place = np.arange(len(holder)) - np.repeat(np.cumsum(passages) - passages, passages)
    earlier = (holder < np.repeat(first, passages)).astype(np.int64) << place
    bits = np.add.reduceat(earlier, np.cumsum(passages) - passages)
    return pa.table({"key": key, "first": first, "earlier": bits})


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the listed passages (place, number, bits) out of each text, or all of a copy."""
    for batch in text_slices(batches, "text"):
        ids, texts = batch.column(0), _encoded(batch.column(1))
        out = []
        for text, copy, found in zip(texts, batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            change = np.zeros(len(text) + 1, np.int64)
            if copy and len(text) >= LENGTH:
                change[0] = 1
            elif found:
                place, number, bits = np.array([(f["place"], f["passages"], f["bits"]) for f in found], np.int64).T
                at = np.repeat(place, number) + gather_runs(np.zeros(len(number), np.int64), number)
                hit = (np.repeat(bits, number) >> (at - np.repeat(place, number))) & 1 > 0
                np.add.at(change, at[hit], 1)
                np.add.at(change, at[hit] + LENGTH, -1)
            gone = np.cumsum(change[:-1]) > 0
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            spans = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
            out.append((len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(),
                        kept.decode("utf-8", "ignore")))
        columns = zip(*out) if out else [[]] * 5
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, t) for c, t in zip(columns, types))],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])


def _marked(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """`rows` with a column `marked`, true for all doc_ids in `ids` and for few others.

    It is looked up in a bit array of fixed size, so the texts of all other rows need no shuffle.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    words = stored(ids.select(F.floor(slot / 64).alias("word"), (slot % 64).cast("int").alias("bit"))
                   .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")), "filter")
    bit = F.expr(f"shiftrightunsigned(bits, cast(pmod(xxhash64(doc_id), {FILTER_BITS}) % 64 as int)) & 1")
    return rows.withColumn("word", F.floor(slot / 64)).join(F.broadcast(words), "word", "left").withColumn(
        "marked", F.coalesce(bit, F.lit(0)) == 1).drop("word", "bits")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut out of every row of `docs` (doc_id, text) each passage that also starts in a smaller doc_id.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256
    (digest of the remaining bytes) and kept_text (these bytes as text; parts of
    characters cut through are dropped). Passages are judged on the input; they
    never cross documents. Null texts count as empty. doc_id is expected to be unique.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    # Of equal texts only the first can hold a passage first; the others go wholly.
    digests = stored(rows.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"),
                                 F.octet_length("text").alias("size")), "digests")
    copied = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = stored(digests.join(copied, "digest").where("doc_id > first").select("doc_id"), "copies")
    volume = digests.agg(F.sum("size")).first()[0] or 0
    shards = max(8, -(-volume // SHARD_BYTES))
    anchors = rows.mapInArrow(lambda it: _anchors(it, shards), _SHARED)
    # Shards answer whole blocks: a row for every document from every shard would be far more than the documents.
    shared = stored(anchors.groupBy("shard").applyInArrow(_shared_anchors, _SHARED)
                    .groupBy("block").applyInArrow(_by_document, "doc_id long, codes binary")
                    .groupBy("doc_id").agg(F.collect_list("codes").alias("codes")), "shared")
    # Left out only now: Spark would move this join below the grouping, where a document has a row for every shard.
    listed = shared.join(copies, "doc_id", "left_anti")
    some = _marked(rows, listed).where("marked").select("doc_id", "text")
    cut = stored(some.join(listed, "doc_id").mapInArrow(lambda it: _cut(it, shards), _CUT), "snippets")
    sorted_ = cut.where("shard is not null").groupBy("shard").applyInArrow(
        _sort_shard, "key long, first long, earlier long")
    places = cut.where("doc_id is not null").select(
        "doc_id", F.explode(F.arrays_zip("keys", "places", "passages")).alias("s")).select(
        "doc_id", F.col("s.keys").alias("key"), F.col("s.places").alias("place"), F.col("s.passages").alias("passages"))
    found = stored(places.join(sorted_, "key").withColumn(
        "bits", F.when(F.col("first") < F.col("doc_id"), F.lit(-1).cast("long")).otherwise(F.col("earlier")))
                   .where("bits <> 0").groupBy("doc_id").agg(F.collect_list(F.struct("place", "passages", "bits")).alias("found")), "found")
    for done in (digests, shared, cut):
        discard(done)
    split = _marked(rows, found.select("doc_id").union(copies))
    changed = (split.where("marked").join(copies.withColumn("copy", F.lit(True)), "doc_id", "left").join(found, "doc_id", "left")
               .select("doc_id", "text", F.coalesce("copy", F.lit(False)).alias("copy"), "found"))
    whole = split.where("NOT marked").select(
        "doc_id", F.octet_length("text").cast("long"), F.lit(0).cast("long"), F.lit(0).cast("long"),
        F.sha2("text", 256), "text")
    return changed.mapInArrow(_without_spans, "doc_id long, n_bytes long, n_removed long, n_spans long, "
                              "kept_sha256 string, kept_text string").union(whole)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once passages of earlier documents are cut out."""
    return remove_repeats(read_table(spark, tables_dir, "documents", "doc_id", "text")).drop("kept_text")
