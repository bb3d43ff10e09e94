"""Byte-level BPE encoding and decoding of whole texts.

A batch's distinct pre-tokens lie in one linked array of symbols. An index maps
each mergeable pair to all its places there. Pairs are applied in ascending
order of rank, each at all its places at once; a merge adds the new pairs it
creates to the lists of their ranks, which always lie ahead.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from hotgrid.llm.segments import PairTable, SegmentHash, WordNumbers, gather_runs, text_blocks, text_slices
from hotgrid.session import ship_by_value
from hotgrid.sources.tables import read_table

ship_by_value(__name__)

LETTER, NUMBER, WHITE, OTHER = range(4)
#: Distinct pre-tokens a task remembers before it starts afresh.
REMEMBERED = 2_000_000


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """Vocabulary, merges and special tokens of a byte-level BPE tokenizer file (JSON)."""

    def __init__(self, tokenizer_file: str) -> None:
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        of_char = byte_characters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        # The longest special token counts where several begin.
        self.at_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        size = max([*vocab.values(), *self.special.values()]) + 1
        spelled = [b""] * size
        for token, i in vocab.items():
            spelled[i] = bytes(of_char[c] for c in token)
        for token, i in self.special.items():
            spelled[i] = token.encode()
        self.n_bytes = np.fromiter(map(len, spelled), np.int64, size)
        self.first_byte = np.cumsum(self.n_bytes) - self.n_bytes
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8)
        self.byte_id = np.zeros(256, np.int32)
        for c, b in of_char.items():
            self.byte_id[b] = vocab[c]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.left = [vocab[a] for a, _ in merges]
        self.right = [vocab[b] for _, b in merges]
        self.made = [vocab[a + b] for a, b in merges]
        self.pairs = PairTable({p: r for r, p in enumerate(zip(self.left, self.right))})
        kinds = {"L": LETTER, "N": NUMBER}
        self.kind = np.fromiter((WHITE if chr(c).isspace() and not 0x1C <= c <= 0x1F
                                 else kinds.get(unicodedata.category(chr(c))[0], OTHER)
                                 for c in range(0x110000)), np.uint8, 0x110000)

    def pieces(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Texts cut around special tokens, and the row each part comes from."""
        if not self.special or not any(s in t for s in self.special for t in texts):
            return texts, np.arange(len(texts))
        parts, rows = [], []
        for row, text in enumerate(texts):
            found = [part for part in self.at_special.split(text) if part]
            parts += found
            rows += [row] * len(found)
        return parts, np.array(rows, np.int64)

    def word_starts(self, joined: str, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Characters of the joined parts, and where pre-tokens start among them.

        A pre-token is a run of letters, of digits or of other signs with at most
        one space before it, an English contraction, or white space; of white
        space before a word all but the last character stay together.
        """
        chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        n = len(chars)
        kind = self.kind[chars]
        length = np.fromiter(map(len, parts), np.int64, len(parts))
        length = length[length > 0]
        part = np.zeros(n + 1, bool)
        part[np.cumsum(length)] = part[0] = True
        start = part[:n].copy()
        start[1:] |= kind[1:] != kind[:-1]
        white = kind == WHITE
        # The last white character before a word starts a pre-token; a plain space also takes the word in.
        word_next = np.zeros(n, bool)
        word_next[:-1] = white[:-1] & ~white[1:] & ~part[1:n]
        start |= word_next
        glued = np.flatnonzero(word_next & (chars == 32)) + 1
        start[glued] = False
        quote = np.flatnonzero((chars == 39) & start)
        if len(quote):
            padded = np.r_[chars, 0, 0, 0]
            a, b = padded[quote + 1], padded[quote + 2]
            edges = np.r_[part, True, True]
            short = np.isin(a, [ord(c) for c in "stmd"]) & ~edges[quote + 1]
            pair = np.zeros(len(quote), bool)
            for x, y in ("re", "ve", "ll"):
                pair |= (a == ord(x)) & (b == ord(y))
            pair &= ~edges[quote + 1] & ~edges[quote + 2]
            for hit, size in ((short, 2), (pair, 3)):
                start[quote[hit] + 1] = False
                after = quote[hit] + size
                start[after[after < n]] = True
        if any(p in self.special for p in parts):
            edge = np.cumsum(np.r_[0, length])
            for p, s, e in zip((p for p in parts if p), edge[:-1].tolist(), edge[1:].tolist()):
                if p in self.special:
                    start[s + 1:e] = False
        return chars, np.flatnonzero(start)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, one after the other, and each word's number of tokens."""
        coded = [b"" if w in self.special else w.encode("utf-8", "replace") for w in words]
        length = np.fromiter(map(len, coded), np.int64, len(coded))
        # A slot between words, numbered -1, belongs to no pair.
        begin = np.cumsum(length + 1) - length
        symbol = np.full(int(length.sum()) + len(words) + 2, -1, np.int64)
        symbol[gather_runs(begin, length)] = self.byte_id[np.frombuffer(b"".join(coded), np.uint8)]
        after = np.arange(1, len(symbol) + 1)
        before = np.arange(-1, len(symbol) - 1)
        none = len(self.made)
        rank = self.pairs(symbol[:-1], symbol[1:], none)
        order = np.argsort(rank, kind="stable")
        bound = np.searchsorted(rank[order], np.arange(none + 1)).tolist()
        later: dict[int, list[int]] = {}
        for r in range(none):
            places = order[bound[r]:bound[r + 1]]
            if r in later:
                places = np.unique(np.r_[places, later.pop(r)])
            elif not len(places):
                continue
            a, b = self.left[r], self.right[r]
            places = places[(symbol[places] == a) & (symbol[after[places]] == b)]
            if a == b and len(places) > 1:
                free, taken = -1, []
                for p in places.tolist():
                    if p != free:
                        taken.append(p)
                        free = int(after[p])
                    else:
                        free = -1
                places = np.array(taken)
            if not len(places):
                continue
            gone = after[places]
            symbol[places], symbol[gone] = self.made[r], -2
            following = after[gone]
            after[places], before[following] = following, places
            lefts = np.r_[before[places], places]
            ranks = self.pairs(symbol[lefts], symbol[after[lefts]], none)
            hit = ranks < none
            for p, k in zip(lefts[hit].tolist(), ranks[hit].tolist()):
                later.setdefault(k, []).append(p)
        slot = np.repeat(np.arange(len(words)), length + 1)
        kept = symbol[:len(slot)]
        ids, owner = kept[kept >= 0], slot[kept >= 0]
        counts = np.bincount(owner, minlength=len(words))
        special = [i for i, w in enumerate(words) if w in self.special]
        if special:
            at = np.cumsum(counts) - counts
            ids = np.insert(ids, at[special], [self.special[words[i]] for i in special])
            counts[special] = 1
        return ids.astype(np.int32), counts


def encode_batches(batches: Iterator[pa.RecordBatch], bpe: ByteBpe, text_col: str,
                   out_col: str) -> Iterator[pa.RecordBatch]:
    """Replace the text column of Arrow batches by a list of token ids (the last column)."""
    hashed = SegmentHash()
    numbers, ids, first, count = WordNumbers(), np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        texts = [t or "" for t in batch.column(text_col).to_pylist()]
        if len(numbers.known) > REMEMBERED:
            numbers, ids = WordNumbers(), np.zeros(0, np.int32)
            first, count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        found, words = [], []
        ranges = list(text_blocks(np.fromiter(map(len, texts), np.int64, len(texts))))
        for a, b in ranges:
            parts, rows = bpe.pieces(texts[a:b])
            joined = "".join(parts)
            if not joined:
                found.append((np.zeros(0, np.int32), np.zeros(b - a, np.int64)))
                continue
            chars, starts = bpe.word_starts(joined, parts)
            ends = np.r_[starts[1:], len(chars)]
            number, new = numbers(hashed(chars, starts, ends))
            new = new[np.argsort(number[new])]
            words += [joined[s:e] for s, e in zip(starts[new].tolist(), ends[new].tolist())]
            row = np.repeat(rows, np.fromiter(map(len, parts), np.int64, len(parts)))[starts]
            found.append((number.astype(np.int32), np.bincount(row, minlength=b - a)))
        if words:
            more, counts = bpe.encode_words(words)
            first = np.r_[first, len(ids) + np.cumsum(counts) - counts]
            ids, count = np.r_[ids, more], np.r_[count, counts]
        keep = [n for n in batch.schema.names if n != text_col]
        for (a, b), (number, per_row) in zip(ranges, found):
            size = count[number]
            flat = ids[gather_runs(first[number], size)]
            edge = np.r_[0, np.cumsum(size)][np.r_[0, np.cumsum(per_row)]].astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(edge), pa.array(flat, pa.int32()))
            part = batch.slice(a, b - a)
            yield pa.RecordBatch.from_arrays([*(part.column(n) for n in keep), lists], [*keep, out_col])


def decode_batches(batches: Iterator[pa.RecordBatch], bpe: ByteBpe, ids_col: str,
                   out_col: str) -> Iterator[pa.RecordBatch]:
    """Replace the token ids of Arrow batches by the text they spell (the last column)."""
    for batch in batches:
        lists = batch.column(ids_col)
        size = np.diff(lists.offsets.to_numpy()) if not lists.null_count else np.array(
            [len(x) if x else 0 for x in lists.to_pylist()], np.int64)
        keep = [n for n in batch.schema.names if n != ids_col]
        flat, edge = lists.flatten().to_numpy(zero_copy_only=False), np.r_[0, np.cumsum(size)]
        for a, b in text_blocks(size):
            ids = flat[edge[a]:edge[b]]
            width = bpe.n_bytes[ids]
            data = bpe.spelling[gather_runs(bpe.first_byte[ids], width)].tobytes()
            cut = np.r_[0, np.cumsum(width)][edge[a:b + 1] - edge[a]].tolist()
            texts = [data[s:e].decode("utf-8", "replace") for s, e in zip(cut, cut[1:])]
            part = batch.slice(a, b - a)
            yield pa.RecordBatch.from_arrays([*(part.column(n) for n in keep), pa.array(texts, pa.string())],
                                             [*keep, out_col])


def _replaced(docs: DataFrame, old: str, new: str) -> tuple[DataFrame, list[str]]:
    rest = [c for c in docs.columns if c not in (old, new)]
    return docs.select(*(F.col(f"`{c}`") for c in rest), F.col(f"`{old}`")), rest


def encode(docs: DataFrame, tokenizer_file: str, text_col: str = "text", out_col: str = "ids") -> DataFrame:
    """The rows of `docs` with the text column replaced by its token ids (array<int>).

    Special tokens spelled out in a text become their ids; none are added. Null
    and empty texts give an empty list; a column already named `out_col` is replaced.
    """
    bpe = ByteBpe(tokenizer_file)
    rows, rest = _replaced(docs, text_col, out_col)
    schema = rows.select(*(F.col(f"`{c}`") for c in rest)).schema.add(out_col, ArrayType(IntegerType()))
    return rows.mapInArrow(lambda it: encode_batches(text_slices(it, text_col), bpe, text_col, out_col), schema)


def decode(coded: DataFrame, tokenizer_file: str, ids_col: str = "ids", out_col: str = "text") -> DataFrame:
    """The rows of `coded` with the token ids replaced by the text they spell.

    Bytes that form no valid UTF-8 become replacement characters; null and empty
    lists give an empty text.
    """
    bpe = ByteBpe(tokenizer_file)
    rows, rest = _replaced(coded, ids_col, out_col)
    schema = rows.select(*(F.col(f"`{c}`") for c in rest)).schema.add(out_col, "string")
    return rows.mapInArrow(lambda it: decode_batches(it, bpe, ids_col, out_col), schema)


def _digested(batches: Iterator[pa.RecordBatch], bpe: ByteBpe) -> Iterator[pa.RecordBatch]:
    """Encode (doc_id, text), decode the ids, and give the number and digests of both."""
    for coded in encode_batches(text_slices(batches, "text"), bpe, "text", "ids"):
        ids = coded.column("ids")
        spelled = pa.ListArray.from_arrays(ids.offsets, pc.cast(ids.values, pa.string()))
        listed = pc.binary_join(spelled, ",").to_pylist()
        texts = [t for part in decode_batches(iter([coded]), bpe, "ids", "text") for t in part.column("text").to_pylist()]
        digests = [[hashlib.sha256(t.encode()).hexdigest() for t in column] for column in (listed, texts)]
        yield pa.RecordBatch.from_arrays(
            [coded.column("doc_id"), pc.cast(pc.list_value_length(ids), pa.int64()), *map(pa.array, digests)],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def document_token_digests(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of both results tell whether two versions agree."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    bpe = ByteBpe(tokenizer_file)
    # One step for all: a second one would keep another Python process with its own copy of the texts in each task.
    return read_table(spark, tables_dir, "documents", "doc_id", "text").mapInArrow(
        lambda batches: _digested(batches, bpe), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
