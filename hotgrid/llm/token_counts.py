"""Token counts of whole texts under a sentencepiece BPE vocabulary.

The text is cut before every run of spaces; no vocabulary piece crosses such a
cut, so the pre-tokens can be merged apart. Distinct pre-tokens of a batch lie
side by side in ragged arrays. In each step every sequence applies its own best
pair at all its places at once, until no sequence has a pair left; the symbols
that survive are the tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm.segments import PairTable, SegmentHash, WordNumbers, text_blocks
from hotgrid.session import ship_by_value
from hotgrid.sources.tables import read_table

ship_by_value(__name__)

SPACE = "▁"
_NONE = 1 << 40
#: Distinct pre-tokens a task remembers before it starts afresh.
REMEMBERED = 2_000_000


class PieceVocabulary:
    """The merge tables of a sentencepiece BPE model with byte fallback, as arrays."""

    def __init__(self, model_file: str) -> None:
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_file=model_file)
        rank = {}
        order = sorted((i for i in range(sp.get_piece_size())
                        if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))),
                       key=lambda i: (-sp.get_score(i), i))
        for i in order:
            rank[sp.id_to_piece(i)] = len(rank)
        if any(SPACE in p.lstrip(SPACE) for p in rank):
            raise ValueError("this vocabulary has pieces that span words")
        names = list(rank) + sorted({c for p in rank for c in p} - rank.keys())
        number = {p: i for i, p in enumerate(names)}
        # A single character outside the vocabulary costs one token per UTF-8 byte.
        self.cost = np.array([1 if p in rank else len(p.encode()) for p in names], np.int64)
        self.of_char = np.full(0x110000, -1, np.int32)
        for p, i in number.items():
            if len(p) == 1:
                self.of_char[ord(p)] = i
        pairs, hasty = {}, np.zeros(len(names), bool)
        for p, r in rank.items():
            for cut in range(1, len(p)):
                a, b = p[:cut], p[cut:]
                if a in number and b in number:
                    pairs[number[a], number[b]] = r
                    for part in (a, b):
                        # Once such a part is made, the longer piece comes before the part's other places.
                        if len(part) > 1 and rank[part] > r:
                            hasty[number[part]] = True
        self.pairs = PairTable(pairs)
        self.hasty = hasty

    def counts(self, words: list[str]) -> np.ndarray:
        """Number of tokens of each pre-token."""
        length = np.fromiter(map(len, words), np.int64, len(words))
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbol = self.of_char[chars]
        word = np.repeat(np.arange(len(words)), length)
        total = np.zeros(len(words), np.int64)
        lone = symbol < 0
        width = 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF)
        np.add.at(total, word[lone], width[lone])
        while len(symbol):
            rank = np.full(len(symbol), _NONE)
            same = word[:-1] == word[1:]
            rank[:-1] = np.where(same, self.pairs(symbol[:-1], symbol[1:], _NONE), _NONE)
            first = np.flatnonzero(np.r_[True, ~same])
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.r_[first, len(symbol)]))
            done = best == _NONE
            if done.any():
                ended = done & (symbol >= 0)
                total += np.bincount(word[ended], self.cost[symbol[ended]], len(total)).astype(np.int64)
                keep = ~done
                symbol, word, rank, best = symbol[keep], word[keep], rank[keep], best[keep]
                if not len(symbol):
                    break
            at = np.flatnonzero(rank == best)
            # In a row of overlapping places the first, third, ... are merged; of hasty pieces only the first.
            run = np.maximum.accumulate(np.where(np.r_[True, np.diff(at) != 1], np.arange(len(at)), 0))
            leading = np.r_[True, word[at][1:] != word[at][:-1]]
            at = at[((np.arange(len(at)) - run) % 2 == 0) & (leading | ~self.hasty[rank[at]])]
            symbol = symbol.copy()
            symbol[at] = rank[at]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            symbol, word = symbol[keep], word[keep]
        return total


def count_batches(batches: Iterator[pa.RecordBatch], vocabulary: PieceVocabulary, text_col: str,
                  out_col: str) -> Iterator[pa.RecordBatch]:
    """Replace the text column of Arrow batches by the token count (the last column)."""
    hashed, numbers, tokens = SegmentHash(), WordNumbers(), np.zeros(0, np.int64)
    for batch in batches:
        texts = [SPACE + t.replace(" ", SPACE) if t else "" for t in batch.column(text_col).to_pylist()]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        counts = np.zeros(len(texts), np.int64)
        for a, b in text_blocks(lengths):
            joined = "".join(texts[a:b])
            if not joined:
                continue
            if len(numbers.known) > REMEMBERED:
                numbers, tokens = WordNumbers(), np.zeros(0, np.int64)
            chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
            space = chars == ord(SPACE)
            start = space.copy()
            start[1:] &= ~space[:-1]
            begin = np.cumsum(lengths[a:b]) - lengths[a:b]
            start[begin[lengths[a:b] > 0]] = True
            starts = np.flatnonzero(start)
            ends = np.r_[starts[1:], len(chars)]
            number, new = numbers(hashed(chars, starts, ends))
            if len(new):
                fresh = vocabulary.counts([joined[s:e] for s, e in zip(starts[new].tolist(), ends[new].tolist())])
                grown = np.zeros(len(numbers.known), np.int64)
                grown[:len(tokens)] = tokens
                grown[number[new]] = fresh
                tokens = grown
            upto = np.r_[0, np.cumsum(tokens[number])]
            edge = np.searchsorted(starts, np.r_[begin, len(chars)])
            counts[a:b] = upto[edge[1:]] - upto[edge[:-1]]
        keep = [n for n in batch.schema.names if n != text_col]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in keep), pa.array(counts)], [*keep, out_col])


def count_tokens(docs: DataFrame, model_file: str, text_col: str = "text", out_col: str = "n_tokens") -> DataFrame:
    """The rows of `docs` with the text column replaced by its number of tokens (long).

    Counts agree with sentencepiece's encode() without begin or end tokens. Null
    and empty texts have 0 tokens; repeated rows stay; other columns pass
    through, but for one already named `out_col`, which is replaced.
    """
    vocabulary = PieceVocabulary(model_file)
    rest = [c for c in docs.columns if c not in (text_col, out_col)]
    rows = docs.select(*(F.col(f"`{c}`") for c in rest), F.col(f"`{text_col}`"))
    schema = rows.drop(text_col).schema.add(out_col, "long")
    return rows.mapInArrow(lambda it: count_batches(it, vocabulary, text_col, out_col), schema)


def document_token_counts(spark: SparkSession, tables_dir: str, model_file: str | None = None,
                          limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of `limit` tokens."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text").withColumn(
        "n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    return count_tokens(docs, model_file).withColumn("over_limit", F.col("n_tokens") > limit)
