"""Best-fit packing of documents into training sequences of several permitted lengths.

Within a shard, pieces go from long to short into the open sequence that they
fill best. If none has room, a new one is opened at the length that costs least
per token it can still get; at the end each sequence shrinks to the smallest
permitted length that holds its contents.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.sources.stored import stored
from hotgrid.llm.token_counts import count_tokens
from hotgrid.session import ship_by_value
from hotgrid.sources.tables import read_table

ship_by_value(__name__)

SIZES = (512, 1024, 2048, 4096, 8192)
#: Fixed cost of a sequence, in tokens, and the length at which attention costs as much as all else.
OVERHEAD, ATTENTION = 64, 32_768
#: Documents that are packed together; a shard's last few sequences may stay part empty.
SHARD_ROWS = 50_000


def sequence_cost(size: int) -> float:
    """Cost of training on one sequence, in tokens: longer ones pay more attention per token."""
    return OVERHEAD + size + size * size / ATTENTION


def pack_lengths(lengths: list[int], sizes: tuple[int, ...] = SIZES) -> tuple[list[int], list[int], list[int]]:
    """(sequence, start within it) of each piece, and the length of each sequence.

    Every length must be between 1 and the largest size.
    """
    room: dict[int, list[int]] = {}
    spaces: list[int] = []
    used: list[int] = []
    place, start = [0] * len(lengths), [0] * len(lengths)
    left = sum(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        n = lengths[i]
        at = bisect_left(spaces, n)
        if at < len(spaces):
            space = spaces[at]
            sequence = room[space].pop()
            if not room[space]:
                del room[space], spaces[at]
        else:
            space = min((s for s in sizes if s >= n), key=lambda s: (sequence_cost(s) / min(s, left), s))
            sequence = len(used)
            used.append(0)
        place[i], start[i] = sequence, used[sequence]
        used[sequence] += n
        left -= n
        if space > n:
            if space - n not in room:
                room[space - n] = []
                insort(spaces, space - n)
            room[space - n].append(sequence)
    return place, start, [sizes[bisect_left(sizes, u)] for u in used]


def _pack_shard(shard: pd.DataFrame, sizes: tuple[int, ...]) -> pd.DataFrame:
    shard = shard.sort_values(["doc_id", "piece", "n_tokens"], na_position="first").reset_index(drop=True)
    place, start, size = pack_lengths(shard["n_tokens"].tolist(), sizes)
    first = int(shard["shard"].iloc[0]) << 32 if len(shard) else 0
    return pd.DataFrame({
        "doc_id": shard["doc_id"], "piece": shard["piece"], "n_tokens": shard["n_tokens"],
        "sequence_id": [first + p for p in place], "sequence_start": start, "sequence_size": [size[p] for p in place]})


def pack(docs: DataFrame, sizes: tuple[int, ...] = SIZES, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Pack documents (doc_id, n_tokens) into sequences; returns one row per piece of a document.

    Documents longer than the largest size are cut into pieces of that size and a
    rest. Documents without tokens (or null) get one row without a sequence.
    Repeated rows are packed as often as they come.
    """
    sizes = tuple(sorted(sizes))
    largest = sizes[-1]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.greatest(F.coalesce(F.col("n_tokens"), F.lit(0)), F.lit(0)).cast("long").alias("total"))
    shards = max(1, -(-docs.count() // shard_rows))
    cut = rows.select(
        "doc_id", "total", F.pmod(F.xxhash64("doc_id", "total"), F.lit(shards)).alias("shard"),
        F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("total") / largest) - 1, F.lit(0)).cast("int")))
        .alias("piece"))
    pieces = cut.select("doc_id", "piece", F.least(F.col("total") - F.col("piece") * F.lit(largest),
                                                   F.lit(largest)).cast("long").alias("n_tokens"), "shard")
    schema = "doc_id long, piece int, n_tokens long, sequence_id long, sequence_start long, sequence_size int"
    packed = pieces.where("n_tokens > 0").groupBy("shard").applyInPandas(lambda s: _pack_shard(s, sizes), schema)
    empty = pieces.where("n_tokens = 0").select("doc_id", "piece", "n_tokens", F.lit(None).cast("long"),
                                                F.lit(None).cast("long"), F.lit(None).cast("int"))
    return packed.union(empty)


def pack_texts(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Count the tokens of documents (doc_id, text) and pack them."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pack(stored(count_tokens(docs.select("doc_id", "text"), model_file), "token-counts"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 512 to 8192 tokens."""
    return pack_texts(read_table(spark, tables_dir, "documents", "doc_id", "text"))
