"""Compress vectors to short codes by product quantisation.

Vectors are cut into equal parts, and every part is replaced by the number of the nearest
entry in that part's codebook. Codebooks are fitted by k-means in whole numbers, so that
results do not depend on how the rows are dealt to tasks. The nearest entry is found by Orchard's
search: every entry has a list of all entries by distance from it. A part starts at one
entry and tries those on its list; once one is nearer, its list is followed instead. No
entry farther from the current one than twice the part's distance to it can be nearer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from hotgrid.session import ship_by_value
from hotgrid.sources.tables import read_table

ship_by_value(__name__)

#: Components are multiplied by this and rounded down.
SCALE = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Scaled components stay below this, so that squared distances are exact in 64 bits for up to 2**20 components.
LARGEST = 1 << 20


class Codebooks:
    """Entries (part, entry, component) and, for each entry, all entries of its part by distance."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        n = entries.shape[1]
        self.apart = ((entries[:, :, None] - entries[:, None]) ** 2).sum(3)
        self.near = np.argsort(self.apart, axis=2, kind="stable")
        self.apart = np.take_along_axis(self.apart, self.near, 2).reshape(-1, n)
        self.near = self.near.reshape(-1, n)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of every part of the vectors, the lower of equally near ones, and its squared distance."""
        parts, n, width = self.entries.shape
        flat = self.entries.reshape(-1, width)
        pieces = vectors.reshape(-1, width)
        book = np.tile(np.arange(parts) * n, len(vectors))
        best = np.zeros(len(pieces), np.int64)
        error = ((pieces - flat[book]) ** 2).sum(1)
        seen = np.zeros((len(pieces), n), bool)
        seen[:, 0] = True
        place = np.zeros(len(pieces), np.int64)
        open_ = np.arange(len(pieces))
        while len(open_):
            at = book[open_] + best[open_]
            going = self.apart[at, place[open_]] <= 4 * error[open_]
            open_, at = open_[going], at[going]
            entry = self.near[at, place[open_]]
            new = ~seen[open_, entry]
            tried, entry = open_[new], entry[new]
            seen[tried, entry] = True
            away = ((pieces[tried] - flat[book[tried] + entry]) ** 2).sum(1)
            place[open_] += 1
            nearer = (away < error[tried]) | ((away == error[tried]) & (entry < best[tried]))
            moved = tried[nearer]
            best[moved], error[moved], place[moved] = entry[nearer], away[nearer], 0
            open_ = open_[place[open_] < n]
        return best.reshape(-1, parts), error.reshape(-1, parts)


def _matrix(column: pa.ListArray) -> np.ndarray:
    """Vectors of one length, without nulls, as rows of whole numbers."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * SCALE).astype(np.int64).reshape(len(column), -1)


def _sums(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[pa.RecordBatch]:
    """Per part and entry, how many parts a task's vectors have there and the sum of each component."""
    parts, n, width = books.entries.shape
    count, total = np.zeros(parts * n, np.int64), np.zeros((parts * n, width), np.int64)
    for batch in batches:
        vectors = _matrix(batch.column(0))
        best, _ = books.nearest(vectors)
        slot = (best + np.arange(parts) * n).ravel()
        order = np.argsort(slot, kind="stable")
        found, first = np.unique(slot[order], return_index=True)
        if len(found):
            count[found] += np.bincount(slot, minlength=parts * n)[found]
            total[found] += np.add.reduceat(vectors.reshape(-1, width)[order], first)
    used = np.flatnonzero(count)
    yield pa.RecordBatch.from_arrays([
        pa.array(np.repeat(used, width)), pa.array(np.tile(np.arange(width), len(used))),
        pa.array(np.repeat(count[used], width)), pa.array(total[used].ravel())], ["slot", "place", "n", "total"])


def _usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def fit(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS,
        entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray | None:
    """Codebooks (part, entry, component) of whole numbers for the usable `vectors`; None if there are none.

    They start from the vectors with the smallest ids (equal ids by their vectors). Every round sets each entry to the mean,
    rounded down, of the parts nearest to it; entries that are nearest to none stay.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(_usable(F.col("vector")))
    size = rows.agg(F.min(F.size("vector")), F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    if size[0] is None:
        return None
    if size[0] != size[1] or size[0] % parts:
        raise ValueError(f"vectors need one length that {parts} divides, got lengths from {size[0]} to {size[1]}")
    if size[2] * SCALE >= LARGEST:
        raise ValueError(f"components must stay below {LARGEST / SCALE}, got {size[2]}")
    first = rows.orderBy("id", "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    now = _matrix(first).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        books = Codebooks(now)
        sums = rows.select("vector").mapInArrow(lambda batches: _sums(batches, books),
                                                "slot long, place long, n long, total long")
        sums = sums.groupBy("slot", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toPandas()
        now = now.copy()
        now.reshape(-1, now.shape[2])[sums["slot"], sums["place"]] = sums["total"] // sums["n"]
    return now


def encode(vectors: DataFrame, codebooks: np.ndarray, vector_col: str = "embedding") -> DataFrame:
    """The usable rows of `vectors` with `code`, the entry numbers of all parts, and the squared `error`.

    Vectors that are null, empty or hold null or non-finite components are left out. Columns already named
    `code` or `error` are replaced.
    """
    rest = [c for c in vectors.columns if c not in (vector_col, "code", "error")]
    rows = vectors.select(*(F.col(f"`{c}`") for c in rest), F.col(f"`{vector_col}`")).where(_usable(F.col(f"`{vector_col}`")))
    books = Codebooks(codebooks)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, error = books.nearest(_matrix(batch.column(len(rest))))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(list(best.astype(np.int32)), pa.list_(pa.int32())), pa.array(error.sum(1))],
                [*rest, "code", "error"])

    schema = rows.select(*(F.col(f"`{c}`") for c in rest)).schema.add("code", ArrayType(IntegerType())).add("error", "long")
    return rows.mapInArrow(coded, schema)


def decode(codes: DataFrame, codebooks: np.ndarray, code_col: str = "code", out_col: str = "vector") -> DataFrame:
    """`codes` with the vectors (array<double>) that their codes stand for."""
    parts, n, _ = codebooks.shape
    spelled = F.array(*(F.array(*(F.lit([x / SCALE for x in entry.tolist()]) for entry in book)) for book in codebooks))
    return codes.withColumn(out_col, F.flatten(F.zip_with(spelled, code_col, lambda book, i: F.get(book, i))))


def codebooks_digest(codebooks: np.ndarray | None) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and place, joined by commas."""
    numbers = [] if codebooks is None else codebooks.ravel().tolist()
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings in hexadecimal, their errors, and the error summed over each label."""
    rows = read_table(spark, tables_dir, "embeddings", "vec_id", "embedding", "label")
    books = fit(rows)
    if books is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    coded = encode(rows, books)
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.array_join(F.transform("code", lambda i: F.lower(F.lpad(F.hex(i), 2, "0"))), "").alias("code"),
        "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))
