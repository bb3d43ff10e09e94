"""Language identification with a small convolutional network over bytes.

Windows of a fixed number of bytes cover each whole text. Filters of several
widths are applied at every fourth of the embedded bytes, each keeps its strongest response, and a
softmax turns these into language probabilities, which are averaged over the
windows. The network is trained with NumPy on a bounded sample of labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.session import ship_by_value
from hotgrid.sources.tables import read_table

ship_by_value(__name__)

UNDETERMINED = "und"
WINDOW, STEP, WIDTHS, FILTERS, EMBEDDING = 256, 4, (4, 6, 8), 16, 8


def has_letter(text: str) -> Column:
    return F.coalesce(F.col(f"`{text}`").rlike(r"\p{L}"), F.lit(False))


def text_windows(text: bytes) -> np.ndarray:
    """Rows of WINDOW bytes that together cover the text.

    The last window ends with the text; a text shorter than a window is repeated,
    with a space between, until it fills one.
    """
    if len(text) < WINDOW:
        text = ((text + b" ") * (WINDOW // (len(text) + 1) + 1))[:WINDOW]
    data = np.frombuffer(text, np.uint8)
    whole = data[:len(data) // WINDOW * WINDOW].reshape(-1, WINDOW)
    return whole if len(data) % WINDOW == 0 else np.concatenate([whole, data[None, -WINDOW:]])


class ByteNetwork:
    """Byte embedding, filters of several widths, max pooling and softmax."""

    def __init__(self, labels: list[str], seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        total = FILTERS * len(WIDTHS)
        self.labels = labels
        reach = np.repeat(np.array(WIDTHS), FILTERS)
        # Filters of every width lie in one matrix over the widest span; what lies beyond a width stays zero.
        self.mask = np.repeat(np.arange(2 * STEP)[:, None] < reach, EMBEDDING, axis=0).astype(np.float32)
        self.p = {
            "embedding": rng.normal(0, 0.5, (256, EMBEDDING)),
            "filters": rng.normal(0, 0.25, (2 * STEP * EMBEDDING, total)) * self.mask,
            "shift": np.zeros(total),
            "output": rng.normal(0, 0.2, (total, len(labels))),
            "bias": np.zeros(len(labels)),
        }
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _forward(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        p, half = self.p, STEP * EMBEDDING
        rows = p["embedding"][windows].reshape(-1, half)
        both = rows @ np.concatenate([p["filters"][:half], p["filters"][half:]], axis=1)
        both = both.reshape(len(windows), WINDOW // STEP, -1)
        total = both.shape[2] // 2
        response = both[:, :-1, :total] + both[:, 1:, total:]
        strongest = response.max(axis=1)
        pooled = np.maximum(strongest + p["shift"], 0)
        logits = pooled @ p["output"] + p["bias"]
        e = np.exp(logits - logits.max(axis=1, keepdims=True))
        return rows, response, pooled, e / e.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return np.concatenate([self._forward(windows[i:i + 512])[3] for i in range(0, len(windows), 512)])

    def _gradients(self, windows: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        p, half, n = self.p, STEP * EMBEDDING, len(windows)
        rows, response, pooled, out = self._forward(windows)
        total = pooled.shape[1]
        d_out = (out - np.eye(len(self.labels), dtype=np.float32)[target]) / n
        d_pool = (d_out @ p["output"].T) * (pooled > 0)
        at, b, f = response.argmax(axis=1), np.arange(n)[:, None], np.arange(total)[None, :]
        d_both = np.zeros((n, WINDOW // STEP, 2 * total), np.float32)
        d_both[b, at, f] = d_pool
        d_both[b, at + 1, total + f] = d_pool
        d_both = d_both.reshape(-1, 2 * total)
        d_filters = rows.T @ d_both
        joined = np.concatenate([p["filters"][:half], p["filters"][half:]], axis=1)
        d_rows = (d_both @ joined.T).reshape(-1, EMBEDDING)
        flat = windows.ravel()
        return {
            "embedding": np.stack([np.bincount(flat, d_rows[:, j], 256) for j in range(EMBEDDING)], 1),
            "filters": np.concatenate([d_filters[:, :total], d_filters[:, total:]]) * self.mask,
            "shift": d_pool.sum(0), "output": pooled.T @ d_out, "bias": d_out.sum(0),
        }

    def fit(self, windows: np.ndarray, target: np.ndarray, steps: int = 400, batch: int = 128,
            rate: float = 0.01, seed: int = 11) -> ByteNetwork:
        """Adam on batches that draw every language equally often."""
        rng = np.random.default_rng(seed)
        of_label = [np.flatnonzero(target == i) for i in range(len(self.labels))]
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        for step in range(1, steps + 1):
            labels = rng.integers(0, len(self.labels), batch)
            rows = np.array([of_label[i][rng.integers(len(of_label[i]))] for i in labels])
            for k, g in self._gradients(windows[rows], labels).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                change = (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-7)
                self.p[k] = (self.p[k] - rate * (1 - step / (steps + 1)) * change).astype(np.float32)
        return self


def _sample_windows(batches: Iterator[pa.RecordBatch], per_text: int) -> Iterator[pa.RecordBatch]:
    """For each text some whole windows and as many short cuts, filled up like short texts."""
    for batch in batches:
        labels, windows = [], []
        for key, label, text in zip(*(c.to_pylist() for c in batch.columns)):
            rng, data = np.random.default_rng(key & 0xFFFFFFFF), text.encode()
            for i in range(2 * per_text):
                size = WINDOW if i % 2 else int(rng.integers(12, WINDOW))
                at = int(rng.integers(0, max(1, len(data) - size + 1)))
                labels.append(label)
                windows.append(text_windows(data[at:at + size])[0].tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(labels, pa.string()), pa.array(windows, pa.binary())],
                                         ["label", "window"])


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "lang", per_language: int = 500,
          per_text: int = 2) -> ByteNetwork:
    """As `learn`, but raises ValueError if there is no labelled text to learn from."""
    network = learn(labelled, text_col, label_col, per_language, per_text)
    if not network.labels:
        raise ValueError("no labelled text to learn languages from")
    return network


def learn(labelled: DataFrame, text_col: str = "text", label_col: str = "lang", per_language: int = 500,
          per_text: int = 2) -> ByteNetwork:
    """Fit the network on about `per_language` different texts of each language, drawn by their hashes.

    Rows without label or letter are left out. If none is left, the network knows no language and finds none.
    """
    rows = labelled.select(F.col(f"`{label_col}`").alias("label"), F.col(f"`{text_col}`").alias("text")).where(
        F.col("label").isNotNull() & has_letter("text"))
    key = F.xxhash64("text")
    share = rows.groupBy("label").agg((F.lit(float(per_language)) / F.approx_count_distinct(key)).alias("share"))
    drawn = (rows.join(F.broadcast(share), "label")
             .where(F.pmod(key, F.lit(1_000_003)) < F.col("share") * 1_000_003)
             .select(key.alias("key"), "label", "text").dropDuplicates(["key", "label"]))
    got = drawn.mapInArrow(lambda it: _sample_windows(it, per_text), "label string, window binary").toPandas()
    if got.empty:
        return ByteNetwork([])
    got = got.sort_values(["label", "window"])
    labels = sorted(got["label"].unique())
    windows = np.frombuffer(b"".join(got["window"]), np.uint8).reshape(-1, WINDOW)
    target = np.searchsorted(labels, got["label"].to_numpy(object))
    return ByteNetwork(labels).fit(windows, target)


def predict_batches(batches: Iterator[pa.RecordBatch], network: ByteNetwork) -> Iterator[pa.RecordBatch]:
    """Replace the last two columns (text, has letter) by the language and its probability."""
    labels = [*network.labels, UNDETERMINED]
    for batch in batches:
        texts = batch.column(batch.num_columns - 2).cast(pa.binary())
        known = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False) & bool(network.labels)
        best, score = np.full(len(texts), len(labels) - 1), np.zeros(len(texts))
        rows, windows, size = [], [], 0

        def settle() -> None:
            count = np.fromiter(map(len, windows), np.int64, len(windows))
            p = np.add.reduceat(network.probabilities(np.concatenate(windows)).astype(float),
                                np.cumsum(count) - count) / count[:, None]
            best[rows], score[rows] = p.argmax(1), np.minimum(p.max(1), 1.0)

        for row in np.flatnonzero(known).tolist():
            rows.append(row)
            windows.append(text_windows(texts[row].as_py()))
            size += len(windows[-1])
            if size >= 4096:
                settle()
                rows, windows, size = [], [], 0
        if rows:
            settle()
        names = batch.schema.names[:-2]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(i) for i in range(len(names))), pa.array([labels[i] for i in best.tolist()]),
             pa.array(score)], [*names, "lang_pred", "score"])


def identify(docs: DataFrame, network: ByteNetwork, text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """Add the predicted language (lang_pred) and its probability (score) to every row.

    Null texts and texts without a letter get `und` and 0. Only the text is read;
    it is dropped unless `keep_text`. Columns already named lang_pred or score are replaced.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns
            if c not in ("lang_pred", "score") and (keep_text or c != text_col)]
    schema = docs.select(*rest).schema.add("lang_pred", "string").add("score", "double")
    rows = docs.select(*rest, F.col(f"`{text_col}`").alias("_text"), has_letter(text_col).alias("_known"))
    return rows.mapInArrow(lambda it: predict_batches(it, network), schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language after learning from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text", "lang").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    network = learn(docs.where(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), network)
