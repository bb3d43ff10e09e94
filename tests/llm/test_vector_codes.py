"""Vector codes against a search through all entries."""

from __future__ import annotations

import numpy as np
import pytest

from hotgrid.llm import vector_codes


def test_search_finds_the_lowest_of_the_nearest_entries():
    rng = np.random.default_rng(3)
    for n in (1, 5, 16):
        entries = rng.integers(-4, 5, (8, n, 2))
        vectors = rng.integers(-5, 6, (500, 16))
        best, error = vector_codes.Codebooks(entries).nearest(vectors)
        away = ((vectors.reshape(-1, 8, 1, 2) - entries) ** 2).sum(3)
        assert (best == away.argmin(2)).all() and (error == away.min(2)).all()


def test_codebooks_are_those_of_plain_k_means(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(0, 0.3, (300, 16)).astype(np.float32)
    x[5] = x[7]
    rows = [(i, v.tolist(), "z") for i, v in enumerate(x)]
    rows += [(-1, None, "z"), (-2, [float("nan")] * 16, "z"), (-3, [None] * 16, "z"), (-4, [], "z"), (-5, [float("inf")] * 16, "z")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, code string").repartition(5)
    parts = np.floor(x.astype(float) * 4096).astype(int).reshape(300, 8, 2)
    books = parts[:16].transpose(1, 0, 2).copy()
    for _ in range(6):
        of = ((parts[:, :, None] - books) ** 2).sum(3).argmin(2)
        for p in range(8):
            for e in np.unique(of[:, p]):
                mine = parts[of[:, p] == e, p]
                books[p, e] = mine.sum(0) // len(mine)
    fitted = vector_codes.fit(df)
    assert (fitted == books).all()
    away = ((parts[:, :, None] - books) ** 2).sum(3)
    coded = vector_codes.encode(df, fitted)
    got = {r.vec_id: (r.code, r.error) for r in coded.collect()}
    assert got == {i: (away[i].argmin(1).tolist(), int(away[i].min(1).sum())) for i in range(300)}
    spelled = {r.vec_id: r.vector for r in vector_codes.decode(coded, fitted).collect()}
    for i in range(300):
        assert round(sum((a * 4096 - b) ** 2 for a, b in zip(spelled[i], parts[i].ravel()))) == got[i][1]


def test_few_unusable_and_unequal_vectors(spark):
    few = spark.createDataFrame([(2, [0.5] * 8), (1, [0.25] * 8), (1, [0.25] * 8)], "vec_id long, embedding array<double>")
    books = vector_codes.fit(few)
    assert books.shape == (8, 3, 1)
    assert sorted(r.error for r in vector_codes.encode(few, books).collect()) == [0, 0, 0]
    assert vector_codes.fit(few.where("false")) is None
    with pytest.raises(ValueError, match="one length"):
        vector_codes.fit(few.union(spark.createDataFrame([(3, [0.5] * 16)], few.schema)))
