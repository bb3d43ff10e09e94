"""Text operators against brute force and the tokenizer libraries, on small invented texts."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyspark
import pytest
from pyspark.sql import functions as F

from hotgrid.llm import (
    bpe,
    language_id,
    language_model,
    licenses,
    near_duplicates,
    packing,
    repeated_text,
    token_counts,
)

SYLLABLES = ["the", "on", "er", "ti", "sch", "ung", "é", "que", " ", " ", " ", "\n", ".", "'s", "12"]


def invented(seed: int, n: int) -> str:
    """Text made up of random syllables."""
    rng = random.Random(seed)
    return "".join(rng.choice(SYLLABLES) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = [invented(i, 150) for i in range(12)]
    passage = invented(99, 60)
    return [
        None, "", "   ", "a", "a b", "A  B", "\x00", "▁ ▁▁x", "日本語 テスト", "😀👍🏽", "<|endoftext|>a<|endoftext|>", "<s> </s>",
        *base, base[0], base[1] + " more", base[2].replace("the", "them", 1), passage + base[3], base[4] + passage,
        "x" * 3000, "ab" * 500, base[5][:49], "y" * 60, invented(5, 40_000),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns named like those an operator adds or uses must do no harm.
    rows = [(i, t, "x", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, score int").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_token_counts_match_the_library(docs, texts, empty):
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, model).collect()}
    assert got == {i: len(library.encode(t or "")) for i, t in enumerate(texts)}
    assert token_counts.count_tokens(empty, model).count() == 0


def test_bpe_matches_the_library_and_round_trips(docs, texts, empty):
    import tokenizers

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(file)
    coded = bpe.encode(docs, file)
    got = {r["doc_id"]: list(r["ids"]) for r in coded.collect()}
    assert got == {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["text"] for r in bpe.decode(coded, file).collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert bpe.encode(empty, file).count() == 0


def _shingles(text: str | None) -> frozenset:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lower = lower.replace(c, " ")
    words = [w for w in lower.split(" ") if w]
    return frozenset(zip(words, words[1:])) if len(words) > 1 else frozenset(tuple(words[:1]) for _ in words)


def _components(n: int, linked) -> list[int]:
    label = list(range(n))
    for _ in range(n):
        for i in range(n):
            for j in range(i):
                if linked(i, j):
                    label[i] = label[j] = min(label[i], label[j])
    return label


def test_near_duplicates_match_brute_force(docs, texts, empty):
    sets = [_shingles(t) for t in texts]

    def linked(i: int, j: int) -> bool:
        return bool(sets[i] and sets[j]) and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])

    want = _components(len(texts), linked)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"])
           for r in near_duplicates.duplicate_groups(docs).collect()}
    assert got == {i: (len(sets[i]), want[i], want[i] == i) for i in range(len(texts))}
    assert near_duplicates.duplicate_groups(empty).count() == 0


def test_group_of_many_near_copies_is_one_component(spark):
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(base[:i % 60] + [f"new{i}"] + base[i % 60 + 1:])) for i in range(150)]
    got = near_duplicates.duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    sets = [_shingles(t) for _, t in rows]
    want = _components(len(rows), lambda i, j: 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]))
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == dict(enumerate(want))


def test_repeated_passages_match_brute_force(docs, texts, empty):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone, own = bytearray(len(data)), {data[s:s + 50] for s in range(len(data) - 49)}
        for s in range(len(data) - 49):
            if data[s:s + 50] in seen:
                gone[s:s + 50] = b"\1" * 50
        seen |= own
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[i] = (len(data), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), hashlib.sha256(kept).hexdigest())
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"])
           for r in repeated_text.remove_repeats(docs).collect()}
    assert got == want
    assert repeated_text.remove_repeats(empty).count() == 0


def test_shared_anchors_leave_a_shard_by_block():
    # Made-up documents that all share a passage.
    passage = invented(1, 100)
    ids, texts = list(range(300)), [invented(i, 40) + passage for i in range(300)]
    blocks = [pa.RecordBatch.from_pydict({"doc_id": ids[i:i + 100], "text": texts[i:i + 100]}) for i in (0, 100, 200)]
    asked = pa.Table.from_batches(repeated_text._anchors(iter(blocks), 1))
    answered = repeated_text._shared_anchors(asked)
    assert answered.num_rows == asked.num_rows == 3
    assert repeated_text._by_document(answered)["doc_id"].to_pylist() == ids


def test_languages_of_held_out_texts(spark, docs):
    # Two made-up languages of different syllables.
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "er"]}
    rows = [(i, lang, " ".join("".join(random.Random(i * 99 + j).choices(parts[lang], k=3)) for j in range(1 + i % 40)))
            for i in range(200) for lang in parts]
    table = spark.createDataFrame(rows, "n int, lang string, text string")
    network = language_id.train(table.where("n < 150"))
    got = language_id.identify(table.where("n >= 150"), network).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in got) >= 0.95 * len(got)
    odd = {r["doc_id"]: r for r in language_id.identify(docs, network).collect()}
    assert len(odd) == docs.count() and all(0 <= r["score"] <= 1 for r in odd.values())
    assert [odd[i]["lang_pred"] for i in range(3)] == ["und"] * 3 and odd[3]["lang_pred"] != "und"
    with pytest.raises(ValueError):
        language_id.train(table.where("false"))


def test_memory_for_scores_stays_near_the_text():
    # Made-up text of random letters.
    letters = np.random.default_rng(1).integers(97, 105, (100, 80_000), np.uint8)
    rows = pa.RecordBatch.from_pydict({"text": [x.tobytes().decode() for x in letters], "held_out": [False] * 100, "shard": [0] * 100})
    tracemalloc.start()
    try:
        asked = sum(r.num_rows for r in language_model._requests(iter([rows]), 4))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert asked and peak < 25 * letters.size


def test_scores_are_probabilities_and_favour_known_text(docs, texts, empty):
    held = docs.withColumn("held_out", F.col("doc_id") % 5 == 0)
    got = {r["doc_id"]: r for r in language_model.score_texts(held, shard_bytes=20_000).collect()}
    whole = {r["doc_id"]: r["score"] for r in language_model.score_texts(held).collect()}
    assert len(got) == len(texts) and all(r["score"] < 0 and r["base_score"] < 0 for r in got.values())
    # How documents are dealt to tasks does not matter.
    assert all(abs(got[i]["score"] - whole[i]) < 1e-3 * (1 - whole[i]) for i in whole)
    copy, noise = texts.index(texts[12], 13), texts.index("日本語 テスト")
    assert got[copy]["score"] / len(texts[copy]) > got[noise]["score"] / len(texts[noise].encode())
    assert language_model.score_texts(empty.withColumn("held_out", F.lit(False))).count() == 0


def test_byte_chances_add_up_to_one():

    codes, _ = language_model.grams([invented(3, 500).encode()])
    key, count = np.unique(codes, return_counts=True)
    tree = language_model.ContextTree(key, count)
    import pandas as pd

    top = language_model.top_nodes(pd.DataFrame({"node": tree.upper.astype(np.int64), "zeros": tree.zeros,
                                                 "ones": tree.ones, "children": tree.children}))
    for context in (codes[40], codes[0], np.uint64(0x0102030405FF)):
        every = (context & ~np.uint64(0xFF)) | np.arange(256, dtype=np.uint64)
        assert abs((10 ** tree.code_lengths(every, top)).sum() - 1) < 1e-9


def test_licences_in_canonical_form(spark, docs, empty):
    name, text = licenses.KNOWN_LICENSES[0]
    rows = [(1, "Copyright (c) 2020 Someone\n" + text.upper().replace(",", " ;")), (2, text + " and more"),
            (3, "Some text.\n  released under the MIT licence!\nMore."), (4, None), (5, "...")]
    got = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [got[i]["license"] for i in range(1, 6)] == [name, None, None, None, None]
    assert got[3]["notices"] == ["MIT"] and got[4]["text_digest"] is None and got[5]["text_digest"] is None
    assert licenses.scan_licenses(docs).count() == docs.count()
    assert licenses.scan_licenses(empty).count() == 0


def test_real_licence_files_are_recognised(spark):
    shipped = {f.stem: f.read_text() for f in (Path(licenses.__file__).parent / "license_texts").iterdir()}
    others = Path(pyspark.__file__).parent / "licenses"
    want = {"mustache": "MIT", "jquery": "MIT", "bootstrap": "MIT", "d3.min.js": "ISC", "join": "BSD-3-Clause",
            "cloudpickle": "BSD-3-Clause", "CC0": "CC0-1.0"}
    rows = [(name, text) for name, text in shipped.items()]
    rows += [(name, (others / f"LICENSE-{file}.txt").read_text()) for file, name in want.items()]
    rows += [("Apache-2.0", shipped["Apache-2.0"].partition("APPENDIX:")[0]),
             ("GPL-2.0-only", shipped["GPL-2.0-only"].replace("51 Franklin Street, Fifth Floor", "59 Temple Place, Suite 330")
              .replace("02110-1301", "02111-1307")),
             (None, "MIT License\n\nThe rest is up to you."), (None, shipped["GPL-3.0-only"] + "\nNot on Sundays.")]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "want string, text string")).collect()
    assert {"Apache-2.0", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "CC-BY-SA-4.0"} <= set(shipped)
    assert [r["license"] for r in got] == [r["want"] for r in got]
    assert [r["notices"] for r in got if r["want"] is None][0] == ["MIT"]


def test_packing_keeps_every_token(spark):
    rows = [(i, n) for i, n in enumerate([0, None, 1, 8192, 8193, 20_000, *range(5, 3000, 7)])] + [(3, 8192)]
    got = packing.pack(spark.createDataFrame(rows, "doc_id long, n_tokens long"), shard_rows=200).toPandas()
    assert got["n_tokens"].sum() == sum(n or 0 for _, n in rows)
    placed = got.dropna(subset=["sequence_id"])
    assert len(got) - len(placed) == 2
    for _, s in placed.groupby("sequence_id"):
        s = s.sort_values("sequence_start")
        assert (s["sequence_start"] == s["n_tokens"].cumsum() - s["n_tokens"]).all()
        assert s["n_tokens"].sum() <= s["sequence_size"].iloc[0]
    assert packing.pack(spark.createDataFrame([], "doc_id long, n_tokens long")).count() == 0


def test_suffix_arrays_of_several_blocks_agree():

    rng = np.random.default_rng(4)
    parts = [rng.integers(0, 2, int(rng.integers(50, 80))).astype(np.uint8) * 255 for _ in range(60)]
    parts += [parts[i][:int(rng.integers(50, len(parts[i]) + 1))] for i in range(40)] + [np.zeros(70, np.uint8)] * 2
    sizes = np.array([len(p) for p in parts])
    firsts = rng.permutation(len(parts)).astype(np.int64)
    least: dict[bytes, int] = {}
    passages = [(p[s:s + 50].tobytes(), f) for p, f in zip(parts, firsts.tolist()) for s in range(len(p) - 49)]
    for text, first in passages:
        least[text] = min(first, least.get(text, first))
    for block in (1 << 20, 500):
        got = repeated_text.first_holders(np.concatenate(parts), sizes, firsts, block)
        assert got.tolist() == [least[text] for text, _ in passages]
