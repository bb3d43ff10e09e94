"""Stages of the corpus pipeline on small invented documents."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from hotgrid.llm import language_id
from hotgrid.sources.stored import stored


def test_only_documents_that_share_long_phrases_are_near_duplicates(spark):
    words = [f"w{i}" for i in range(120)]
    # One changed word in forty leaves 37 of 41 word pairs, but only 31 of 41 phrases of five words.
    texts = [" ".join(words[:40]), " ".join([*words[:20], "new", *words[21:40]]),
             " ".join(words), " ".join([*words[:60], "new", *words[61:]])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2]


def test_wrong_language_labels_are_corrected(spark):
    # Two made-up languages of different syllables; the last documents have a wrong label, none, and no letter.
    texts = {"aa": "kalo milo kami lomi", "bb": "schung erung scher unger"}
    rows = [(i, lang, f"{text} {text[i % 9:]}") for i in range(60) for lang, text in texts.items()]
    rows += [(100, "bb", f"{texts['aa']} {texts['aa']}"), (101, None, texts["bb"]), (102, "aa", "12 34")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    got = corpus_pipeline.with_language(spark, docs, "").where("doc_id >= 100").collect()
    assert {r["doc_id"]: r["lang"] for r in got} == {100: "aa", 101: "bb"}


def test_language_stage_keeps_columns_of_its_own_names_and_takes_empty_tables(spark):
    rows = [(i, "aa" if i % 2 else "bb", "kalo milo kami" if i % 2 else "schung erung scher", 7, "mine") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, score int, lang_pred string")
    got = corpus_pipeline.with_language(spark, docs, "")
    assert got.columns == docs.columns
    assert {(r.score, r.lang_pred) for r in got.collect()} == {(7, "mine")}
    assert corpus_pipeline.with_language(spark, docs.where("false"), "").count() == 0
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.with_language(spark, unlabelled, "").count() == 40


def test_copies_of_a_text_count_once_in_the_language_sample(spark, monkeypatch):
    rows = [("aa", "kalo milo kami")] * 5000 + [("bb", f"schung erung {i}") for i in range(50)]
    taken = []
    monkeypatch.setattr(language_id.ByteNetwork, "fit", lambda self, windows, target: taken.append(len(windows)) or self)
    language_id.train(spark.createDataFrame(rows, "lang string, text string"))
    assert taken == [4 * 51]


def test_all_stages_in_order(spark, tmp_path):
    # Made-up documents: a copy, one without letters, and a passage that two different texts share.
    passage = " ".join(f"shared{i}" for i in range(20))
    texts = [f"kalo milo {i} " + " ".join(f"w{i}x{j}" for j in range(60)) for i in range(12)]
    texts += [texts[0], "12 34", texts[1][::-1] + passage, texts[2][::-1] + passage, "", None]
    rows = [(i, t, "aa", "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert sorted(kept) == [*range(12), 14, 15]
    assert passage in kept[14] and passage not in kept[15]
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
