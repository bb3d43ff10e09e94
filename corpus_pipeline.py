"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame that is written
as Parquet and read again as the next stage's documents. All stages but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm import language_id, near_duplicates, packing, repeated_text
from hotgrid.sources.stored import stored
from hotgrid.sources.tables import read_table


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Label every document with the language that its text is identified as.

    Documents whose language cannot be told, those without text or without a letter, are dropped.
    Where no document has a language to learn from, the others stay as they are.
    """
    network = language_id.learn(docs)
    if not network.labels:
        return docs.where(language_id.has_letter("text"))
    # Numbered names keep the identified language apart from any column of the documents.
    numbered = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    known = language_id.identify(numbered, network, text_col=f"c{docs.columns.index('text')}", keep_text=True)
    return known.where(F.col("lang_pred") != language_id.UNDETERMINED).select(
        *(F.col("lang_pred" if name == "lang" else f"c{i}").alias(name) for i, name in enumerate(docs.columns)))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest doc_id.

    Documents are compared by five-word shingles: sharing most pairs of words does not yet make a copy.
    """
    kept = near_duplicates.duplicate_groups(docs.select("doc_id", "text"), width=5).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages out of documents that also stand in an earlier document; drop what is then empty."""
    cut = repeated_text.remove_repeats(docs.select("doc_id", "text")).select(
        "doc_id", F.col("kept_text").alias("text"), F.length("kept_text").alias("n_chars"))
    rest = docs.drop("text", "n_chars").join(cut, "doc_id")
    return rest.where("n_chars > 0").select(*(F.col(c).cast(t) for c, t in docs.dtypes))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packing.pack_texts(docs)


STAGES = [
    ("language", with_language),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
