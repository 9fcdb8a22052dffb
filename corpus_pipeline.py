"""From raw documents to packed training sequences, in five stages.

Every stage is written and read again before the next one, so a lost executor
costs one stage at most.  All stages but the last return the columns of the
documents they take.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnus.llm import jaccard, language, packing, quality, substrings
from somnus.session import materialize, table_path


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the whole ``document``, whose columns can't clash with results then."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def keep_identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a language: no text, or no letter in it.

    Very long texts are read whole; repeated rows are judged one by one.
    """
    model = language.fit(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return language.identify(packed(docs), model).where("lang_pred <> 'und'").select("document.*")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the classifier, learned from the labels, takes for junk.

    Null and empty texts are scored like any other; rows without an id have no
    label, but a score.
    """
    labels = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", "quality")
    model = quality.fit(docs.select("doc_id", "text").join(labels, "doc_id"))
    return quality.score(packed(docs), model).where("score >= 0.3").select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one row of those delivered repeatedly."""
    groups = jaccard.jaccard_groups(docs, words=5, percent=80)
    copies = groups.where("component_id <> doc_id").select("doc_id").distinct()
    again = materialize(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "again")
    once = docs.join(again, "doc_id", "left_anti").select(*docs.columns)
    one_row = docs.join(again, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return once.unionByName(one_row).join(copies, "doc_id", "left_anti").select(*docs.columns)


def remove_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take passages of 50 words and more that occur again out of the texts; drop texts of nothing else.

    Null and empty texts stay as they are.  ``n_chars`` follows the text.
    """
    left = substrings.remove_repeats(packed(docs), window=50).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    renewed = {"text": text, "n_chars": F.length(text).cast("long")}
    return left.select(*[renewed.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the tokens of every document in sequences of at most 4096.

    Null and empty texts have their end mark only; longer ones are cut; repeated rows are packed each.
    """
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_identified),
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", remove_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
