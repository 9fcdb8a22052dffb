"""The operators as jobs over a folder of corpus tables.

Each job takes ``(spark, tables_dir)``, works on its whole table and returns
one row per document, page or vector.  Tokenizer files are read from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from somnus.llm import byte_bpe, jaccard, language, lines, near_vectors, neighbours, packing, quality, shards, substrings, warc
from somnus.session import run_folder, table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """Fold of a document, from a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token pieces of all documents in sequences of at most 4096 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from four of five labelled folds."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").select("doc_id", "quality")
    held_out = _fold(5) == 0
    model = quality.fit(docs.where(~held_out).join(labels, "doc_id"))
    scores = quality.score(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def byte_bpe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length and digests of every document's byte-level tokens and of their decoding."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode(byte_bpe.encode(_table(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def sharding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return shards.histogram_shards(docs, 40).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def warc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives and tell from the archives what became of each."""
    folder = f"{run_folder(spark, 'archives')}/warc"
    pages = _table(spark, tables_dir, "pages")
    warc.write_archives(pages.select(F.col("page_id").alias("id"), "url", F.col("html").alias("payload")), folder)
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)(?:;\d+)?>$", 1).cast("long")
    records = warc.read_archives(spark, folder).select(
        page("record_id").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"),
    )
    return warc.resolve_revisits(records)


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three of four folds."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = _fold(4) == 2
    model = language.fit(docs.where(~held_out), _tokenizer("piece_bpe_32k.model"))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def jaccard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 90 % or more."""
    return jaccard.jaccard_groups(_table(spark, tables_dir, "documents"), words=3, percent=90)


def substring_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without their repeated passages of 35 words and more."""
    kept = substrings.remove_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def neighbour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    vectors = _table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), F.lit(0).alias("part"))
    found = neighbours.nearest_vectors(vectors.where("id % 20 = 0"), vectors, nearest=20)
    return found.select(F.col("id").alias("query_id"), "rank", F.col("other").alias("vec_id"), "score")


def near_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.98 or more; the smallest id of each is kept."""
    vectors = _table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label")
    groups = near_vectors.audited_groups(vectors, threshold=0.98)
    return groups.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def line_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that ten or more of them hold."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    index = lines.LineIndex(spark, f"{run_folder(spark, 'lines')}/index", min_documents=10)
    index.insert(docs)
    return index.drop_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
