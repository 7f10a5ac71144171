"""The operators of this package, applied to the whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.llm import filter_audit, minhash, packing, repeated_passages, sentencepiece_codec, simhash, token_counts, token_files, toxicity, vector_search, warc
from keytally.llm.tokenizing import read_tokenizer, tokenizer_path
from keytally.session import fresh_path

CONTEXT_TOKENS = 1024
SHINGLE_WORDS = 3
MAX_BITS = 3
REPEATED_WORDS = 13
NEAR_SHINGLE_WORDS = 5
NEAR_PERCENT = 85
# In the order in which they are predicted.
CATEGORIES = ("low_quality", "toxic")
TOXIC_FROM = 0.5
# The date of the archived records; the pages have none of their own.
CAPTURED_AT = "2024-01-01T00:00:00Z"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"), read_tokenizer("byte_bpe_50k.json"), CONTEXT_TOKENS)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents' token ids to packed files and returns, read back from
    them, where each document starts, its number of ids and their checksum."""
    path = fresh_path(spark, "token-files")
    token_files.write_token_files(table(spark, data_dir, "documents"), read_tokenizer("word_bpe_49k.json"), path, end_id=1)
    return token_files.read_token_files(spark, path)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, each ended by token 0, in sequences of at most 1,024 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), read_tokenizer("byte_bpe_50k.json"), CONTEXT_TOKENS, end_id=0)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to web archives that store a repeated payload once and returns
    what the archives hold."""
    path = fresh_path(spark, "web-archives")
    warc.write_archives(table(spark, data_dir, "pages"), path, CAPTURED_AT)
    return warc.read_archives(spark, path)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and its group of near duplicates."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BITS)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five other vectors closest to every fiftieth one."""
    vectors = table(spark, data_dir, "embeddings")
    return vector_search.top_products(vectors, F.col("vec_id") % 50 == 0, k=5, scale=256)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, those removed as repeats of an earlier document, and a
    digest of the rest."""
    found = repeated_passages.remove_repeated_passages(table(spark, data_dir, "documents"), REPEATED_WORDS)
    kept = F.trim(F.regexp_replace("text", r"[ \x09-\x0D]+", " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to its text."""
    model = sentencepiece_codec.read_model(tokenizer_path("piece_bpe_32k.model"))
    return sentencepiece_codec.encode_documents(table(spark, data_dir, "documents"), model, kind="bpe")


def toxicity_scores(docs: DataFrame, labels: DataFrame, carried: str | None = None) -> DataFrame:
    """Probabilities of low quality and toxicity, and whether a text counts as toxic,
    from a chain fitted to the labelled ones among ``docs``."""
    given = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    chain = toxicity.train(docs, given, CATEGORIES)
    return toxicity.score(docs, chain, CATEGORIES, carried=carried).withColumn("is_toxic", F.col("toxic") >= TOXIC_FROM)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity scores of every document."""
    return toxicity_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their five-word shingles, and which one of
    each to keep."""
    return minhash.near_duplicates(table(spark, data_dir, "documents"), NEAR_SHINGLE_WORDS, NEAR_PERCENT)


def quality_filters() -> dict[str, Column]:
    """Conditions that poor texts meet: A few words, B repeated words, C capital letters,
    D signs rare in prose."""
    words = F.array_remove(F.split("text", r"[ \x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * capitals.cast("long") > 10 * F.length("text").cast("long"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each quality filter, and E, which drops copies of earlier texts, removes from
    the documents of each language in every order of the filters."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    return filter_audit.audit_filters(docs, labels, quality_filters(), copies="E", part="lang")
