"""Prepares a text corpus for training, from raw documents to packed sequences.

Each stage works on what the one before it kept. All but the last return documents with
the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.llm import packing, queries, repeated_passages, simhash
from keytally.llm.tokenizing import read_tokenizer
from keytally.session import fresh_path


def _with_row(docs: DataFrame) -> DataFrame:
    """doc_id, text, and all columns as one, which operators carry along."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't count as toxic."""
    scored = queries.toxicity_scores(_with_row(docs), queries.table(spark, data_dir, "labels"), carried="row")
    return scored.where(~F.col("is_toxic")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id."""
    found = simhash.near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BITS)
    return docs.join(found.where(F.col("doc_id") != F.col("component_id")).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those that had nothing
    else are dropped."""
    found = repeated_passages.remove_repeated_passages(_with_row(docs), queries.REPEATED_WORDS, carried="row")
    kept = found.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    changed = F.col("n_removed") > 0
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    return kept.select(
        *[
            (F.when(changed, new[name]).otherwise(F.col(f"row.`{name}`")) if name in new else F.col(f"row.`{name}`")).alias(name)
            for name in docs.columns
        ]
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequences of at most 1,024 tokens."""
    return packing.pack_documents(docs, read_tokenizer("byte_bpe_50k.json"), queries.CONTEXT_TOKENS, end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder. Each stage's result is
    stored before the next reads it; the last one's is returned."""
    docs = queries.table(spark, data_dir, "documents")
    folder = fresh_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, data_dir)
        if number + 1 < len(STAGES):
            docs.write.parquet(f"{folder}/{number}")
            docs = spark.read.schema(docs.schema).parquet(f"{folder}/{number}")
    return docs
