"""Prepare a document corpus for training: judge, deduplicate, decontaminate, tokenise.

Each stage takes what the one before kept. ``run`` writes every stage's documents as
Parquet in a new folder under ``spark.checkpoint.dir`` and reads them again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlab.llm import bpe, leaks, near, rules, suffixes
from cellarlab.llm.tables import read
from cellarlab.session import workspace


def _same_columns(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` counted anew where there is one."""
    count = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return changed.withColumns(count).select(*docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Only documents that pass the quality rules. Texts without words don't."""
    model = rules.line_model(docs.select(F.col("doc_id").alias("id"), "text"), read(spark, tables_dir, "labels"))
    return rules.judge(docs, model).where("kept").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id. Rows without an id stay."""
    groups = near.near_duplicates(docs)
    return docs.join(groups.where("id != component_id").select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without strings of 100 bytes that occur earlier; one of which nothing is left goes."""
    return _same_columns(suffixes.remove_repeated_strings(docs).where("text != ''"), docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the benchmark passages they held."""
    return _same_columns(leaks.remove_benchmark_passages(docs, read(spark, tables_dir, "benchmark")), docs)


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and whether decoding them gives its text again."""
    coded = bpe.decode(bpe.encode(docs.select("doc_id", "lang", "source", "text")))
    return coded.select("doc_id", "lang", "source", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), "ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("repeated strings", cut_repeated_strings),
    ("benchmark passages", cut_benchmark_passages),
    ("tokens", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the table ``documents`` through all stages; returns the tokenised corpus."""
    folder = workspace(spark, "corpus", fresh=True)
    docs = read(spark, tables_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
