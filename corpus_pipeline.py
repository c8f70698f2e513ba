"""Prepare a text corpus for training: filter, clean, deduplicate, mix and tokenize.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; all but
the last return the columns of ``docs``.  ``run`` writes each stage to the
shared folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, lines, mixing, quality, simhash
from tallyhouse.llm.common import stored
from tallyhouse.llm.queries import SOURCE_WEIGHTS, rank_file


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects, learning from all labels."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = quality.quality_scores(docs, labels, may_learn=F.lit(True))
    rejected = scored.where(~F.col("good")).select(F.col("id").alias("rejected_id")).distinct()
    return docs.join(rejected, docs["doc_id"] == rejected["rejected_id"], "left_anti")


def drop_site_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that fill a large share of their source's pages."""
    return lines.drop_boilerplate(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each SimHash component."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    return mixing.mix_documents(docs, mixing.cycled_weights(docs, SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every text; ``decoded`` says whether its tokens decode to the same bytes."""
    tokens = docs.select("doc_id", "source", "text", bpe.encoded(F.col("text"), rank_file(), with_bytes=True).alias("tokens"))
    same = F.col("tokens.bytes") == F.coalesce("text", F.lit("")).cast("binary")
    return tokens.select("doc_id", "source", F.col("tokens.ids").alias("ids"), same.alias("decoded"))


STAGES = [
    ("quality", keep_good_texts),
    ("lines", drop_site_boilerplate),
    ("near_copies", keep_one_of_near_copies),
    ("mixture", mix_to_weights),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of one data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
