"""The corpus operations over the tables of one data folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame over the whole
of its table.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import alignment, bpe, grammar, licences, lines, mixing, personal, pitman_yor, quality, simhash, vectors
from tallyhouse.session import scratch_dir

#: Sources take these weights in turn.
SOURCE_WEIGHTS = (5, 2, 1)
#: Marks the end of a document in token files.
END_ID = 1


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def id_remainder(id_column: str, divisor: int) -> Column:
    """Remainder of the CRC-32 of an id's decimal text: a fixed split that ignores everything else."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % divisor


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a file in a tokenizer folder, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def rank_file(folder: str | None = None) -> bytes:
    """Content of the 50k byte-level rank file."""
    return tokenizer_file("byte_bpe_50k.tiktoken", folder)


def site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the boilerplate lines of its source: doc_id, source, text."""
    return lines.drop_boilerplate(_table(spark, data_dir, "documents").select("doc_id", "source", "text"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a 5-2-1 mixture of the sources takes, at most three epochs of any."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    plan = mixing.mixing_plan(documents, mixing.cycled_weights(documents, SOURCE_WEIGHTS), max_epochs=3.0)
    sized = documents.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    mixed = mixing.with_repetitions(sized, plan)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repetitions")).alias("taken"), "source", "repetitions")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out from learning."""
    scored = quality.quality_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), may_learn=id_remainder("id", 3) != 1)
    return scored.select(
        F.col("id").alias("doc_id"), (id_remainder("id", 3) == 1).alias("held_out"), "score", F.col("good").cast("int").alias("predicted")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text decoded from them."""
    tokens = _table(spark, data_dir, "documents").select("doc_id", bpe.encoded(F.col("text"), rank_file(), with_bytes=True).alias("tokens"))
    return tokens.select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("tokens.bytes", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document: 3-word shingles, at most 3 differing bits."""
    found = simhash.simhash_components(_table(spark, data_dir, "documents"), shingle_words=3, radius=3)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), F.col("component").alias("component_id"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all vectors at a cosine of 0.9 or more."""
    found = vectors.near_duplicates(_table(spark, data_dir, "embeddings"), threshold=0.9)
    component = F.col("component").alias("component_id")
    return found.select(F.col("id").alias("vec_id"), "n_links", component, (F.col("id") == F.col("component")).alias("kept"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    found = vectors.nearest_vectors(_table(spark, data_dir, "embeddings"), is_query=F.col("id") % 100 == 0, neighbours=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names or quotes, in order, with their place in the text."""
    found = _table(spark, data_dir, "documents").select("doc_id", licences.licence_matches(F.col("text")).alias("matches"))
    return found.select("doc_id", F.array_distinct("matches.licence").alias("licences"), "matches")


def pseudonymous_documents(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """Every document with personal numbers, dates and addresses replaced by linked pseudonyms.

    Without a key, a new random one is drawn: values are then linked within
    this result only, and nobody can reverse them.
    """
    key = key or secrets.token_bytes(32)
    made = _table(spark, data_dir, "documents").select("doc_id", personal.pseudonymised(F.col("text"), key).alias("made"))
    return made.select("doc_id", "made.text", F.size("made.spans").alias("n_replaced"), "made.spans")


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under the word model and under plain frequencies; a tenth is held out."""
    scored = pitman_yor.text_scores(_table(spark, data_dir, "documents"), may_learn=id_remainder("id", 10) != 0)
    return scored.select(
        F.col("id").alias("doc_id"), (id_remainder("id", 10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as grammar-compressed token files, read these back: place, size and checksum of each."""
    path = scratch_dir(spark, "token-files")
    grammar.write_tokens(_table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), END_ID)
    return grammar.read_tokens(spark, path).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups, links and corpus-wide pair counts of every document under the 50k byte-level and the 32k piece model."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    found = alignment.align_tokenizers(_table(spark, data_dir, "documents"), *files, groups=digest)
    return found.select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256")
    )
