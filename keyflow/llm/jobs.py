"""Ready jobs over the tables of documents and embeddings, one function ``(spark, root)`` each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.class_model import class_scores
from keyflow.llm.filter_audit import audit_filters, failure_cells
from keyflow.llm.mixing import mix, with_topic
from keyflow.llm.near_vectors import near_vectors
from keyflow.llm.packing import pack_sequences
from keyflow.llm.quality import quality_scores
from keyflow.llm.repeats import remove_repeats
from keyflow.llm.sharding import interleave_shards
from keyflow.llm.simhash import near_copies
from keyflow.llm.token_files import read_token_files, write_token_files
from keyflow.llm.token_ids import tokenizer_path
from keyflow.llm.top_k import top_k
from keyflow.llm.toxicity import toxicity_scores
from keyflow.session import run_folder
from keyflow.sources.tables import read_table


def _checksum(ids: str) -> Column:
    return F.crc32(ids).alias("ids_crc32")


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as files of token ids and returns what the files hold of each:
    ``doc_id, start, n_tokens, ids_crc32``."""
    path = run_folder(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path, tokenizer_path(), end_id=0)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), _checksum("ids"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the largest inner products for every fiftieth vector."""
    vectors = read_table(spark, root, "embeddings")
    return top_k(vectors.where("vec_id % 50 = 0"), vectors, 5)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Vectors of equal label with a cosine of 0.93 or more, linked and grouped."""
    return near_vectors(read_table(spark, root, "embeddings"), 0.93)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    packed = pack_sequences(read_table(spark, root, "documents"), tokenizer_path(), capacity=1024, end_id=2)
    return packed.select("doc_id", "piece", "start", "length", _checksum("ids"), "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints that differ in four bits at most."""
    return near_copies(read_table(spark, root, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def mixed_shards(spark: SparkSession, root: str) -> DataFrame:
    """Documents in eight shards of equal row counts that all hold the same mixture of sources."""
    return interleave_shards(read_table(spark, root, "documents"), 8).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents by text and by metadata, and whether both accept them."""
    return quality_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Sampling probability and decision for each document, by source, language and topic."""
    docs = with_topic(read_table(spark, root, "documents"), read_table(spark, root, "embeddings"))
    return mix(docs, ["source", "lang", "topic"])


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of each document by word classes and by word counts alone."""
    return class_scores(read_table(spark, root, "documents"))


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the strings of 400 bytes that occur again."""
    return remove_repeats(read_table(spark, root, "documents"), 400).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove from the documents of each language, in every order in which they may run."""
    return audit_filters(failure_cells(read_table(spark, root, "documents"), read_table(spark, root, "labels")))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, learnt from three quarters of them; the rest is held out to measure it on."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    scores = toxicity_scores(docs, read_table(spark, root, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
