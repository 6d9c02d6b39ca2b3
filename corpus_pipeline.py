"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that the stage before it kept.
All but the last return documents with the columns of ``docs``. In every stage null texts count as empty,
and an empty table gives an empty result. Different texts under one id, or without an id, are different documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.mixing import mix, with_topic
from keyflow.llm.packing import pack_sequences
from keyflow.llm.quality import quality_scores
from keyflow.llm.repeats import remove_repeats
from keyflow.llm.simhash import near_copies
from keyflow.llm.staging import stage
from keyflow.llm.token_ids import tokenizer_path
from keyflow.sources.tables import read_table


def _key() -> Column:
    """A number for each document that tells texts apart which share an id or have none."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with their key as ``doc_id`` and their own id as ``_id``."""
    return docs.withColumns({"_id": F.col("doc_id"), "doc_id": _key()})


def _with_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents whose key is a ``doc_id`` of ``keys``."""
    return docs.withColumn("_key", _key()).join(keys.select(F.col("doc_id").alias("_key")).distinct(), "_key", "left_semi")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; what it finds poor or toxic goes."""
    keyed = _keyed(docs)
    labels = read_table(spark, sf_dir, "labels").withColumnRenamed("doc_id", "_id").join(
        keyed.select("_id", "doc_id").distinct(), "_id")
    return _with_keys(docs, quality_scores(keyed, labels).where("accepted")).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, once."""
    keyed = _keyed(docs)
    first = near_copies(keyed).join(keyed.select("_id", "doc_id").distinct(), "doc_id").groupBy("component_id").agg(
        F.min(F.struct(F.col("_id").isNull(), "_id", "doc_id")).alias("first"))
    return _with_keys(docs, first.select("first.doc_id")).dropDuplicates(["_key"]).select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 200 bytes or more that occur more than once.

    A character that a cut leaves in part is dropped, and so is a document of which nothing is left.
    """
    cut = remove_repeats(_keyed(docs), 200).where(F.size("removed") > 0).select(
        F.col("doc_id").alias("_key"), F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", "").alias("_text"))
    joined = docs.withColumn("_key", _key()).join(cut.dropDuplicates(["_key"]), "_key", "left")
    text = F.coalesce("_text", "text")
    return joined.where(F.col("_text").isNull() | (F.trim("_text") != "")).withColumns(
        {"text": text, "n_chars": F.when(F.col("_text").isNull(), F.col("n_chars")).otherwise(
            F.char_length("_text").cast("long"))}).select(*docs.columns)


def reach_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample in which small sources, languages and topics have larger shares of the tokens."""
    topics = with_topic(docs, read_table(spark, sf_dir, "embeddings"))
    return _with_keys(docs, mix(_keyed(topics), ["source", "lang", "topic"]).where("kept")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in sequences of 1024 tokens."""
    return pack_sequences(docs, tokenizer_path(), capacity=1024, end_id=2)


STAGES = [("quality classifier", keep_good), ("near copies", keep_one_copy), ("repeated passages", cut_repeats),
          ("mixture", reach_mixture), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
