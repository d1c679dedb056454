"""Corpus queries: each applies one operator with its production settings to a whole table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrolkit.llm import archives, backoff, common_lines, encoding, filter_audit, id_files, infilling, language, line_rules, near_copies, packing, passages, search
from enrolkit.llm.files import new_folder


def held_out(key: str = "doc_id") -> Column:
    """A third of all documents, chosen by their id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled documents that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = language.identify(docs, language.learn_profiles(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word statistics of every document and whether it is kept once lines common to its host are removed."""
    return line_rules.quality(spark.read.parquet(f"{root}/documents.parquet"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near copies of every document, named by its smallest id."""
    return near_copies.near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document that repeat passages of documents with smaller ids."""
    return passages.repeated_bytes(spark.read.parquet(f"{root}/documents.parquet"))


def document_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents to plane files and read them back."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return id_files.read_ids(id_files.write_ids(docs, tokenizer("word_bpe_49k.json"), 1, new_folder(spark, "ids")))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    pieces = packing.pack(spark.read.parquet(f"{root}/documents.parquet"), tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives and read them back."""
    packages = archives.write_archives(spark.read.parquet(f"{root}/pages.parquet"), new_folder(spark, "archives"))
    return archives.read_archives(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Ids of every document and the text that they decode to, as digests."""
    found = encoding.encode_texts(spark.read.parquet(f"{root}/documents.parquet"), tokenizer("word_bpe_49k.json"))
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Stupid-backoff score of every document under the counts of all others."""
    return backoff.score(spark.read.parquet(f"{root}/documents.parquet"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for every fiftieth document, whose whole text is the query."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return search.top_k(docs, docs.where(F.col("doc_id") % 50 == 0))


def filter_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """What five document filters remove in every order, by language, and their fair shares."""
    return filter_audit.audit(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))


def common_lines_dropped(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that ten or more documents have."""
    found = common_lines.drop_common_lines(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def infilling_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, and restored from that."""
    found = infilling.fill_in_middle(spark.read.parquet(f"{root}/documents.parquet"))
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(infilling.restored(), 256).alias("restored_sha256")]
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
