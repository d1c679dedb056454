"""From raw documents to packed training sequences.

Every stage gets the documents that the one before kept, and its decisions take effect: languages are identified and
documents without one go; boilerplate lines and poor documents go; one document of each group of near copies stays;
passages repeated across documents are cut; the rest is packed into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrolkit.llm import language, line_rules, near_copies, packing, passages
from enrolkit.llm.queries import held_out
from enrolkit.session import materialize


def with_length(docs: DataFrame) -> DataFrame:
    """Bring the character count in line with the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in no known language; give those without a language label the predicted one.

    A text that shares no n-gram with any language is in none of them. Where no language can be learned, all documents
    with letters stay as they are.
    """
    profiles = materialize(language.learn_profiles(docs.where(~held_out())))
    if profiles.isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.label(docs, profiles)
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") > 0)).select(
        *[F.coalesce(F.col("doc.lang"), F.col("lang_pred")).alias(c) if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns]
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut lines that are common to a source; drop poor and depleted documents."""
    return with_length(line_rules.clean(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return near_copies.keep_first(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that a document with a smaller id has too."""
    return with_length(passages.without_repeats(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of the training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", identify_language),
    ("quality", apply_quality_rules),
    ("near_copies", drop_near_copies),
    ("repeats", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in `root`, each stored before the next reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, root))
    return docs
