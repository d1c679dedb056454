"""Language identification with rank-order n-gram profiles.

A profile is the list of a text's most frequent character n-grams (one to three letters, words padded with a blank)
in order of frequency. A document gets the language whose profile is nearest by out-of-place distance: for each
n-gram of the document's profile, how far its rank is from its rank in the language's profile, or the profile's
length where it is missing.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrolkit.llm.batches import text_slices

PROFILE_SIZE = 300
MAX_LANGUAGES = 1000
UNDETERMINED = "und"
CODE_BITS = 21  # a Unicode code point


@cache
def letter_table() -> np.ndarray:
    """Lower-case letter of every code point, 0 for all other characters."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def letters(text: str) -> np.ndarray:
    """Lower-case letters of a text, each run of other characters as one 0, with a 0 at both ends."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    found = np.zeros(len(codes) + 2, np.uint64)
    found[1:-1] = letter_table()[codes]
    keep = np.ones(len(found), bool)
    keep[1:] = (found[1:] != 0) | (found[:-1] != 0)
    return found[keep]


def ngrams(found: np.ndarray) -> np.ndarray:
    """Codes of the n-grams of one to three characters inside padded words."""
    bits = np.uint64(CODE_BITS)
    one = found[found != 0]
    two = (found[:-1] << bits) | found[1:]
    three = (two[:-1] << bits) | found[2:]
    return np.concatenate([one, two, three[found[1:-1] != 0]])


def profile(text: str, size: int) -> np.ndarray:
    """The text's most frequent n-grams, most frequent first, equal counts by code."""
    codes, counts = np.unique(ngrams(letters(text)), return_counts=True)
    if len(codes) > size:
        # All n-grams that can be among the first `size`, equal counts at the end included.
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        codes, counts = codes[counts >= least], counts[counts >= least]
    return codes[np.argsort(-counts, kind="stable")][:size]


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE) -> DataFrame:
    """Profiles (lang, gram, place) from labelled documents; rows with a null text or language teach nothing.

    Counts cover every row. Tasks count per batch and language, so what is shuffled is one row per distinct n-gram.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            by_lang: dict[str, list[str]] = {}
            for one, label in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
                by_lang.setdefault(label, []).append(one)
            for label, texts in by_lang.items():
                codes, counts = np.unique(ngrams(letters("\n".join(texts))), return_counts=True)
                yield pa.record_batch({"lang": pa.array([label] * len(codes), pa.string()), "gram": codes.astype(np.int64), "n": counts.astype(np.int64)})

    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    return counts.withColumn("place", place).where(F.col("place") <= size).select("lang", "gram", "place")


def label(docs: DataFrame, profiles: DataFrame, text: str = "text", size: int = PROFILE_SIZE) -> DataFrame:
    """Return (doc, lang_pred, score) for every row of `docs`, repeated rows included; `doc` has all its columns.

    `lang_pred` is `und` with score 0 where the text is null or has no letter, or no language was learned. Equal
    distances go to the language that sorts first. The score is 1 for a profile equal to the language's and 0 for
    one that shares no n-gram with it. The profiles are read by every task: `size` rows for each of at most
    MAX_LANGUAGES languages.
    """
    rows = profiles.limit(size * MAX_LANGUAGES + 1).collect()
    if len(rows) > size * MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    names = sorted({r.lang for r in rows})
    grams = np.unique(np.array([r.gram for r in rows], np.uint64))
    places = np.full((len(names), len(grams) + 1), -1, np.int32)
    index = {name: i for i, name in enumerate(names)}
    places[[index[r.lang] for r in rows], np.searchsorted(grams, np.array([r.gram for r in rows], np.uint64))] = [r.place - 1 for r in rows]

    def nearest(one: str | None) -> tuple[str, float]:
        own = profile(one or "", size)
        if not names or len(own) == 0 or not own.any():
            return UNDETERMINED, 0.0
        at = np.searchsorted(grams, own)
        at[(at == len(grams)) | (grams[np.minimum(at, len(grams) - 1)] != own)] = len(grams)
        there = places[:, at]
        apart = np.where(there < 0, size, np.abs(there - np.arange(len(own), dtype=np.int32))).sum(axis=1)
        best = int(apart.argmin())
        return names[best], 1.0 - float(apart[best]) / (size * len(own))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = [nearest(one) for one in batch["text"].to_pylist()]
            yield pa.record_batch([batch["doc"], pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], names=["doc", "lang_pred", "score"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(text).alias("text"))
    return rows.mapInArrow(predict, f"doc {rows.schema['doc'].dataType.simpleString()}, lang_pred string, score double")


def identify(docs: DataFrame, profiles: DataFrame, key: str = "doc_id", text: str = "text", size: int = PROFILE_SIZE) -> DataFrame:
    """Return (key, lang_pred, score) for every row; see `label`."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return label(rows, profiles, size=size).select(F.col("doc.key").alias(key), "lang_pred", "score")
