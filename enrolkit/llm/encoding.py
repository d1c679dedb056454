"""Encode and decode whole texts of a table."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrolkit.llm.batches import text_slices
from enrolkit.llm.bpe import bpe


def encode_texts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return (key, ids, decoded) for every row: its ids, and the text that they decode to.

    A null text counts as empty; repeated rows are encoded each.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = bpe(tokenizer)
        for batch in text_slices(batches, "text", 1_000_000):
            ids = [coder.encode(x or "") for x in batch["text"].to_pylist()]
            yield pa.record_batch([batch["key"], pa.array(ids, pa.list_(pa.int32())), pa.array([coder.decode(x) for x in ids], pa.string())], names=[key, "ids", "decoded"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(encode, f"`{key}` {rows.schema['key'].dataType.simpleString()}, ids array<int>, decoded string")
