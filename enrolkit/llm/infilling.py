"""Fill-in-the-middle texts: cut documents in three at token boundaries and put the middle last.

A model that is to complete text inside a document learns from documents whose middle part comes at the end. Cuts are
drawn by token number, so each has to be turned into an offset. A learned index does that: straight segments that
predict the offset of every boundary to within a fixed error, and one byte a boundary with what the prediction misses.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrolkit.llm.batches import text_slices

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
PLAIN_PCT = 10
SUFFIX_FIRST_PCT = 20
# Largest miss of a prediction, so that it fits in a signed byte once rounded.
MAX_ERROR = 126
# Boundaries looked at first when a segment is fitted; doubled as long as it goes on.
FIRST_LOOK = 512


class RankIndex:
    """Offsets of numbered boundaries, as line segments and small residuals."""

    def __init__(self, offsets: np.ndarray):
        starts, slopes, start = [], [], 0
        while start < len(offsets):
            end, slope = self._segment(offsets, start)
            starts.append(start)
            slopes.append(slope)
            start = end
        self.starts, self.slopes = np.array(starts, np.int64), np.array(slopes, np.float64)
        self.bases = offsets[self.starts] if starts else np.zeros(0, np.int64)
        missed = offsets - self._predict(np.arange(len(offsets)))
        self.residuals = missed.astype(np.int8)

    @staticmethod
    def _segment(offsets: np.ndarray, start: int) -> tuple[int, float]:
        """End and slope of the longest segment from `start` that one slope through its first point can serve."""
        low, high, look, at = 0.0, np.inf, FIRST_LOOK, start + 1
        while at < len(offsets):
            steps = np.arange(at, min(at + look, len(offsets))) - start
            rise = offsets[at : at + look] - offsets[start]
            lows = np.maximum(np.maximum.accumulate((rise - MAX_ERROR) / steps), low)
            highs = np.minimum(np.minimum.accumulate((rise + MAX_ERROR) / steps), high)
            fits = int(np.count_nonzero(lows <= highs))
            if fits:
                low, high = lows[fits - 1], highs[fits - 1]
            at += fits
            if fits < len(steps):
                break
            look *= 2
        return at, float((low + high) / 2) if np.isfinite(high) else 0.0

    def _predict(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.starts, ranks, "right") - 1
        return self.bases[segment] + np.rint(self.slopes[segment] * (ranks - self.starts[segment])).astype(np.int64)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """Exact offsets of the boundaries with these numbers."""
        return self._predict(ranks) + self.residuals[ranks]


def boundaries(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Offsets in the joined texts where tokens start and texts end, and the number of tokens of each text.

    A token is a run of the letters A to Z in either case, or any other single character. Every text has its own end,
    so one with n tokens has n + 1 boundaries.
    """
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    letters = ((codes | 32) - np.uint32(97)) < 26
    ends = np.cumsum([len(x) for x in texts], dtype=np.int64)
    first = np.ones(len(codes), bool)
    first[1:] = ~(letters[1:] & letters[:-1])
    first[ends[ends < len(codes)]] = True
    starts = np.flatnonzero(first)
    before = np.searchsorted(starts, ends)
    return np.insert(starts, before, ends), np.diff(before, prepend=0)


def draw(key: object, seed: int) -> list[int]:
    """Four numbers that follow from the seed and a row's key alone."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def rearrange(text: str, form: str, start: int, end: int) -> str:
    """`text` with the part from `start` to `end` last, in the given form."""
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if form == "psm":
        return PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle
    return SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle if form == "spm" else text


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, plain_pct: int = PLAIN_PCT, suffix_first_pct: int = SUFFIX_FIRST_PCT) -> DataFrame:
    """Return (key, n, form, output, prefix_chars, middle_chars) for every row.

    `n` counts the text's tokens. `form` is 'psm' (prefix, suffix, middle), 'spm' (suffix, prefix, middle) or 'plain'
    for a text left as it is: `plain_pct` of all, those that hold a mark, and empty ones; a null text counts as empty.
    Cuts depend on seed and key only, so a rerun gives the same texts; rows with equal keys share the draw.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts = [x or "" for x in batch["text"].to_pylist()]
            offsets, n = boundaries(texts)
            index = RankIndex(offsets)
            firsts = np.cumsum(n + 1) - n - 1
            drawn = np.array([draw(k, seed) for k in batch["key"].to_pylist()], np.int64).reshape(-1, 4)
            cuts = np.sort(drawn[:, :2] % (n + 1)[:, None], axis=1)
            starts, ends = (index.offsets(firsts + cuts[:, i]) - offsets[firsts] for i in range(2))
            forms = np.where(drawn[:, 2] % 100 >= 100 - plain_pct, "plain", np.where(drawn[:, 3] % 100 < suffix_first_pct, "spm", "psm"))
            forms = ["plain" if not x or any(m in x for m in MARKS) else str(f) for x, f in zip(texts, forms, strict=True)]
            plain = np.array([f == "plain" for f in forms], bool)
            outputs = [rearrange(x, f, s, e) for x, f, s, e in zip(texts, forms, starts.tolist(), ends.tolist(), strict=True)]
            columns = [batch["key"], pa.array(n), pa.array(forms, pa.string()), pa.array(outputs, pa.string()), pa.array(starts, mask=plain), pa.array(ends - starts, mask=plain)]
            yield pa.record_batch(columns, names=[key, "n", "form", "output", "prefix_chars", "middle_chars"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(cut, f"`{key}` {kind}, n long, form string, output string, prefix_chars long, middle_chars long")


def restored(output: str = "output", form: str = "form") -> Column:
    """The original text, put together again from the rearranged one and its form."""
    parts = [F.get(F.split(F.col(output), "<[PSM]>"), i) for i in range(4)]
    psm, spm = F.concat(parts[1], parts[3], parts[2]), F.concat(parts[2], parts[3], parts[1])
    return F.when(F.col(form) == "psm", psm).when(F.col(form) == "spm", spm).otherwise(F.col(output))
