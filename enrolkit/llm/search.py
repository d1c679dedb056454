"""Exact top-k search by BM25 over sharded inverted indexes, with block-max pruning.

Every shard of the corpus has an inverted index of its own. For a query, the postings of its rarer terms are added up.
What its frequent terms can add is bounded by their largest weights in each block of documents; the most promising
documents are scored in full, which sets the score to beat, and only documents whose bound reaches it are scored at all.
Document frequencies and the mean length are those of the whole corpus, so the shards' results merge exactly.

Queries are taken in batches of bounded size, which every shard gets; the corpus itself never moves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrolkit.llm.words import hashed_texts
from enrolkit.session import materialize

K1, B = 1.2, 0.75
SHARD_BYTES = 16_000_000
# Terms of all queries in a batch; 16 bytes each are sent to every executor.
BATCH_TERMS = 2_000_000
BLOCK = 64  # documents
FREQUENT = 16  # a term is frequent in a shard from one in so many documents
TOGETHER = 256  # queries whose results travel in one row
NO_KEY = -(2**63)


def build(table: pa.Table) -> pa.Table:
    """Inverted index of a shard: terms, their document counts, and documents and frequencies one term after another."""
    words, ends = hashed_texts(table["text"].to_pylist())
    sizes = np.diff(ends, prepend=0)
    doc = np.repeat(np.arange(len(ends)), sizes)
    order = np.argsort(words, kind="stable")
    words, doc = words[order], doc[order]
    new_term = np.concatenate([[True], words[1:] != words[:-1]])[: len(words)]
    heads = np.flatnonzero(new_term | np.concatenate([[True], doc[1:] != doc[:-1]])[: len(words)])
    first = np.flatnonzero(new_term[heads])
    keys = np.array([NO_KEY if k is None else k for k in table["key"].to_pylist()], np.int64)
    arrays = {
        "keys": keys,
        "sizes": sizes.astype(np.int32),
        "docs": doc[heads].astype(np.int32),
        "frequencies": np.diff(np.append(heads, len(words))).astype(np.int32),
    }
    terms, counts = words[heads[first]].view(np.int64), np.diff(np.append(first, len(heads)))
    return pa.table({"terms": pa.array([terms], pa.list_(pa.int64())), "counts": pa.array([counts], pa.list_(pa.int32()))} | {k: pa.array([v.tobytes()], pa.binary()) for k, v in arrays.items()})


INDEX = "terms array<long>, counts array<int>, keys binary, sizes binary, docs binary, frequencies binary"


class Shard:
    def __init__(self, row: dict, mean_size: float) -> None:
        self.terms = row["terms"].values.to_numpy().view(np.uint64)
        counts = row["counts"].values.to_numpy()
        self.ends = np.cumsum(counts, dtype=np.int64)
        self.starts = self.ends - counts
        self.keys, sizes, self.docs, frequencies = (np.frombuffer(row[c].as_py(), t) for c, t in (("keys", np.int64), ("sizes", np.int32), ("docs", np.int32), ("frequencies", np.int32)))
        self.n = len(self.keys)
        length = K1 * (1 - B + B * sizes / max(mean_size, 1e-9))
        self.weights = (frequencies * (K1 + 1) / (frequencies + length[self.docs])).astype(np.float32)
        frequent = np.flatnonzero(counts * FREQUENT > self.n)
        self.row_of = np.full(len(self.terms), -1)
        self.row_of[frequent] = np.arange(len(frequent))
        blocks = -(-self.n // BLOCK)
        self.dense = np.zeros((len(frequent), blocks * BLOCK), np.float32)
        for row_number, term in enumerate(frequent.tolist()):
            part = slice(self.starts[term], self.ends[term])
            self.dense[row_number, self.docs[part]] = self.weights[part]
        self.largest = self.dense.reshape(len(frequent), blocks, BLOCK).max(axis=2)

    def top(self, terms: np.ndarray, values: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Keys and scores of the k best documents with a score of at least `least`; equal scores by key."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        found = self.terms[at] == terms
        at, values = at[found], values[found]
        rows = self.row_of[at]
        rare, rows, dense_values = rows < 0, rows[rows >= 0], values[rows >= 0].astype(np.float32)
        starts, n = self.starts[at[rare]], self.ends[at[rare]] - self.starts[at[rare]]
        places = np.arange(n.sum()) + np.repeat(starts - np.cumsum(n) + n, n)
        scores = np.bincount(self.docs[places], self.weights[places] * np.repeat(values[rare], n), self.n)
        bounds = scores + np.repeat(dense_values @ self.largest[rows], BLOCK)[: self.n]

        def full(docs: np.ndarray) -> np.ndarray:
            # Rounded, so that copies have equal scores in every shard.
            return np.round(scores[docs] + values[~rare] @ self.dense[np.ix_(rows, docs)].astype(np.float64), 5)

        first = min(self.n, 4 * k)
        chosen = np.argpartition(-bounds, first - 1)[:first]
        best = full(chosen)
        if len(best) >= k:
            least = max(least, float(np.partition(best, len(best) - k)[len(best) - k]))
        bounds[chosen] = -1
        others = np.flatnonzero(bounds >= least * (1 - 1e-5) - 1e-4)
        chosen, best = np.concatenate([chosen, others]), np.concatenate([best, full(others)])
        kept = np.flatnonzero((best >= least) & (best > 0))
        kept = kept[np.lexsort((self.keys[chosen[kept]], -best[kept]))][:k]
        return self.keys[chosen[kept]], best[kept]


def top_k(docs: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return (query_id, rank, doc_id, score): the k documents that score highest for each query, copies included.

    A query is a row of `queries`, whose key isn't null; its terms are the distinct words of its text. Documents that
    share no word with a query are no results. Equal scores are ordered by key, null keys first.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards = max(1, round(size / SHARD_BYTES))
    name = F.pmod(F.xxhash64(F.col(key), F.octet_length(text)), F.lit(shards)).cast("int").alias("shard")
    rows = docs.select(name, F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    index = materialize(rows.groupBy("shard").applyInArrow(build, INDEX), compression="zstd")

    def sizes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [np.frombuffer(x, np.int32) for x in batch["sizes"].to_pylist()]
            yield pa.record_batch([pa.array([len(x) for x in sizes], pa.int64()), pa.array([int(x.sum()) for x in sizes], pa.int64())], names=["n", "words"])

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, ends = hashed_texts(batch["text"].to_pylist())
            terms = [np.unique(x).view(np.int64) for x in np.split(words, ends[:-1])]
            yield pa.record_batch([batch["query"], pa.array(terms, pa.list_(pa.int64()))], names=["query", "terms"])

    n_docs, n_words = index.select("sizes").mapInArrow(sizes_of, "n long, words long").agg(F.sum("n"), F.sum("words")).first()
    mean_size = (n_words or 0) / max(n_docs or 0, 1)
    asked = queries.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("query"), F.col(text).alias("text"))
    asked = materialize(asked.mapInArrow(terms_of, "query long, terms array<long>").dropDuplicates(["query"]))
    terms = asked.select("query", F.explode("terms").alias("term"))
    counts = index.select(F.inline(F.arrays_zip("terms", "counts"))).withColumnRenamed("terms", "term").join(terms.select("term").distinct(), "term", "left_semi")
    counts = counts.groupBy("term").agg(F.sum("counts").alias("n"))
    value = F.log(1 + (F.lit(n_docs or 0) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    valued = terms.join(counts, "term").groupBy("query").agg(F.sort_array(F.collect_list(F.struct("term", value.alias("value")))).alias("terms"))
    batches = max(1, -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // BATCH_TERMS))
    valued = materialize(valued.withColumn("batch", F.pmod(F.xxhash64("query"), F.lit(batches))))

    found = None
    for number in range(batches):
        batch = valued.where(F.col("batch") == number).select("query", F.col("terms.term").alias("term"), F.col("terms.value").alias("value")).toArrow()
        packed = spark.sparkContext.broadcast(
            (
                np.array(batch["query"], np.int64),
                np.cumsum([0, *(len(x) for x in batch["term"])]),
                np.concatenate([np.zeros(0, np.uint64), *(c.values.to_numpy().view(np.uint64) for c in batch["term"].chunks)]),
                np.concatenate([np.zeros(0), *(c.values.to_numpy() for c in batch["value"].chunks)]),
            )
        )

        def search(shards: Iterator[pa.RecordBatch], packed=packed, number=number) -> Iterator[pa.RecordBatch]:
            names, ends, terms, values = packed.value
            least = np.zeros(len(names))  # scores to beat, from the shards that this task has seen
            for batch in shards:
                for row in range(batch.num_rows):
                    shard = Shard({c: batch[c][row] for c in batch.schema.names}, mean_size)
                    if len(shard.terms) == 0:
                        continue
                    for start in range(0, len(names), TOGETHER):
                        keys, scores = [], []
                        for q in range(start, min(start + TOGETHER, len(names))):
                            part = slice(ends[q], ends[q + 1])
                            one, best = shard.top(terms[part], values[part], k, least[q])
                            if len(best) == k:
                                least[q] = max(least[q], best[-1])
                            keys.append(np.pad(one, (0, k - len(one))))
                            scores.append(np.pad(best, (0, k - len(best))))
                        yield pa.record_batch([pa.array([f"{number}:{start}"]), pa.array([names[start : start + TOGETHER].tobytes()]), pa.array([np.concatenate(keys).tobytes()]), pa.array([np.concatenate(scores).tobytes()])], names=["part", "queries", "keys", "scores"])

        def merge(table: pa.Table) -> pa.Table:
            names = np.frombuffer(table["queries"][0].as_py(), np.int64)
            keys = np.stack([np.frombuffer(x, np.int64).reshape(-1, k) for x in table["keys"].to_pylist()], axis=1).reshape(len(names), -1)
            scores = np.stack([np.frombuffer(x).reshape(-1, k) for x in table["scores"].to_pylist()], axis=1).reshape(len(names), -1)
            order = np.lexsort((keys, -scores), axis=1)[:, :k]
            keys, scores = np.take_along_axis(keys, order, 1), np.take_along_axis(scores, order, 1)
            query, rank = np.nonzero(scores > 0)
            doc = keys[query, rank]
            return pa.table({"query_id": pa.array(names[query]), "rank": pa.array(rank + 1, pa.int32()), "doc_id": pa.array(doc, mask=doc == NO_KEY), "score": pa.array(scores[query, rank])})

        merged = index.mapInArrow(search, "part string, queries binary, keys binary, scores binary").groupBy("part").applyInArrow(merge, "query_id long, rank int, doc_id long, score double")
        merged = materialize(merged)
        packed.unpersist()
        found = merged if found is None else found.unionByName(merged)
    return found
