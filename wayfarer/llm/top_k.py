"""Exact top-k search by inner product over sparse rows of whole numbers, term at a time.

Candidates are kept in blocks, each as postings: for every term (component) the
rows that hold it and their weights. A block of queries walks through its terms
one by one and adds weight times weight into a dense array of scores, a row for
each query. The best k of each block are selected by partition, and Spark
merges them over the blocks. Every query meets every candidate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a candidate block, and queries that are scored against it at a time.
BLOCK_ROWS, QUERY_ROWS = 8192, 2048
# Queries whose scores are accumulated together, so that they stay in the processor's cache.
SCORED_TOGETHER = 16


def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``id, weights`` packed into blocks ``ids, width, weights`` of rows with equally many weights."""
    held: dict[int, list[tuple[int, list[int]]]] = {}

    def block(rows):
        ids, weights = np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], np.int64).reshape(len(rows), -1)
        small = np.int16 if not weights.size or abs(weights).max() < 1 << 15 else np.int64
        return pa.RecordBatch.from_pylist([{"ids": ids.tobytes(), "width": weights.shape[1], "weights": weights.astype(small).T.tobytes()}], pa.schema([("ids", pa.binary()), ("width", pa.int32()), ("weights", pa.binary())]))

    for batch in batches:
        for row in zip(batch.column("id").to_pylist(), batch.column("weights").to_pylist()):
            rows = held.setdefault(len(row[1]), [])
            rows.append(row)
            if len(rows) == BLOCK_ROWS:
                yield block(held.pop(len(row[1])))
    yield from map(block, held.values())


def unpacked(ids: bytes, width: int, weights: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a block and its weights, a row for each term."""
    ids = np.frombuffer(ids, np.int64)
    small = np.int16 if len(weights) == 2 * width * len(ids) else np.int64
    return ids, np.frombuffer(weights, small).reshape(width, len(ids))


def accumulated(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Scores of every query (columns of ``queries``) with every candidate, gathered term by term."""
    large = queries.size and candidates.size and float(abs(queries).max()) * float(abs(candidates).max()) * len(queries) >= 1 << 31
    kind = np.int64 if large else np.int32
    scores = np.zeros((queries.shape[1], candidates.shape[1]), kind)
    for wanted, weights in zip(queries.astype(kind), candidates.astype(kind)):
        asking = np.flatnonzero(wanted)
        rows = np.flatnonzero(weights)
        if 2 * len(rows) < len(weights):
            scores[np.ix_(asking, rows)] += np.multiply.outer(wanted[asking], weights[rows])
        else:  # a posting list that names most rows is added as a whole
            for query in asking:
                scores[query] += wanted[query] * weights
    return scores


def best(k: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``query_id, id, score``: the best ``k`` candidates of a block for each query of a block, the query's own row left out."""

    def rows(batches):
        for batch in batches:
            for pair in batch.to_pylist():
                ids, candidates = unpacked(pair["ids"], pair["width"], pair["weights"])
                asking, queries = unpacked(pair["query_ids"], pair["width"], pair["query_weights"])
                order = np.argsort(ids, kind="stable")  # ties go to the smaller id
                ids, candidates = ids[order], candidates[:, order]
                for start in range(0, len(asking), SCORED_TOGETHER):
                    some = asking[start : start + SCORED_TOGETHER]
                    out = []
                    for query, scores in zip(some, accumulated(queries[:, start : start + SCORED_TOGETHER], candidates)):
                        others = np.flatnonzero(ids != query) if query in ids else slice(None)
                        left, named = scores[others], ids[others]
                        if len(left) > k:
                            limit = np.partition(left, len(left) - k)[len(left) - k]
                            above = np.flatnonzero(left > limit)
                            chosen = np.concatenate([above, np.flatnonzero(left == limit)[: k - len(above)]])
                            left, named = left[chosen], named[chosen]
                        out.append((np.full(len(left), query), named, left.astype(np.int64)))
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "id", "score"])

    return rows


def top_k(rows: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, id, score``: for every query the ``k`` rows of highest inner product, ties to the smaller id.

    ``rows`` has ``id`` (long) and ``weights`` (array of long); ``is_query``
    picks the queries among them. A query's own row is no candidate. Rows with
    null weights take no part, and rows are compared with rows of equally many
    weights. With fewer than ``k`` candidates all are returned. An ``id`` that
    several rows share is one query, by the smallest of their weights.
    """
    usable = rows.where(F.col("weights").isNotNull())
    shape = "ids binary, width int, weights binary"
    asked = usable.where(is_query).groupBy("id").agg(F.min("weights").alias("weights"))
    total, queries = usable.count(), asked.count()
    # Pairs of blocks, not of rows: candidate blocks are dealt out over the tasks, query blocks go to each of them.
    tasks = 4 * -(-max(total, 1) // BLOCK_ROWS)
    candidates = usable.mapInArrow(packed, shape).withColumn("task", F.pmod(F.xxhash64("ids"), F.lit(tasks)))
    asked = asked.repartition(-(-max(queries, 1) // QUERY_ROWS), "id").mapInArrow(packed, shape)
    asked = asked.select(F.col("ids").alias("query_ids"), "width", F.col("weights").alias("query_weights"), F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("task"))
    found = candidates.join(asked, ["task", "width"]).mapInArrow(best(k), "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def whole_weights(vector: Column, scale: int = 64) -> Column:
    """A vector's components times ``scale``, rounded down; null for vectors that are null or hold null or non-finite components."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    sound = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(wide, lambda x: F.floor(x * scale)))
