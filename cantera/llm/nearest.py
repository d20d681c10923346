"""Nearest neighbours by inner product, found with a forest of random-projection trees.

The forest is fitted on a bounded sample: each tree halves it again and again by projecting it on the line
between two of its members. Every row then falls into one leaf of each tree. A query opens leaves from one
priority queue that all trees share, nearest first, until it has opened as many as the sample says are needed for
the wanted recall. Only rows in opened leaves are compared, and the best of them are ranked by their
exact inner products.

Rows are dealt into buckets and queries into blocks; a task holds one block of queries while the rows
of one bucket stream past.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE_ROWS = 16_384
PROBES = 256
BLOCK_QUERIES = 131_072  # queries in the memory of one task
BUCKET_ROWS = 1_048_576
FEWEST_BUCKETS = 12      # as many tasks even for few queries, unless there are few rows too
ROWS_AT_ONCE = 32_768
QUERIES_AT_ONCE = 4096


@dataclass
class Forest:
    """Trees of equal depth. ``normals[t, i]`` and ``offsets[t, i]`` split node ``i`` of tree ``t``, whose children are
    ``2 * i + 1`` and ``2 * i + 2``; leaves of all trees are numbered in one row."""

    normals: np.ndarray
    offsets: np.ndarray
    longest: float
    opened: int = 0

    def lifted(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """Vectors with one more entry, which makes all rows equally long. The nearest rows to a query
        are then those with the largest inner product, whatever their lengths were."""
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.longest ** 2 - (vectors.astype(float) ** 2).sum(1), 0))
        return np.c_[vectors, rest].astype(np.float32)

    def margins(self, lifted: np.ndarray) -> np.ndarray:
        """How far each vector lies beyond the split of each node: ``[vector, tree, node]``."""
        trees, nodes, size = self.normals.shape
        return (lifted @ self.normals.reshape(-1, size).T).reshape(-1, trees, nodes) - self.offsets

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each row in each tree."""
        margins = self.margins(self.lifted(vectors, query=False))
        trees, nodes = self.offsets.shape
        node = np.zeros((len(vectors), trees), np.int64)
        while nodes and node[0, 0] < nodes:
            node = 2 * node + 1 + (np.take_along_axis(margins, node[:, :, None], 2)[:, :, 0] > 0)
        return node - nodes + np.arange(trees) * (nodes + 1)

    def search(self, query_margins: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves that one query opens. The queue holds branches not yet taken, by the sum of
        the squared distances to the splits that lie between them and the query."""
        trees, nodes = self.offsets.shape
        margins = query_margins.tolist()
        queue, found = [(0.0, tree, 0) for tree in range(trees)], []
        while queue and len(found) < most:
            away, tree, node = heapq.heappop(queue)
            splits = margins[tree]
            while node < nodes:
                margin = splits[node]
                side = 2 * node + 1 + (margin > 0)
                heapq.heappush(queue, (away + margin * margin, tree, 4 * node + 3 - side))
                node = side
            found.append(tree * (nodes + 1) + node - nodes)
        return found


def fit_forest(sample: np.ndarray, longest: float, k: int, recall: float, trees: int = 4, leaf_rows: int = 100, seed: int = 5) -> Forest:
    """A forest for rows like those of ``sample``, none longer than ``longest``.

    How many leaves a query opens is measured on the sample: as many as it takes to find the share ``recall``
    of the true ``k`` nearest rows of some of its members."""
    sample = np.unique(sample, axis=0)
    depth = max(0, int(np.log2(max(len(sample) / leaf_rows, 1))))
    nodes = (1 << depth) - 1
    forest = Forest(np.zeros((trees, nodes, sample.shape[1] + 1), np.float32), np.zeros((trees, nodes), np.float32), longest)
    lifted = forest.lifted(sample, query=False)
    draw = np.random.default_rng(seed)
    for tree in range(trees):
        members = [np.arange(len(sample))]
        for node in range(nodes):
            own = members[node]
            if len(own) > 1:
                one, other = lifted[draw.choice(own, 2, replace=False)]
                normal = (one - other) / max(np.linalg.norm(one - other), 1e-30)
                place = lifted[own] @ normal
                forest.normals[tree, node], forest.offsets[tree, node] = normal, np.median(place)
                above = place > forest.offsets[tree, node]
                members += [own[~above], own[above]]
            else:
                members += [own, own[:0]]
    probes = draw.permutation(len(sample))[:PROBES]
    scores = sample[probes].astype(float) @ sample.T.astype(float)
    scores[np.arange(len(probes)), probes] = -np.inf
    true = np.argsort(-scores, axis=1)[:, :min(k, len(sample) - 1)]
    leaves, total = forest.leaves(sample), trees * (nodes + 1)
    turns = []
    for near, margins in zip(true, forest.margins(forest.lifted(sample[probes], query=True))):
        turn = np.empty(total, np.int64)
        turn[forest.search(margins, total)] = np.arange(1, total + 1)
        turns.append(turn[leaves[near]].min(1))
    found_at = np.concatenate(turns)
    forest.opened = int(np.quantile(found_at, recall, method="higher")) if len(found_at) else total
    return forest


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _without_surplus(batch: pa.RecordBatch, most: int) -> pa.RecordBatch:
    """Leaves out rows that can't be among the nearest of anything: ``most`` others in the batch have the same
    vector and a smaller id."""
    vectors, ids = np.ascontiguousarray(_vectors(batch.column("vector"))), batch.column("id").to_numpy()
    rows = vectors.view(np.dtype((np.void, vectors.itemsize * vectors.shape[1]))).ravel()
    _, same = np.unique(rows, return_inverse=True)
    order = np.lexsort((ids, same))
    same, ids = same[order], ids[order]
    fresh = np.r_[True, (same[1:] != same[:-1]) | (ids[1:] != ids[:-1])]
    order, same = order[fresh], same[fresh]
    place = np.arange(len(same)) - np.searchsorted(same, same)
    return batch.take(pa.array(np.sort(order[place < most])))


class _Best:
    """The best ``k`` rows so far for each query of a block."""

    def __init__(self, forest: Forest, k: int, ids: np.ndarray, vectors: np.ndarray, opens: np.ndarray):
        self.forest, self.k, self.ids, self.vectors, self.opens = forest, k, ids, vectors.astype(float), opens
        self.scores, self.rows = np.full((len(ids), k), -np.inf), np.zeros((len(ids), k), np.int64)
        # Inner products in single precision may be off by this much.
        self.slack = vectors.shape[1] * 2.0 ** -22 * np.linalg.norm(self.vectors, axis=1) * forest.longest
        self.single = vectors.astype(np.float32)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compares rows with the queries that opened one of their leaves."""
        leaves, single = self.forest.leaves(vectors), vectors.astype(np.float32)
        by_leaf = []
        for tree in leaves.T:
            order = np.argsort(tree, kind="stable")
            cuts = np.flatnonzero(np.r_[True, np.diff(tree[order]) != 0, True])
            by_leaf += [(tree[order[a]], order[a:b]) for a, b in zip(cuts, cuts[1:])]
        for first in range(0, len(self.ids), QUERIES_AT_ONCE):
            part = slice(first, first + QUERIES_AT_ONCE)
            opens, least = self.opens[part], (self.scores[part, -1] - self.slack[part]).astype(np.float32)
            asked, found = [], []
            for leaf, rows in by_leaf:
                who = np.flatnonzero(opens[:, leaf])
                enough = self.single[first + who] @ single[rows].T >= least[who, None]
                query, row = np.nonzero(enough)
                asked.append(who[query] + first)
                found.append(rows[row])
            self._keep(np.concatenate(asked), np.concatenate(found), ids, vectors)

    def _keep(self, query: np.ndarray, row: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        # A pair can come from several trees.
        pair = np.unique(query * len(ids) + row)
        query, row = pair // len(ids), pair % len(ids)
        other = self.ids[query] != ids[row]
        query, row = query[other], row[other]
        if not len(query):
            return
        score = np.concatenate([np.einsum("ij,ij->i", self.vectors[q], vectors[r].astype(float)) for q, r in zip(
            np.array_split(query, len(query) // 65_536 + 1), np.array_split(row, len(query) // 65_536 + 1))])
        touched = np.unique(query)
        query = np.r_[query, touched.repeat(self.k)]
        score, found = np.r_[score, self.scores[touched].ravel()], np.r_[ids[row], self.rows[touched].ravel()]
        order = np.lexsort((found, -score, query))
        query, score, found = query[order], score[order], found[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = place < self.k
        self.scores[query[kept], place[kept]], self.rows[query[kept], place[kept]] = score[kept], found[kept]

    def result(self) -> pa.RecordBatch:
        filled = np.isfinite(self.scores)
        cuts = pa.array(np.r_[0, filled.sum(1).cumsum()].astype(np.int32))
        pairs = pa.StructArray.from_arrays([pa.array(-self.scores[filled]), pa.array(self.rows[filled])], ["away", "vec_id"])
        return pa.RecordBatch.from_arrays([pa.array(self.ids), pa.ListArray.from_arrays(cuts, pairs)], ["query_id", "best"])


def _search_tasks(batches: Iterator[pa.RecordBatch], forest: Forest, k: int) -> Iterator[pa.RecordBatch]:
    """Works through groups of rows with the same ``task``: first its queries, then the rows to search."""
    task, best, asking, waiting, size = None, None, [], [], 0

    def work() -> None:
        nonlocal best, waiting, size
        if best is None:
            opens = np.unpackbits(np.vstack([np.frombuffer(b, np.uint8) for batch in asking for b in batch.column("opens").to_pylist()]),
                                  axis=1).astype(bool)
            best = _Best(forest, k, np.concatenate([b.column("id").to_numpy() for b in asking]),
                         np.vstack([_vectors(b.column("vector")) for b in asking]), opens)
            asking.clear()
        ids, vectors = np.concatenate([b.column("id").to_numpy() for b in waiting]), np.vstack([_vectors(b.column("vector")) for b in waiting])
        # The first few rows give each query a score to beat.
        for piece in (slice(0, 512), slice(512, None)) if not np.isfinite(best.scores[:, -1]).all() else (slice(None),):
            if len(ids[piece]):
                best.add(ids[piece], vectors[piece])
        waiting, size = [], 0

    for batch in batches:
        tasks, kinds = batch.column("task").to_numpy(), batch.column("kind").to_numpy()
        cuts = np.flatnonzero(np.r_[True, (tasks[1:] != tasks[:-1]) | (kinds[1:] != kinds[:-1]), True]) if len(tasks) else [0]
        for a, b in zip(cuts, cuts[1:]):
            if tasks[a] != task:
                if waiting and (asking or best):
                    work()
                if best:
                    yield best.result()
                task, best, asking, waiting, size = tasks[a], None, [], [], 0
            (waiting if kinds[a] else asking).append(batch.slice(a, b - a))
            size += (b - a) * int(kinds[a])
            if size >= ROWS_AT_ONCE and (asking or best):
                work()
    if waiting and (asking or best):
        work()
    if best:
        yield best.result()


def _sizes(vectors: DataFrame) -> DataFrame:
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, c: total + c.cast("double") * c.cast("double")))
    return vectors.withColumn("length", length)


def _usable(vector: Column) -> Column:
    """Whether a vector has entries, none of them null, NaN or infinite, and not all zero."""
    return F.coalesce(F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), F.lit(False)))
                      & F.exists(vector, lambda c: c != 0), F.lit(False))


def nearest(embeddings: DataFrame, queries: Column, k: int = 20, recall: float = 0.95, vector: str = "embedding",
            key: str = "vec_id") -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that fulfils ``queries``, nearly all of them.

    Returns ``query_id``, ``rank`` (from 1, ties by smaller id), ``vec_id`` and ``score``, the inner product in double
    precision. All other rows are searched; about the share ``recall`` of the true nearest is found. Rows take no part
    if their id is null or their vector is null, empty, zero, has null, NaN or infinite entries, or has fewer
    entries than the longest. Ids are whole numbers; rows that repeat an id count as one, with its best score. Other
    columns are ignored; an empty table gives an empty result."""
    spark = embeddings.sparkSession
    rows = embeddings.where(_usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), queries.alias("asks"))
    facts = _sizes(rows).groupBy(F.size("vector").alias("entries")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("asking"), F.max("length").alias("longest")).orderBy(F.desc("entries")).first()
    if facts is None or not facts.asking:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == facts.entries)
    dealt = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 30))
    sample = rows.where(dealt < int(min(1.0, SAMPLE_ROWS / facts.n) * (1 << 30))).select("id", "vector").orderBy("id").toPandas()["vector"]
    forest = fit_forest(np.vstack(sample.to_numpy()), facts.longest, k, recall)

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.zeros((len(batch), -(-forest.offsets.shape[0] * (forest.offsets.shape[1] + 1) // 8) * 8), bool)
            for first in range(0, len(batch), QUERIES_AT_ONCE):
                part = _vectors(batch.column("vector").slice(first, QUERIES_AT_ONCE))
                for i, margins in enumerate(forest.margins(forest.lifted(part, query=True)), first):
                    marks[i, forest.search(margins, forest.opened)] = True
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([m.tobytes() for m in np.packbits(marks, axis=1)], pa.binary())],
                                             [*batch.schema.names, "opens"])

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _without_surplus(batch, k + 1) if len(batch) else batch

    blocks = -(-facts.asking // BLOCK_QUERIES)
    buckets = max(min(FEWEST_BUCKETS, -(-facts.n // 1024)), -(-facts.n // BUCKET_ROWS))
    kind = rows.schema["vector"].dataType.simpleString()

    def part(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def all_of(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    asking = rows.where("asks").select("id", "vector").mapInArrow(opened, f"id long, vector {kind}, opens binary").select(
        all_of(buckets).alias("bucket"), part(blocks).alias("block"), F.lit(0).alias("kind"), "id", "vector", "opens")
    searched = rows.select("id", "vector").mapInArrow(candidates, f"id long, vector {kind}").select(
        part(buckets).alias("bucket"), all_of(blocks).alias("block"), F.lit(1).alias("kind"), "id", "vector", F.lit(None).cast("binary").alias("opens"))
    together = asking.union(searched).withColumn("task", F.col("block") * buckets + F.col("bucket")).drop("bucket", "block")
    together = together.repartitionById(blocks * buckets, F.col("task")).sortWithinPartitions("task", "kind")
    found = together.mapInArrow(lambda batches: _search_tasks(batches, forest, k),
                                "query_id long, best array<struct<away: double, vec_id: long>>")
    best = F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k)
    return found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("place", "near")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "near.vec_id", (F.lit(0.0) - F.col("near.away")).alias("score"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(spark.read.parquet(f"{source_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
