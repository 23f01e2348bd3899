"""Approximate maximum inner product search using a locality-sensitive hashing (LSH) forest.

Each tree is a sorted array of 56-bit random-hyperplane hashes, one per vector (Bawa, Condie and
Ganesan, "LSH Forest", 2005). A query finds its longest matching prefix, then shortens the prefix
across all trees in lockstep, scoring the new candidates at each length. It stops once any row
better than its current k-th best would have been found with high probability
(Aumüller et al., "PUFFINN", 2019). The recall guarantee therefore holds on any data and only the
cost varies: a few rows per query on clustered vectors, a large fraction on unstructured ones.

Rows are hash-partitioned into shards by id, so duplicate vectors cause no skew. Each row is
shuffled once, and each task builds its shard's forest once, then runs all queries in batches.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shiftsignal.functions.frames import aggregate, with_columns, project
from shiftsignal.llm.arrays import concat_ranges, to_matrix

# Each hash is prefixed with its tree index, so that all trees fit in a single sorted array.
_HASH_BITS = 56
_MAX_TREES = 1 << (64 - _HASH_BITS)


@dataclass(frozen=True)
class ForestSettings:
    """Configuration for the LSH forest index.

    Attributes:
        trees: Number of trees. With more, queries stop at longer prefixes and score fewer rows.
        recall: Minimum probability of finding each true neighbour. A value of 1 gives exact search.
        shard_values: Total number of vector components per shard, which bounds task memory.
        block_values: Total number of query vector components that a task hashes at a time.
        seed: Seed for the random hyperplanes.
    """

    trees: int = 64
    recall: float = 0.95
    shard_values: int = 1 << 21
    block_values: int = 1 << 16
    seed: int = 0

    def __post_init__(self):
        if not 1 <= self.trees <= _MAX_TREES:
            raise ValueError(f"A forest has from 1 to {_MAX_TREES} trees.")


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the
    double-precision inner product, with ties broken by the smaller id. A query never matches its
    own id and is only compared with vectors of the same dimension. Rows with a null id or a null,
    empty, zero or non-finite vector are skipped. Duplicate ids count once, with their best score.
    Empty input returns no rows.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    num_shards = math.ceil(
        (vectors.selectExpr("sum(width)").first()[0] or 1) / settings.shard_values
    )
    index_rows = with_columns(
        vectors, shard=f"int(pmod(xxhash64(vec_id), {num_shards}))", asks="false"
    )
    query_rows = with_columns(
        queries, shard=f"explode(sequence(0, {num_shards - 1}))", asks="true"
    )
    partitioned = index_rows.unionByName(query_rows).repartitionById(
        num_shards, "shard"
    )
    matches = partitioned.sortWithinPartitions("width", "asks").mapInArrow(
        lambda batches: _search_shard(batches, k, settings),
        "query_id long, vec_id long, score double",
    )
    # Deduplicate, since queries that share an id may match the same row.
    matches = aggregate(
        matches.repartition("query_id"), ["query_id", "vec_id"], score="max(score)"
    )
    rank = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
    top_k = with_columns(matches, rank=rank).where(f"rank <= {k}")
    return top_k.select("query_id", "rank", "vec_id", "score")


def measure_recall(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
) -> float:
    """Return the forest's recall@k, measured against brute-force ground truth."""
    exact_settings = ForestSettings(
        1, 1.0, settings.shard_values, settings.block_values
    )
    ground_truth = nearest_neighbours(vectors, queries, k, exact_settings).select(
        "query_id", "vec_id"
    )
    joined = ground_truth.join(
        nearest_neighbours(vectors, queries, k, settings), ground_truth.columns, "left"
    )
    return joined.selectExpr("coalesce(try_divide(count(rank), count(*)), 1D)").first()[
        0
    ]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = project(df, vec_id="bigint(vec_id)", vector="embedding")
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('infinity'), false))"
    valid = vectors.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    return with_columns(valid, width="size(vector)")


def _search_shard(
    batches: Iterator[pa.RecordBatch], k: int, settings: ForestSettings
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's top matches per query. For each dimension, index rows must precede queries."""
    for _, chunks in groupby(_split_batches(batches), lambda chunk: chunk["width"][0]):
        index_chunks, forest = [], None
        for chunk in chunks:
            if not chunk["asks"][0].as_py():
                index_chunks.append(chunk)
            elif index_chunks:
                forest = forest or Forest(
                    *_arrays(pa.Table.from_batches(index_chunks)), settings
                )
                yield from _search_query_blocks(
                    forest, *_arrays(chunk), k, settings.block_values
                )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches wherever the vector dimension changes or the query rows begin."""
    for batch in batches:
        group_keys = 2 * batch["width"].to_numpy() + batch["asks"].to_numpy(
            zero_copy_only=False
        )
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(group_keys, prepend=0)), len(batch)]
        ):
            yield batch[start:stop]


def _arrays(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return rows["vec_id"].to_numpy(), to_matrix(rows["vector"])


def _search_query_blocks(
    forest: "Forest",
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    block_values: int,
) -> Iterator[pa.RecordBatch]:
    block_size = max(block_values // queries.shape[1], 1)
    for block in (
        slice(start, start + block_size) for start in range(0, len(queries), block_size)
    ):
        ids, scores = zip(*forest.search(query_ids[block], queries[block], k))
        repeated_query_ids = np.repeat(
            query_ids[block], [len(match_ids) for match_ids in ids]
        )
        columns = [repeated_query_ids, np.concatenate(ids), np.concatenate(scores)]
        yield pa.record_batch(columns, ["query_id", "vec_id", "score"])


class Forest:
    """In-memory LSH forest index over the vectors of one shard."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, settings: ForestSettings):
        self._ids = ids
        self._vectors = vectors.astype(np.float64)
        self._recall = settings.recall
        norms = np.linalg.norm(self._vectors, axis=1)
        self._shortest = norms.min()
        self._longest = norms.max()
        self._rough = (self._vectors / self._longest).astype(np.float32)
        shape = (settings.trees, vectors.shape[1], 64)
        self._planes = np.random.default_rng(settings.seed).standard_normal(
            shape, np.float32
        )
        hashes = self._strings(self._vectors)
        self._rows = np.argsort(hashes, axis=1).astype(np.int32)
        self._trees = np.take_along_axis(hashes, self._rows, axis=1).ravel()

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids and scores of the top ``k`` matches for each query, in query order."""
        queries = queries.astype(np.float64)
        for query_id, query, hashes in zip(
            ids, queries, self._strings(queries).T.copy()
        ):
            unvisited = self._ids != query_id
            top_ids, scores = self._ids[:0], np.empty(0)
            norm = np.linalg.norm(query)
            for depth, positions in self._climb(hashes):
                matched = np.zeros(len(unvisited), bool)
                matched[self._rows.take(positions)] = True
                candidates = np.flatnonzero(matched & unvisited)
                unvisited &= ~matched
                if len(top_ids) == k:
                    candidates = self._contenders(
                        candidates, query / norm, scores[-1] / norm
                    )
                # Unlike matmul, einsum sums every row in the same order, so equal vectors tie.
                exact_scores = np.einsum(
                    "ij,j->i", self._vectors.take(candidates, axis=0), query
                )
                top_ids, scores = _best(
                    np.append(top_ids, self._ids[candidates]),
                    np.append(scores, exact_scores),
                    k,
                )
                if (
                    len(top_ids) == k
                    and self._missed(scores[-1], norm, depth) < 1 - self._recall
                ):
                    break
            yield top_ids, scores

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        """Return the LSH hash of every vector, with one row per tree."""
        scaled = (vectors / np.abs(vectors).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        bits = np.stack([np.packbits(scaled @ planes > 0) for planes in self._planes])
        tree_indices = np.arange(len(bits), dtype=np.uint64)[:, None]
        return tree_indices << _HASH_BITS | bits.view(np.uint64) >> (64 - _HASH_BITS)

    def _climb(self, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield decreasing prefix lengths, each with the newly matched positions across all trees.

        A binary search locates the longest match in each tree. The next prefix length is the
        longest shorter one that also matches half of the hashes adjacent to the matched ranges.
        """
        lower = upper = self._trees.searchsorted(hashes)
        depth = _HASH_BITS + 1
        while depth > 0:
            adjacent_xor = self._trees.take([lower - 1, upper], mode="wrap") ^ hashes
            median = int(np.sort(adjacent_xor, axis=None)[len(hashes) - 1])
            depth = max(min(depth - 1, _HASH_BITS - median.bit_length()), 0)
            suffix_mask = np.uint64((1 << (_HASH_BITS - depth)) - 1)
            starts = np.concatenate(
                [self._trees.searchsorted(hashes & ~suffix_mask), upper]
            )
            stops = np.concatenate(
                [lower, self._trees.searchsorted(hashes | suffix_mask, "right")]
            )
            lower = starts[: len(hashes)]
            upper = stops[len(hashes) :]
            yield depth, concat_ranges(starts, stops - starts)

    def _contenders(
        self, candidates: np.ndarray, unit_query: np.ndarray, least: float
    ) -> np.ndarray:
        """Keep candidates whose score may reach ``least``, using float32 with an error bound."""
        approx_scores = self._rough.take(candidates, axis=0) @ unit_query.astype(
            np.float32
        )
        error_bound = (len(unit_query) + 2) * np.finfo(np.float32).eps
        return candidates[~(approx_scores < least / self._longest - error_bound)]

    def _missed(self, score: float, query_norm: float, depth: int) -> float:
        """Return an upper bound on the probability of missing a row with ``score`` at ``depth``."""
        scale = query_norm * (self._longest if score > 0 else self._shortest)
        cosine = min(max(score / scale, -1.0), 1.0) if 0 < scale < math.inf else -1.0
        bit_collision_prob = 1 - math.acos(cosine) / math.pi
        return (1 - bit_collision_prob**depth) ** len(self._planes)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` distinct ids and their scores, in descending score order."""
    pool_size = k
    while True:
        threshold = (
            np.partition(scores, -pool_size)[-pool_size]
            if pool_size < len(ids)
            else -np.inf
        )
        top = np.flatnonzero(scores >= threshold)
        top = top[np.lexsort((ids[top], -scores[top]))]
        top = top[np.sort(np.unique(ids[top], return_index=True)[1])[:k]]
        if len(top) == k or pool_size >= len(ids):
            return ids[top], scores[top]
        pool_size *= 2
