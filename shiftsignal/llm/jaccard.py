"""Jaccard similarity self-join of documents on word n-grams (shingles), using MinHash LSH.

1. Compute all signatures in one pass. Exact duplicates collapse into one *text*, keyed by their
   smallest id.
2. Shuffle by band hash. Texts with the same hash form a bucket, whose *anchor* is its smallest id.
3. Merge buckets with the same anchor into a *cell*, so a text is shuffled once per anchor rather
   than once per band or pair. Large cells are split into blocks; each pair of blocks is a *tile*.
4. In each tile, verify the pairs whose first common bucket is in the tile's cell against the full
   shingle sets, so each candidate pair is verified exactly once. Pairs are never materialized as
   rows: a tile returns only a link count and one spanning edge per text.
5. Cluster the documents by the connected components of the spanning edges.

The cost is linear in the number of exact duplicates, and of texts that only share boilerplate.
In a hot cell, every text is first compared with a single center text, and those similar enough
form a *clique* (the ``circle`` column). Pairs within a clique skip verification:

- If only clusters are needed, a link to the center is sufficient.
- If links are counted, members must be within half the distance that the threshold allows. Jaccard
  distance satisfies the triangle inequality, so all members are then linked to each other.

Only texts outside a cell's clique are compared with all others, in tiles of bounded size.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shiftsignal.functions.frames import aggregate, with_columns, project
from shiftsignal.functions.text import quoted
from shiftsignal.llm.arrays import splitmix64, to_list_array, to_matrix, to_struct_array
from shiftsignal.llm.components import connected_components
from shiftsignal.llm.joins import join_by_id, with_totals
from shiftsignal.llm.texts import iter_text_slices, hash_whitespace_words, text_udf
from shiftsignal.sources.scratch import materialize

# Number of shingle columns per matrix multiplication within a tile.
_MATMUL_CHUNK_COLUMNS = 4096

# Above this many blocks, shuffling a cell's shingles once is cheaper than copying texts to tiles.
_HOT_CELL_BLOCKS = 4

_EDGE_SCHEMA = "node long, other long, links long"


@dataclass(frozen=True)
class JaccardSettings:
    """Similarity, LSH and partitioning settings for the Jaccard join.

    Attributes:
        shingle_words: Words per shingle. Text is split on whitespace and lowercased.
        threshold: Minimum Jaccard similarity for two documents to be linked.
        recall: Probability of finding a pair at the threshold; higher for more similar pairs.
        max_hashes: Maximum number of MinHash values per document.
        block_texts: Target number of texts per block when splitting a cell.
        block_shingles: Target number of shingles per block, which bounds a tile's memory use.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.99999
    max_hashes: int = 256
    block_texts: int = 256
    block_shingles: int = 500_000

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows) meeting the recall, maximizing rows to minimize false positives."""
        for rows in range(self.max_hashes, 0, -1):
            band_miss_prob = 1 - self.threshold**rows
            for bands in range(1, self.max_hashes // rows + 1):
                if band_miss_prob**bands <= 1 - self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}."
        )


def jaccard_join(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` for each document.

    ``n_links`` counts the other documents that meet the threshold, including exact duplicates, and
    ``class_id`` is the smallest id in the document's connected component. A text shorter than a
    shingle counts as one shingle. A null or blank text has none and forms a singleton cluster. Rows
    with the same id are deduplicated, keeping the text with the smallest hash. Rows with a null id
    are ignored, and empty input returns no rows. Only ``doc_id`` and ``text`` are read.
    """
    clique_threshold = (1 + settings.threshold) / 2
    return _cluster_documents(docs, settings, clique_threshold).select(
        "doc_id", "class_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep one row per cluster, with the smallest id. Rows with a null id are always kept."""
    clusters = _cluster_documents(docs, settings, settings.threshold).drop("n_links")
    duplicates = materialize(clusters.where("doc_id != class_id OR n_rows > 1"))
    deduplicated = join_by_id(docs, duplicates.select("doc_id"), "left_anti")
    repeated_ids = duplicates.where("doc_id = class_id").select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_rows = join_by_id(docs, repeated_ids, "left_semi")
        one_per_id = aggregate(
            repeated_rows, ["doc_id"], row="min_by(struct(*), xxhash64(text))"
        )
        deduplicated = deduplicated.unionByName(one_per_id.select("row.*"))
    return deduplicated.select(*map(quoted, docs.columns))


def _cluster_documents(
    docs: DataFrame, settings: JaccardSettings, clique_threshold: float
) -> DataFrame:
    """Compute clusters and link counts. Texts meeting ``clique_threshold`` count as a clique."""
    docs_with_id = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    docs = with_columns(
        docs_with_id, doc_id="bigint(doc_id)", text_hash="xxhash64(text)"
    )
    signatures = materialize(_with_signatures(docs, settings))
    digest_groups = aggregate(
        signatures.where("shingles > 0"),
        ["digest"],
        copies="count(*)",
        first="min_by(struct(doc_id AS node, text_hash, shingles, bands), doc_id)",
    )
    texts = materialize(digest_groups.select("copies", "first.*"))
    edges = materialize(
        _find_spanning_edges(
            materialize(_assign_cells(texts)), docs, settings, clique_threshold
        )
    )

    link_counts = aggregate(edges, ["node"], own_links="sum(links)")
    components = link_counts.join(
        connected_components(edges), "node"
    ).withColumnRenamed("node", "doc_id")
    doc_digests = signatures.select("doc_id", "digest", "shingles", "n_rows")
    # Propagate each text's component and link count to all of its exact duplicates.
    propagated = with_totals(
        materialize(doc_digests.join(components, "doc_id", "left")),
        ["digest"],
        spread_by="doc_id",
        smallest="min(coalesce(component, doc_id))",
        links="count(*) - 1 + coalesce(max(own_links), 0)",
    )
    return project(
        propagated,
        "doc_id",
        "n_rows",
        class_id="if(shingles = 0, doc_id, smallest)",
        n_links="if(shingles = 0, 0, links)",
    )


def _with_signatures(docs: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return one row per id, with its signature and input row count."""
    signature_udf = text_udf(
        lambda: partial(
            _compute_signatures, settings.shingle_words, *settings.banding()
        ),
        "digest binary, shingles long, bands array<long>",
    )
    signatures = docs.select(
        "doc_id", "text_hash", signature_udf("text").alias("signature")
    )
    one_per_id = aggregate(
        signatures,
        ["doc_id"],
        n_rows="count(*)",
        first="min_by(struct(text_hash, signature), text_hash)",
    )
    return one_per_id.select("doc_id", "n_rows", "first.text_hash", "first.signature.*")


def _compute_signatures(
    shingle_words: int, bands: int, rows: int, texts: list[str]
) -> pa.Array:
    """Compute each text's 128-bit shingle digest, shingle count and band hashes."""
    shingles = hash_whitespace_words(texts).shingles(shingle_words)
    non_empty = np.flatnonzero(shingles.lengths)
    starts = shingles.bounds[non_empty]

    digests = np.zeros((len(texts), 2), np.uint64)
    digests[non_empty, 0] = np.add.reduceat(shingles.values, starts)
    digests[non_empty, 1] = np.add.reduceat(splitmix64(shingles.values), starts)

    # The shingle hashes are already well mixed, so an odd multiplier suffices as a permutation.
    seeds = splitmix64(np.arange(1, bands * rows + 1, dtype=np.uint64))
    hashes32 = shingles.values.astype(np.uint32) | 1
    minhashes = np.zeros((bands * rows, len(texts)), np.uint64)
    minhashes[:, non_empty] = [
        np.minimum.reduceat(hashes32 * multiplier, starts)
        for multiplier in seeds.astype(np.uint32) | 1
    ]
    band_hashes = (
        splitmix64(minhashes.T + seeds).reshape(len(texts), bands, rows).sum(axis=2)
    )
    return to_struct_array(
        digest=[digest.tobytes() for digest in digests],
        shingles=shingles.lengths,
        bands=to_list_array(band_hashes.view(np.int64)),
    )


def _assign_cells(texts: DataFrame) -> DataFrame:
    """Return one row per text and anchor, with the indices of the bands that map to that anchor."""
    buckets = with_totals(
        texts.selectExpr("node", "posexplode(bands) AS (band, bucket)"),
        ["bucket"],
        spread_by="node",
        having="size > 1",
        anchor="min(node)",
        size="count(*)",
    )
    cells = aggregate(buckets, ["anchor", "node"], cell_bands="collect_list(band)")
    return cells.join(texts, "node")


def _find_spanning_edges(
    cells: DataFrame,
    docs: DataFrame,
    settings: JaccardSettings,
    clique_threshold: float,
) -> DataFrame:
    """Return spanning edges from ``node`` to ``other``. Sum ``links`` by node for its total."""
    candidate_docs = join_by_id(docs, project(cells, doc_id="node"), "left_semi")
    bodies = materialize(
        candidate_docs.withColumnRenamed("doc_id", "node").dropDuplicates(
            ["node", "text_hash"]
        )
    )

    def verify_candidates(members: DataFrame) -> DataFrame:
        tiles = _tiles(members, bodies).groupBy("anchor", "low", "high")
        return tiles.applyInArrow(
            lambda tile: _verify_tile(settings, tile), _EDGE_SCHEMA
        )

    sized_cells = materialize(
        _with_cell_totals(cells, blocks=_block_count("true", settings))
    )
    is_hot = f"blocks > {_HOT_CELL_BLOCKS}"
    hot_cells = sized_cells.where(is_hot)
    if hot_cells.isEmpty():
        return verify_candidates(
            with_columns(
                sized_cells, circle="node", settled="false", settled_blocks="0L"
            )
        )

    isolated_texts = _find_isolated_texts(
        bodies.join(hot_cells, ["node", "text_hash"], "left_semi"), settings
    )
    hot_cells = materialize(hot_cells.join(isolated_texts, "node", "left_anti"))
    cliques = materialize(
        _assign_cliques(hot_cells.drop("blocks"), bodies, settings, clique_threshold)
    )
    members = sized_cells.where(f"NOT {is_hot}").unionByName(hot_cells)
    members = members.join(cliques.select("node", "centre"), "node", "left")
    multi_clique_cells = _with_cell_totals(
        materialize(with_columns(members, circle="coalesce(centre, node)")),
        having="mixed",
        mixed="min(circle) < max(circle)",
        main="min_by(circle, node)",
    )
    resized_cells = _with_cell_totals(
        materialize(
            with_columns(
                multi_clique_cells, settled=f"{is_hot} AND circle = main"
            ).drop("blocks")
        ),
        blocks=_block_count("NOT settled", settings),
        settled_blocks=_block_count("settled", settings),
    )
    sized_cliques = with_totals(
        cliques, ["centre"], spread_by="node", together="sum(copies)"
    )
    clique_edges = project(
        sized_cliques, "node", other="centre", links="together - copies"
    )
    return verify_candidates(resized_cells).unionByName(clique_edges)


def _with_cell_totals(members: DataFrame, **aggregations: str) -> DataFrame:
    return with_totals(members, ["anchor"], spread_by="node", **aggregations)


def _block_count(predicate: str, settings: JaccardSettings) -> str:
    """Build a SQL aggregate for the number of blocks that members matching ``predicate`` need."""
    by_texts = f"count_if({predicate}) / {settings.block_texts}"
    by_shingles = f"sum(if({predicate}, shingles, 0)) / {settings.block_shingles}"
    return f"ceil(greatest({by_texts}, {by_shingles}))"


def _assign_cliques(
    hot_cells: DataFrame,
    bodies: DataFrame,
    settings: JaccardSettings,
    clique_threshold: float,
) -> DataFrame:
    """Return texts similar to the center of any of their cells, with the smallest such center."""

    def filter_similar_to_center(block: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        overlaps = _count_shared_shingles(
            block["text"].combine_chunks(), settings.shingle_words
        )
        similarities = overlaps[0] / (
            overlaps[0, 0] + overlaps.diagonal() - overlaps[0]
        )
        return block.select(["node", "centre", "copies"]).filter(
            similarities >= clique_threshold
        )

    sized_cells = _with_cell_totals(
        hot_cells, blocks=_block_count("true", settings), centre="min(node)"
    )
    block_expr = "array(pmod(xxhash64(node), blocks))"
    members = project(
        bodies.join(sized_cells.hint("shuffle_hash"), ["node", "text_hash"]),
        *("anchor", "node", "centre", "copies", "text"),
        block=f"explode(if(node = centre, sequence(0, blocks - 1), {block_expr}))",
    )
    blocks = members.groupBy("anchor", "block")
    matches = blocks.applyInArrow(
        filter_similar_to_center, "node long, centre long, copies long"
    )
    return aggregate(matches, ["node"], centre="min(centre)", copies="min(copies)")


def _tiles(members: DataFrame, bodies: DataFrame) -> DataFrame:
    """Join cell members to their texts and replicate each to every tile of its block.

    Members of the cell's clique (``settled``) fill the last blocks, which are never paired together.
    """
    block_expr = "pmod(xxhash64(node), if(settled, settled_blocks, blocks))"
    replicated = with_columns(
        bodies.join(members.hint("shuffle_hash"), ["node", "text_hash"]),
        block=f"{block_expr} + if(settled, blocks, 0)",
        partner="explode(sequence(0, blocks - 1 + if(settled, 0, settled_blocks)))",
    )
    return project(
        replicated,
        *("anchor", "node", "circle", "block", "copies", "bands", "cell_bands", "text"),
        low="least(block, partner)",
        high="greatest(block, partner)",
    )


def _find_isolated_texts(bodies: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return texts with too many unique shingles to be linked to any other input text."""

    def get_distinct_shingles(texts: list[str]) -> pa.Array:
        shingles = hash_whitespace_words(texts).shingles(settings.shingle_words)
        shingle_sets = [
            np.unique(shingles.of(i).view(np.int64)) for i in range(len(texts))
        ]
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    shingles_col = text_udf(lambda: get_distinct_shingles, "array<long>")("text").alias(
        "listed"
    )
    # No array is empty. A plain explode would make Spark check for that, running the UDF twice.
    exploded = bodies.select("node", shingles_col).selectExpr(
        "node", "size(listed) AS size", "explode_outer(listed) AS shingle"
    )
    shingle_counts = aggregate(
        exploded, ["shingle"], texts="count(*)", node="min(node)", size="min(size)"
    )
    # A text's similarity to any other is at most the fraction of its shingles found in other texts.
    upper_bounds = aggregate(
        shingle_counts.where("texts = 1"),
        ["node"],
        most="(min(size) - count(*)) / min(size)",
    )
    return upper_bounds.where(f"most < {settings.threshold}D")


def _verify_tile(settings: JaccardSettings, tile: pa.Table) -> pa.Table:
    """Return a spanning edge and the linked document count for each linked text in a tile."""
    tile = tile.sort_by("node")
    left, right = _find_candidate_pairs(tile)
    if len(left):
        overlaps = _count_shared_shingles(
            tile["text"].combine_chunks(), settings.shingle_words
        )
        intersections = overlaps[left, right]
        sizes = overlaps.diagonal()
        is_match = (
            intersections / (sizes[left] + sizes[right] - intersections)
            >= settings.threshold
        )
        left, right = left[is_match], right[is_match]

    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    link_counts = np.bincount(src, tile["copies"].to_numpy()[dst], len(tile)).astype(
        np.int64
    )
    roots = np.arange(len(tile))
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    edges = pa.table(
        {"node": tile["node"], "other": tile["node"].take(roots), "links": link_counts}
    )
    return edges.filter(link_counts > 0)


def _find_candidate_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return row index pairs from the tile's two blocks whose first common bucket is in its cell.

    Pairs within the same clique are excluded.
    """
    bands = to_matrix(tile["bands"])
    cell_bands = tile["cell_bands"].combine_chunks()
    in_cell = np.zeros(bands.shape, bool)
    in_cell[
        pc.list_parent_indices(cell_bands).to_numpy(), cell_bands.flatten().to_numpy()
    ] = True

    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    blocks = tile["block"].to_numpy()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    band_matches = bands[left, None] == bands[None, right]
    is_candidate = (
        band_matches.any(axis=2) & in_cell[left[:, None], band_matches.argmax(axis=2)]
    )
    clique_ids = tile["circle"].to_numpy()
    is_candidate &= clique_ids[left, None] != clique_ids[None, right]
    left_idx, right_idx = np.nonzero(
        np.triu(is_candidate, 1) if low == high else is_candidate
    )
    return left[left_idx], right[right_idx]


def _count_shared_shingles(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Return pairwise shingle set intersection sizes, with each text's set size on the diagonal."""
    batches = [
        (row_slice.start, hash_whitespace_words(batch).shingles(shingle_words))
        for row_slice, batch in iter_text_slices(texts)
    ]
    text_ids = np.concatenate([start + shingles.owners for start, shingles in batches])
    hashes = np.concatenate([shingles.values for _, shingles in batches])
    order = np.argsort(hashes, kind="stable")
    text_ids, hashes = text_ids[order], hashes[order]

    is_run_start = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    is_distinct = is_run_start | (np.diff(text_ids, prepend=-1) != 0)
    text_ids = text_ids[is_distinct]
    is_run_start = is_run_start[is_distinct]
    sizes = np.bincount(text_ids, minlength=len(texts))

    # A shingle found in only one text is in no intersection, so it needs no column.
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    text_ids = text_ids[is_shared]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    chunks, columns = np.divmod(columns, _MATMUL_CHUNK_COLUMNS)
    overlaps = np.zeros((len(texts), len(texts)))
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(chunks, prepend=-1)), len(chunks)]
    ):
        incidence = np.zeros((len(texts), columns[stop - 1] + 1), np.float32)
        incidence[text_ids[start:stop], columns[start:stop]] = 1
        overlaps += incidence @ incidence.T
    np.fill_diagonal(overlaps, sizes)
    return overlaps
