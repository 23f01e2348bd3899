"""Merkle manifest of a corpus, with a single root hash and an inclusion proof for each document.

A document's *leaf* is the SHA-256 of its fields. Within a shard, leaves are sorted by ``doc_id``,
and groups of ``fanout`` nodes are hashed into parents until only the shard's *subroot* remains. The
subroots are hashed into the *root* the same way. A *proof* lists the siblings on a leaf's path.

Only every ``stride``-th level is stored. The nodes under one node of the next stored level form a
*block*. To generate proofs, a task collects a block into one row, recomputes the intermediate
levels, extracts each member's siblings, and discards those levels. Blocks are processed top-down,
and the parent's proof is joined per block, not per member, so per-document proofs are not shuffled.

Text is hashed before any shuffle. Leaves are indexed by sorted range and blocks have a fixed size,
so no task holds a whole shard. A manifest is a directory of Parquet tables::

    shards/level=0, shards/level=3, ...   stored levels of the per-shard trees
    top/level=0, top/level=3, ...         stored levels of the tree over the subroots
    summary                               root hash and settings; written last
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shiftsignal.functions.frames import aggregate, with_columns, project, union_all
from shiftsignal.functions.joins import lookup_join, merge_join
from shiftsignal.functions.ranks import with_group_positions
from shiftsignal.functions.text import literal, quoted
from shiftsignal.llm.lambdas import let, named_struct
from shiftsignal.sources.scratch import materialize, new_scratch_path

_DIGEST_CHARS = 64

# Bounds row size: a block and its members' proof steps must fit in a single row.
_MAX_BLOCK_SIZE = 4096

# Stored node schema: tree key, node count at this level of the tree, position and digest.
_NODE_COLUMNS = ["tree", "width", "place", "digest"]

# A proof has one step per level: the concatenated sibling digests before and after the node.
_EMPTY_PROOF = "CAST(array() AS array<struct<before: string, after: string>>)"


@dataclass(frozen=True)
class ManifestSettings:
    """Configuration for a manifest's hashed columns and tree layout.

    Attributes:
        fields: Columns included in the leaf hash, each cast to string.
        shard_by: Column to shard by. Each distinct value gets its own tree.
        fanout: Number of child nodes hashed into each parent.
        stride: Interval between stored levels. Does not affect the root or the proofs.
    """

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    shard_by: str = "lang"
    fanout: int = 8
    stride: int = 3

    def __post_init__(self):
        if self.fanout < 2 or self.stride < 1 or self.block > _MAX_BLOCK_SIZE:
            raise ValueError(
                f"A block of fanout ** stride nodes must have 2 to {_MAX_BLOCK_SIZE}."
            )

    @property
    def block(self) -> int:
        """Block size: the number of stored nodes under one node of the next stored level."""
        return self.fanout**self.stride

    @property
    def leaf(self) -> str:
        """SQL for a row's leaf hash. Fields are prefixed with their byte length to be unambiguous."""
        string_exprs = (f"string({quoted(field)})" for field in self.fields)
        prefixed = (
            f"coalesce(octet_length({expr}) || ':' || {expr}, '-')"
            for expr in string_exprs
        )
        return f"sha2(concat({', '.join(prefixed)}), 256)"


def root_from_proof(leaf: str, proof: str) -> str:
    """Return SQL that computes the root hash from a leaf and its proof; null if either is null."""
    parent_hash = "sha2(step.before || node || step.after, 256)"
    return f"aggregate({proof}, {leaf}, (node, step) -> {parent_hash})"


def verify_proofs(
    docs: DataFrame, root: str | None, settings: ManifestSettings = ManifestSettings()
) -> DataFrame:
    """Add or replace ``verified``, which is true if the row and its ``proof`` hash to ``root``.

    Intended for consumers who receive part of a corpus with proofs and trust only the published
    root. Requires no manifest or shuffle, and supports streaming DataFrames. Each row is verified
    independently, including duplicates. A null proof, step or root fails verification.

    Proofs are untrusted input: each step must consist of at most ``fanout - 1`` complete digests.
    Otherwise a document containing a digest could pose as an ancestor of any row with that leaf.
    """
    digests_regex = literal(f"\\A(?:[0-9a-f]{{{_DIGEST_CHARS}}})*+\\z")
    is_valid_step = f"""step.before RLIKE {digests_regex} AND step.after RLIKE {digests_regex}
        AND length(step.before) + length(step.after) < {settings.fanout * _DIGEST_CHARS}"""
    matches_root = f"{root_from_proof(settings.leaf, 'proof')} = {literal(root or '')}"
    verified = (
        f"coalesce(forall(proof, step -> {is_valid_step}) AND {matches_root}, false)"
    )
    return with_columns(docs, verified=verified)


def build_manifest(
    docs: DataFrame,
    path: str | None = None,
    settings: ManifestSettings = ManifestSettings(),
) -> "Manifest":
    """Write a manifest of all rows to a new directory, by default a session-scoped scratch path.

    Every row becomes a leaf, including duplicates. Null and empty fields hash differently. Null ids
    and the null shard sort first, and rows with the same id are ordered by leaf hash. Shards are
    ordered by their UTF-8 bytes. A single node is the root of its tree, and an empty table has no
    root. Columns other than ``doc_id`` and those named in the settings are ignored.
    """
    path = path or new_scratch_path(docs.sparkSession)
    hashed = project(
        docs,
        "doc_id",
        tree=f"coalesce('=' || string({quoted(settings.shard_by)}), '')",
        digest=settings.leaf,
        # Tiebreaker so that even exact duplicates can be split across ranges.
        arrival="monotonically_increasing_id()",
    )
    leaves = with_group_positions(
        materialize(hashed), ["tree"], ["doc_id", "digest", "arrival"]
    )
    shard_levels = _write_tree_levels(leaves, ["doc_id"], f"{path}/shards", settings)
    subroots = project(shard_levels[-1], "digest", shard="tree", tree="''")
    top_levels = _write_tree_levels(
        with_group_positions(subroots, ["tree"], ["shard"]),
        ["shard"],
        f"{path}/top",
        settings,
    )
    summary = aggregate(
        top_levels[-1],
        [],
        root="max(digest)",
        shard_levels=str(len(shard_levels)),
        top_levels=str(len(top_levels)),
        fields=f"array({', '.join(map(literal, settings.fields))})",
        shard_by=literal(settings.shard_by),
        fanout=str(settings.fanout),
        stride=str(settings.stride),
    )
    summary.write.parquet(f"{path}/summary")
    return Manifest(docs.sparkSession, path)


class Manifest:
    """Reader for a manifest written by ``build_manifest``, exposing ``root`` and ``settings``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        summary = spark.read.parquet(f"{path}/summary").first()
        self.root: str | None = summary.root
        self.settings = ManifestSettings(
            tuple(summary.fields), summary.shard_by, summary.fanout, summary.stride
        )
        self._level_counts = {"shards": summary.shard_levels, "top": summary.top_levels}

    def proofs(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``subroot`` and ``proof`` for all leaves, or for ``doc_ids``.

        At the leaf level, only blocks containing a requested leaf are rehashed.
        """
        leaves = self._stored("shards", 0)
        if doc_ids is None:
            return self._prove(leaves, [])
        block_keys = ["tree", "block"]
        leaves = with_columns(leaves, block=f"place DIV {self.settings.block}")
        ids = doc_ids.select("doc_id")
        blocks = leaves.join(ids, "doc_id", "semi").select(*block_keys).distinct()
        return self._prove(leaves.join(blocks, block_keys, "semi"), []).join(
            ids, "doc_id", "semi"
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify a copy of the corpus, returning all ``proofs`` with two additional columns.

        ``folded_root`` is the root computed from the proof and the copy's row with that id, and
        ``verified`` is true if it equals the manifest root. For duplicate ids, an unmodified row is
        preferred, then the one with the smallest leaf hash. If the id is missing, ``folded_root``
        is null and verification fails; a null id only matches unmodified rows. See ``unlisted``.
        """
        hashed = materialize(project(docs, "doc_id", digest=self.settings.leaf))
        digests = project(hashed, "digest", intact="true").distinct()
        min_digest_by_id = aggregate(hashed, ["doc_id"], namesake="min(digest)")
        leaves = merge_join(self._stored("shards", 0), digests, ["digest"], "left")
        leaves = merge_join(leaves, min_digest_by_id, ["doc_id"], "left")
        proofs = self._prove(
            with_columns(leaves, shown="if(intact, digest, namesake)"), ["shown"]
        )
        with_roots = with_columns(
            proofs, folded_root=root_from_proof("shown", "proof")
        ).drop("shown")
        return with_columns(
            with_roots, verified=f"folded_root <=> {literal(self.root or '')}"
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``leaf`` for rows added or changed since the manifest was built."""
        hashed = project(docs, "doc_id", digest=self.settings.leaf)
        unmatched = merge_join(hashed, self._stored("shards", 0), ["digest"], "anti")
        return project(unmatched, "doc_id", leaf="digest")

    def changes_since(self, previous: "Manifest") -> DataFrame:
        """Return each ``doc_id`` whose rows differ from a previous manifest, without reading text.

        ``gained`` and ``lost`` are row counts. ``change`` is ``added`` or ``removed`` if only one
        is positive, otherwise ``changed``. Null is treated as a regular id. Blocks with the same
        position and digest in both manifests are skipped, so a few edits shuffle only a few blocks.
        """
        if self.settings != previous.settings:
            raise ValueError("Only manifests with the same settings can be compared.")
        new = with_columns(self._leaves_unmatched_in(previous), sign="1")
        old = with_columns(previous._leaves_unmatched_in(self), sign="-1")
        deltas = aggregate(new.unionByName(old), ["doc_id", "digest"], net="sum(sign)")
        counts = {"gained": "sum(greatest(net, 0))", "lost": "sum(greatest(-net, 0))"}
        change = "CASE WHEN lost = 0 THEN 'added' WHEN gained = 0 THEN 'removed' ELSE 'changed' END"
        return with_columns(
            aggregate(deltas.where("net != 0"), ["doc_id"], **counts), change=change
        )

    def damaged_blocks(self) -> DataFrame:
        """Return the manifest blocks whose hash no longer matches their stored parent node.

        This distinguishes missing or corrupt manifest files from changes to the corpus. Blocks are
        identified by ``forest``, ``level``, ``tree`` and ``place``; an intact manifest returns none.
        A subroot that differs between the forests is reported at the last level of its shard.
        """
        mismatches = []
        for forest, num_levels in self._level_counts.items():
            for level_index in range(num_levels):
                actual, expected = self._link(forest, level_index)
                joined = merge_join(actual, expected, ["tree", "place"], "full")
                level = str(level_index * self.settings.stride)
                labeled = with_columns(joined, forest=literal(forest), level=level)
                mismatches.append(labeled.where("NOT digest <=> expected"))
        return union_all(
            df.select("forest", "level", "tree", "place") for df in mismatches
        )

    def _link(self, forest: str, level_index: int) -> tuple[DataFrame, DataFrame]:
        """Return the digests computed from a stored level and the ``expected`` parent digests."""
        nodes = self._stored(forest, level_index)
        if level_index + 1 < self._level_counts[forest]:
            digest = f"{_hash_subtree(self.settings)}.nodes[0]"
            nodes = with_columns(
                _group_into_blocks(nodes, [], self.settings), digest=digest
            )
            parents = project(
                self._stored(forest, level_index + 1),
                "tree",
                "place",
                expected="digest",
            )
        elif forest == "shards":
            parents = project(
                self._stored("top", 0), tree="shard", place="0L", expected="digest"
            )
        else:
            summary = self.spark.read.parquet(f"{self.path}/summary").where(
                "root IS NOT NULL"
            )
            parents = project(summary, tree="''", place="0L", expected="root")
        return nodes.select("tree", "place", "digest"), parents

    def _leaves_unmatched_in(self, other: "Manifest") -> DataFrame:
        nodes = self._stored("shards", 1)
        other_nodes = other._stored("shards", 1)
        unmatched = merge_join(nodes, other_nodes, ["tree", "place", "digest"], "anti")
        blocks = materialize(project(unmatched, "tree", block="place"))
        leaves = with_columns(
            self._stored("shards", 0), block=f"place DIV {self.settings.block}"
        )
        return lookup_join(
            leaves,
            blocks,
            blocks.columns,
            "semi",
            spread_by=None,
            lookup_rows=blocks.count(),
        )

    def _stored(self, forest: str, level_index: int) -> DataFrame:
        return self.spark.read.parquet(
            _level_path(f"{self.path}/{forest}", level_index, self.settings)
        )

    def _prove(self, leaves: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
        """Generate proofs for complete blocks of leaves, preserving ``extra_cols``."""
        root = self._stored("top", self._level_counts["top"] - 1)
        root = project(root, "tree", "place", proof=_EMPTY_PROOF)
        subroots = self._descend("top", root, self._stored("top", 0), ["shard"])
        shard_proofs = project(
            subroots, "proof", tree="shard", place="0L", subroot="digest"
        )
        leaf_proofs = self._descend(
            "shards", shard_proofs, leaves, ["doc_id", *extra_cols]
        )
        return project(
            leaf_proofs, "doc_id", "digest AS leaf", "subroot", "proof", *extra_cols
        )

    def _descend(
        self,
        forest: str,
        proofs: DataFrame,
        leaves: DataFrame,
        extra_cols: Sequence[str],
    ) -> DataFrame:
        """Propagate proofs from a forest's roots through its stored levels down to ``leaves``."""
        for level_index in range(self._level_counts[forest] - 2, 0, -1):
            nodes = self._stored(forest, level_index)
            proofs = _propagate_proofs(proofs, nodes, [], self.settings).drop("digest")
        return _propagate_proofs(proofs, leaves, extra_cols, self.settings)


def _level_path(base_path: str, level_index: int, settings: ManifestSettings) -> str:
    return f"{base_path}/level={level_index * settings.stride}"


def _write_tree_levels(
    leaves: DataFrame,
    extra_cols: Sequence[str],
    base_path: str,
    settings: ManifestSettings,
) -> list[DataFrame]:
    """Write the leaves of each tree and every ``stride``-th level up to the roots.

    The last level has one node per tree: the roots of shorter trees are carried up unchanged.
    """
    nodes = with_columns(leaves, width="group_size").select(*_NODE_COLUMNS, *extra_cols)
    levels = []
    while len(levels) < 2 or not levels[-1].where("width > 1").isEmpty():
        path = _level_path(base_path, len(levels), settings)
        nodes.write.parquet(path)
        levels.append(nodes.sparkSession.read.schema(nodes.schema).parquet(path))
        nodes = project(
            _group_into_blocks(levels[-1], [], settings),
            "tree",
            width=f"(width + {settings.block - 1}) DIV {settings.block}",
            place="place",
            digest=f"{_hash_subtree(settings)}.nodes[0]",
        )
    return levels


def _group_into_blocks(
    nodes: DataFrame, extra_cols: Sequence[str], settings: ManifestSettings
) -> DataFrame:
    """Return one row per block, with its sorted ``members`` and its parent's ``place``."""
    member = f"struct({', '.join(['place', 'digest', *extra_cols])})"
    keyed = project(
        nodes, "tree", "width", member=member, place=f"place DIV {settings.block}"
    )
    members = "sort_array(collect_list(member))"
    return aggregate(keyed, ["tree", "place"], width="max(width)", members=members)


def _hash_subtree(settings: ManifestSettings) -> str:
    """Return SQL that hashes a block's ``members`` into its top ``nodes`` and per-level ``runs``.

    A run is a concatenated sibling group. A single node is also hashed, unless it is the tree root.
    """
    run = f"array_join(slice(so_far.nodes, start, {settings.fanout}), '')"
    next_level = let(
        named_struct(
            {
                "nodes": "transform(texts, run -> sha2(run, 256))",
                "runs": "array_append(so_far.runs, texts)",
            }
        ),
        texts=f"transform(sequence(1, size(so_far.nodes), {settings.fanout}), start -> {run})",
    )
    is_root = f"width <= {settings.block} AND size(so_far.nodes) = 1"
    initial = named_struct(
        {"nodes": "members.digest", "runs": "CAST(array() AS array<array<string>>)"}
    )
    merge_fn = f"(so_far, level) -> if({is_root}, so_far, {next_level})"
    return f"aggregate(sequence(1, {settings.stride}), {initial}, {merge_fn})"


def _propagate_proofs(
    parents: DataFrame,
    nodes: DataFrame,
    extra_cols: Sequence[str],
    settings: ManifestSettings,
) -> DataFrame:
    """Add each node's ``proof``: its siblings within the block, followed by the parent's proof."""
    run = f"runs[int(ancestor DIV {settings.fanout})]"
    offset = f"int(ancestor % {settings.fanout}) * {_DIGEST_CHARS}"
    siblings = {
        "before": f"substring({run}, 1, {offset})",
        "after": f"substring({run}, {offset} + {_DIGEST_CHARS + 1})",
    }
    step = let(
        named_struct(siblings),
        ancestor=f"seat DIV int(power({settings.fanout}, level))",
    )
    member_fields = {
        name: f"member.{name}" for name in ("place", "digest", *extra_cols)
    }
    member = named_struct(
        member_fields | {"steps": f"transform(levels, (runs, level) -> {step})"}
    )
    members = let(
        f"transform(members, (member, seat) -> {member})",
        levels=f"{_hash_subtree(settings)}.runs",
    )
    blocks = merge_join(
        _group_into_blocks(nodes, extra_cols, settings), parents, ["tree", "place"]
    )
    parent_cols = [column for column in parents.columns if column != "place"]
    exploded = blocks.selectExpr(*parent_cols, f"inline({members})")
    return with_columns(exploded, proof="concat(steps, proof)").drop("steps")
