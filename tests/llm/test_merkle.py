"""Test manifests and inclusion proofs against a full Merkle tree built in pure Python."""

from hashlib import sha256
from pathlib import Path

import pytest

from shiftsignal.functions.frames import with_columns
from shiftsignal.llm import merkle, queries
from shiftsignal.llm.merkle import ManifestSettings
from tests.builders import make_df, values
from tests.llm.corpus import add_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256_hex(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def hash_leaf(row):
    return sha256_hex(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
    )


def build_merkle_tree(nodes, fanout):
    """Return the root hash and each node's proof: its left and right siblings at every level."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for proof, position in zip(proofs, positions):
            group, offset = groups[position // fanout], position % fanout
            proof.append(("".join(group[:offset]), "".join(group[offset + 1 :])))
        nodes, positions = [sha256_hex(*group) for group in groups], [
            position // fanout for position in positions
        ]
    return nodes[0], proofs


def build_reference_manifest(rows, fanout=8):
    """Return the root hash and a (row, shard root, proof) tuple for each row."""
    langs = sorted({row[2] for row in rows}, key=lambda lang: (lang is not None, lang))
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], hash_leaf(row))
    )
    shards = [[row for row in sorted_rows if row[2] == lang] for lang in langs]
    trees = [
        build_merkle_tree([hash_leaf(row) for row in shard], fanout) for shard in shards
    ]
    root, shard_proofs = build_merkle_tree(
        [shard_root for shard_root, _ in trees], fanout
    )
    return root, [
        (row, shard_root, proof + shard_proof)
        for shard, (shard_root, proofs), shard_proof in zip(shards, trees, shard_proofs)
        for row, proof in zip(shard, proofs)
    ]


def compute_reference_audit(rows, transform):
    """Return the expected ``manifest_audit`` output for a copy with ``transform`` applied per row."""
    root, entries = build_reference_manifest(rows)
    audit = []
    for row, shard_root, proof in entries:
        node = hash_leaf(transform(row))
        for left, right in proof:
            node = sha256_hex(left, node, right)
        siblings_hash = sha256_hex(*(left + right for left, right in proof))
        audit.append(
            (
                row[0],
                hash_leaf(row),
                shard_root,
                root,
                siblings_hash,
                node,
                node == root,
            )
        )
    return sorted(audit)


def make_sharded_rows(*sizes):
    langs = [f"l{n}" for n, size in enumerate(sizes) for _ in range(size)]
    return [
        (n * 7919 % 10_007, "web", lang, 4, f"t{n}") for n, lang in enumerate(langs)
    ]


def assert_proofs(proofs_df, expected_entries):
    actual = [
        (*row[:3], [tuple(step) for step in row.proof]) for row in proofs_df.collect()
    ]
    expected = [
        (row[0], hash_leaf(row), shard_root, proof)
        for row, shard_root, proof in expected_entries
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize(
    ("settings", "sizes"),
    [
        (ManifestSettings(), (1, 2, 8, 9, 64, 65, 512, 513, 1025)),
        (ManifestSettings(fanout=2, stride=2), range(1, 19)),
        (ManifestSettings(fanout=3, stride=1), (10,)),
        (ManifestSettings(), (1,)),
    ],
)
def test_proofs_match_reference_tree(spark, settings, sizes):
    rows = make_sharded_rows(*sizes)
    manifest = merkle.build_manifest(
        make_df(spark, DOCUMENT_SCHEMA, rows), settings=settings
    )
    root, entries = build_reference_manifest(rows, settings.fanout)
    assert manifest.root == root
    assert_proofs(manifest.proofs(), entries)


def test_stores_only_strided_levels_and_serves_proofs_after_reopening(spark, tmp_path):
    rows = make_sharded_rows(70, 3)
    path = str(tmp_path / "manifest")
    settings = ManifestSettings(fanout=2, stride=3)
    merkle.build_manifest(make_df(spark, DOCUMENT_SCHEMA, rows), path, settings)
    level_counts = values(spark.read.parquet(f"{path}/shards").groupBy("level").count())
    assert level_counts == [(0, 73), (3, 10), (6, 3), (9, 2)]

    files = set(Path(path).rglob("*"))
    reopened = merkle.Manifest(spark, path)
    requested_ids = [rows[5][0], rows[71][0], -1]
    proofs_df = reopened.proofs(
        make_df(spark, "doc_id long", [(doc_id,) for doc_id in requested_ids * 2])
    )
    assert_proofs(
        proofs_df,
        [
            entry
            for entry in build_reference_manifest(rows, 2)[1]
            if entry[0][0] in requested_ids
        ],
    )
    assert (
        values(proofs_df, merkle.root_from_proof("leaf", "proof"))
        == [(reopened.root,)] * 2
    )
    assert reopened.settings == settings and set(Path(path).rglob("*")) == files


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    rows = [
        (None,) * 5,
        (None, "", "", 0, ""),
        (None, "a", "", None, "-"),
        (1, "-", None, 1, "é"),
    ]
    rows += [
        (2, "a", "\uffff", 1, "x"),
        (3, "a", "\U0001f600", -1, "long " * 1_000_000),
    ]
    rows += [(4, "a", "en", 1, "tie"), (4, "a", "en", 1, "other")]
    rows += [(5, "a", "en", 1, "same")] * 20
    docs = add_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows),
        "tree",
        "digest",
        "place",
        "leaf",
        "proof",
    )
    manifest = merkle.build_manifest(docs)
    verified_df = manifest.verify(docs).where("verified")
    assert_proofs(verified_df, build_reference_manifest(rows)[1])


def test_detects_changed_missing_and_added_rows(spark):
    rows = [(n, "web", "en", 1, "Text") for n in range(5)]
    manifest = merkle.build_manifest(make_df(spark, DOCUMENT_SCHEMA, rows))
    # Simulate tampering: change one text, move one row to another shard, delete one and add one.
    tampered = [
        *rows[:2],
        (2, "web", "en", 1, "text"),
        (3, "web", "de", 1, "Text"),
        (9, *rows[0][1:]),
    ]
    tampered = make_df(spark, DOCUMENT_SCHEMA, tampered)
    assert values(
        manifest.verify(tampered), "doc_id", "verified", "folded_root IS NULL"
    ) == [
        (0, True, False),
        (1, True, False),
        (2, False, False),
        (3, False, False),
        (4, False, True),
    ]
    assert values(manifest.unlisted(tampered), "doc_id") == [(2,), (3,), (9,)]


def test_manifest_audit_matches_reference_implementation(spark, data_root):
    docs = queries.read_table(spark, str(data_root / "sf0.01"), "documents")
    tampered_df = docs.withColumn("n_chars", docs.n_chars + docs.doc_id % 2)
    rows = values(docs, *ManifestSettings().fields)
    expected = compute_reference_audit(
        rows, lambda row: (*row[:3], row[3] + row[0] % 2, row[4])
    )
    assert values(queries.manifest_audit(docs, tampered_df)) == expected


def test_empty_input_has_no_root_and_oversized_blocks_are_rejected(spark):
    empty_df = make_df(spark, DOCUMENT_SCHEMA, [])
    manifest = merkle.build_manifest(empty_df)
    assert manifest.root is None and values(manifest.verify(empty_df)) == []
    with pytest.raises(ValueError):
        ManifestSettings(stride=5)


def test_manifest_diff_reports_added_removed_and_changed_documents(spark):
    small_block_settings = ManifestSettings(fanout=2, stride=3)

    def make_manifest(rows):
        return merkle.build_manifest(
            make_df(spark, DOCUMENT_SCHEMA, rows), settings=small_block_settings
        )

    def make_row(doc_id, lang="aa", text="same"):
        return doc_id, "site", lang, 4, text

    unchanged_rows = [make_row(n) for n in range(40) if n not in (3, 30, 35)] + [
        make_row(90, None),
        make_row(None, "bb"),
    ]
    before = make_manifest(
        [*unchanged_rows, make_row(3), make_row(30), make_row(35), make_row(None, "bb")]
    )
    after = make_manifest(
        [
            *unchanged_rows,
            make_row(3, text=None),
            make_row(35, "cc"),
            make_row(39),
            make_row(50),
        ]
    )
    assert values(after.changes_since(before)) == [
        (None, 0, 1, "removed"),
        (3, 1, 1, "changed"),
        (30, 0, 1, "removed"),
        (35, 1, 1, "changed"),
        (39, 1, 0, "added"),
        (50, 1, 0, "added"),
    ]
    assert values(after.changes_since(after)) == []
    assert values(
        after.changes_since(make_manifest([])), "sum(gained)", "sum(lost)"
    ) == [(43, 0)]
    with pytest.raises(ValueError, match="same settings"):
        after.changes_since(merkle.build_manifest(make_df(spark, DOCUMENT_SCHEMA, [])))


def test_verifies_documents_using_only_proofs_and_root(spark):
    # Simulated forgeries. One is a second-preimage attack through a real document whose text
    # is the forged row's leaf hash.
    forged_row = (77, "web", "l0", 4, "forged")
    carrier_row = (None, None, None, None, hash_leaf(forged_row))
    root, entries = build_reference_manifest(
        [*make_sharded_rows(20, 1), carrier_row, (5, "", "l1", 0, "long " * 10**6)]
    )
    proofs = {row: proof for row, _, proof in entries}
    valid_row, proof = entries[3][0], entries[3][2]
    forged_proof = [("----64:", ""), *proofs[carrier_row]]
    rejected = [
        (*forged_row, forged_proof),
        (*forged_row, proof),
        (*valid_row, proof[:-1]),
    ]
    rejected += [
        (*valid_row, None),
        (*valid_row, []),
        (*valid_row, [None]),
        (*valid_row, [(None, "")]),
    ]
    accepted = [(*row, proof) for row, proof in proofs.items()] * 2

    schema = f"{DOCUMENT_SCHEMA}, proof array<struct<before: string, after: string>>"
    for rows, is_valid in ((accepted, True), (rejected, False)):
        input_df = add_conflicting_columns(
            make_df(spark, schema, rows), "verified", "step", "node"
        )
        assert values(merkle.verify_proofs(input_df, root), "verified") == [
            (is_valid,)
        ] * len(rows)
        assert merkle.verify_proofs(input_df, None).where("verified").isEmpty()
    unvalidated_root_expr = merkle.root_from_proof(ManifestSettings().leaf, "proof")
    assert values(make_df(spark, schema, rejected[:1]), unvalidated_root_expr) == [
        (root,)
    ]
    assert values(merkle.verify_proofs(make_df(spark, schema, []), root)) == []


def test_locates_corrupted_manifest_blocks(spark, tmp_path):
    settings = ManifestSettings(fanout=2, stride=3)
    path = tmp_path / "manifest"
    manifest = merkle.build_manifest(
        make_df(spark, DOCUMENT_SCHEMA, make_sharded_rows(30, 1)), str(path), settings
    )
    assert values(manifest.damaged_blocks()) == []

    # Corrupt a copy: overwrite one leaf, drop one block and replace the root.
    corrupted_path = tmp_path / "copy"
    for directory in (*path.glob("*/level=*"), path / "summary"):
        df = spark.read.parquet(str(directory))
        relative_path = directory.relative_to(path).as_posix()
        if relative_path == "shards/level=0":
            df = with_columns(
                df.where("place < 24"), digest="if(place = 9, 'x', digest)"
            )
        elif relative_path == "summary":
            df = with_columns(df, root="'x'")
        df.write.parquet(str(corrupted_path / relative_path))
    assert values(merkle.Manifest(spark, str(corrupted_path)).damaged_blocks()) == [
        ("shards", 0, "=l0", 1),
        ("shards", 0, "=l0", 3),
        ("top", 3, "", 0),
    ]
