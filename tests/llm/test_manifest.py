import hashlib
import zlib
from itertools import groupby

import pytest

from assayer.llm.jobs import manifest_proofs
from assayer.llm.manifest import DOCUMENT_FIELDS, MerkleManifest, proof_digest
from tests.llm.corpus import EDGE_CASE_ROWS, lowercase_ascii
from tests.support import assert_rows_equal, frame, nulls_first, read_rows, records

DOCUMENTS_SCHEMA = (
    "doc_id bigint, source string, lang string, n_chars bigint, text string"
)


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes: list[str], fanout: int) -> tuple[str, list[list]]:
    """Return the root hash and each leaf's proof: its left and right siblings at every level."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for pos, proof in zip(positions, proofs):
            start = pos - pos % fanout
            proof.append(
                ("".join(nodes[start:pos]), "".join(nodes[pos + 1 : start + fanout]))
            )
        positions = [pos // fanout for pos in positions]
        nodes = [
            digest(*nodes[start : start + fanout])
            for start in range(0, len(nodes), fanout)
        ]
    return nodes[0], proofs


def reference_manifest(rows: list[tuple], fanout: int = 8):
    """Yield each row, its proof and its manifest entry (id, leaf, subroot, root, proof digest)."""
    sorted_rows = sorted(
        rows, key=lambda row: nulls_first([row[2], row[0], compute_leaf_hash(row)])
    )
    groups = [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[2])]
    trees = [
        reference_merkle_tree([compute_leaf_hash(row) for row in group], fanout)
        for group in groups
    ]
    root, upper_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fanout
    )
    for group, (subroot, proofs), upper_proof in zip(groups, trees, upper_proofs):
        for row, lower_proof in zip(group, proofs):
            yield row, lower_proof + upper_proof, (
                row[0],
                compute_leaf_hash(row),
                subroot,
                root,
                digest(*map("".join, lower_proof + upper_proof)),
            )


def test_job_matches_reference(spark, data_root):
    rows = [
        tuple(row[name] for name in DOCUMENT_FIELDS)
        for row in read_rows(data_root / "sf0.1", "documents")
    ]
    expected = []
    for row, proof, entry in reference_manifest(rows):
        tampered = zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[4] is not None
        node = compute_leaf_hash(
            (*row[:4], lowercase_ascii(row[4])) if tampered else row
        )
        for left, right in proof:
            node = digest(left, node, right)
        expected.append((*entry, node, node == entry[3]))
    assert {row[-1] for row in expected} == {True, False}
    assert_rows_equal(manifest_proofs(spark, str(data_root / "sf0.1")), expected)


@pytest.mark.parametrize(("fanout", "local_levels"), [(8, 1), (3, 2), (2, 1)])
def test_builds_incomplete_trees_of_edge_case_rows_in_multiple_rounds_without_broadcast(
    spark, monkeypatch, fanout, local_levels
):
    monkeypatch.setattr("assayer.llm.layout.MAX_BROADCAST_BYTES", -1)
    sizes = {
        None: 2,
        "": 1,
        "Z": 8,
        "a": 9,
        "é": 64,
        "～": 65,
        "😀": 513,
        **{f"l{n}": n for n in range(1, 12)},
    }
    rows = [
        (-n, None, lang, n, f"Text {n}")
        for lang, size in sizes.items()
        for n in range(size)
    ]
    rows += [(doc_id, "-", "odd", None, text) for doc_id, text in EDGE_CASE_ROWS] + [
        (1, "s", "copies", 1, "x")
    ] * 300
    docs = frame(
        spark,
        [(*row, "mine", "mine") for row in rows],
        f"{DOCUMENTS_SCHEMA}, leaf string, tree string",
    )
    verified_df = MerkleManifest.build(
        docs, keep=["leaf", "tree"], fanout=fanout, local_levels=local_levels
    ).verify()
    expected = [
        (*entry, "mine", True) for *_, entry in reference_manifest(rows, fanout)
    ]
    assert_rows_equal(
        verified_df.select(
            "doc_id", "leaf", "subroot", "root", proof_digest(), "tree", "verified"
        ),
        expected,
    )


def test_persisted_manifest_detects_changes(spark, tmp_path):
    rows = [(doc_id, "web", "en", 1, "a") for doc_id in (1, 2, 3, None)]
    MerkleManifest.build(frame(spark, rows, DOCUMENTS_SCHEMA)).entries.write.parquet(
        f"{tmp_path}/manifest"
    )
    updated_df = frame(
        spark,
        [
            rows[0],
            rows[0],
            (2, "web", "en", 1, "A"),
            rows[2],
            (4, None, None, None, None),
        ],
        DOCUMENTS_SCHEMA,
    )
    diff_df = MerkleManifest(spark.read.parquet(f"{tmp_path}/manifest")).differences(
        updated_df
    )
    assert_rows_equal(
        diff_df, [(1, "added"), (2, "altered"), (None, "removed"), (4, "added")]
    )


@pytest.mark.parametrize("broadcast_bytes", [-1, 1 << 20])
def test_manifest_matches_reference_after_upserts_and_deletes(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("assayer.llm.layout.MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [(n, "web", ["en", None][n % 2], 1, f"Text {n}") for n in range(90)] + [
        (7, "web", "en", 1, "copy")
    ] * 45
    rows += [(None, None, "en", None, None), (100, "web", "only", 0, "")]
    upsert_rows = [
        (4, "web", "de", 1, "moved"),
        (5, "web", None, 1, "back"),
        *[(-1, None, "en", None, None)] * 2,
    ]
    deletes_df = frame(spark, [[5], [100], [100], [None], [999]], "doc_id bigint")
    manifest = MerkleManifest.build(frame(spark, rows, DOCUMENTS_SCHEMA), fanout=3)
    revised_df = manifest.revised(
        frame(spark, upsert_rows, DOCUMENTS_SCHEMA), deletes_df
    ).entries
    current_rows = [
        row for row in rows if row[0] not in (4, 5, 100, None)
    ] + upsert_rows
    expected = [
        (*entry, row[2]) for row, _, entry in reference_manifest(current_rows, fanout=3)
    ]
    assert_rows_equal(
        revised_df.select("doc_id", "leaf", "subroot", "root", proof_digest(), "lang"),
        expected,
    )


def test_audit_verifies_against_root_and_rejects_forged_entries(spark):
    # Synthetic forged row and entries. The text of the last genuine document is the forged row's leaf hash.
    forged_row = (9, "web", "en", 1, "forged")
    rows = [
        (1, "web", "en", 1, "a"),
        *[(2, None, "en", None, None)] * 2,
        (3, None, "en", None, compute_leaf_hash(forged_row)),
    ]
    manifest = MerkleManifest.build(frame(spark, rows, DOCUMENTS_SCHEMA))
    root = manifest.root()
    entries = sorted(records(manifest.entries), key=lambda entry: entry["doc_id"])
    forged_proof_step = {"left": ["1:3-2:en-64:"], "right": []}
    entries += [
        entries[0],
        entries[3]
        | {
            "doc_id": 9,
            "leaf": compute_leaf_hash(forged_row),
            "proof": [forged_proof_step, *entries[3]["proof"]],
        },
    ]
    tampered_manifest = MerkleManifest(
        frame(spark, entries, manifest.entries.schema.toNullable().toDDL())
    )
    assert tampered_manifest.verify().filter("verified").count() == 6
    shard_df = frame(
        spark,
        [rows[0], *rows, forged_row, (None, "web", "en", 1, "unlisted")],
        DOCUMENTS_SCHEMA,
    )
    expected = [
        (1, 2, False),
        (2, 2, True),
        (3, 1, True),
        (9, 1, False),
        (None, 1, False),
    ]
    assert_rows_equal(tampered_manifest.audit(shard_df, root).drop("leaf"), expected)
    assert (
        tampered_manifest.audit(shard_df, digest("another root"))
        .filter("verified")
        .isEmpty()
    )
    assert tampered_manifest.audit(shard_df.limit(0), root).isEmpty()


@pytest.mark.parametrize("rows", [[], [(None,) * 5]])
def test_root_is_none_for_empty_input_and_leaf_hash_for_single_row(spark, rows):
    assert MerkleManifest.build(frame(spark, rows, DOCUMENTS_SCHEMA)).root() == (
        digest("-----") if rows else None
    )
