import hashlib
import zlib

import pytest

from cinescope.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(leaves):
    """Root and every leaf's proof as ``(left, right)`` by level, built level by level."""
    nodes, proofs, at = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place // 3 * 3
            proofs[i].append(("".join(nodes[first:place]), "".join(nodes[place + 1:first + 3])))
            at[i] = place // 3
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    ordered = {n: sorted(groups[n], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for n in names}
    trees = {n: tree([leaf(r) for r in ordered[n]]) for n in names}
    root, above = tree([trees[n][0] for n in names])
    return sorted((str(row[0]), leaf(row), trees[n][0], root, tuple(proof + up))
                  for n, up in zip(names, above) for row, proof in zip(ordered[n], trees[n][1]))


def found(frame):
    return sorted((str(r.doc_id), r.leaf, r.subroot, r.root, tuple((p.left, p.right) for p in r.proof)) for r in frame.collect())


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_trees_built_level_by_level(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "RUN", 3 ** levels)
    rows = [(i * 7 % 101, f"s{i % 5 if i % 2 else 0}", "en", 3, f"text {i}\nend") for i in range(101)]
    rows += [(500, None, None, None, None), (501, "", "é", 0, ""), (502, "é", "x", 1, "long " * 300_000), (None, "s1", "x", 1, "a"),
             (7, "s1", "en", 3, "again"), (7, "s1", "en", 3, "again")]
    assert found(manifest.build_manifest(spark.createDataFrame(rows, SCHEMA), COLUMNS)) == expected(rows)


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, None, None, None, "a")], SCHEMA)
    assert found(manifest.build_manifest(one, COLUMNS)) == expected([(1, None, None, None, "a")])
    assert manifest.build_manifest(one.limit(0), COLUMNS).collect() == []


def test_damaged_documents_are_told(spark, sf001):
    texts = {r.doc_id: tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select(*COLUMNS).collect()}
    want = {int(row[0]): row[1:] for row in expected(texts.values())}
    rows = manifest.document_proofs(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own, subroot, root, proof = want[r.doc_id]
        damaged = zlib.crc32(str(r.doc_id).encode()) % 2 == 0 and "\n" in texts[r.doc_id][4]
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (own, subroot, root, digest(*("".join(p) for p in proof)))
        assert r.verified == (not damaged) == (r.folded_root == root)
