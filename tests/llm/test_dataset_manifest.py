"""Manifests and proofs against a plain Python tree."""

import hashlib

import pytest

from flowlens.llm import dataset_manifest
from flowlens.llm.queries import audited_documents

COLUMNS = "doc_id long, source string, lang string, n_chars int, text string, copy string, leaf string, tree int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def row_leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def fold(nodes):
    """The root over some digests, and each one's siblings level by level."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        families = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for i, place in enumerate(at):
            family = families[place // 16]
            beside[i].append("".join(family[:place % 16] + family[place % 16 + 1:]))
            at[i] = place // 16
        nodes = [digest("".join(f)) for f in families]
    return nodes[0], beside


def expected(rows):
    """Per row, sorted: id, leaf, root of its source, root of all, digest of its proof."""
    order = lambda value: (value is not None, value.encode() if isinstance(value, str) else value or 0)
    trees = []
    for source in sorted({r[1] for r in rows}, key=order):
        own = sorted(((r[0], row_leaf(*r[:5])) for r in rows if r[1] == source), key=lambda x: (order(x[0]), x[1]))
        trees.append((own, *fold([leaf for _, leaf in own])))
    root, above = fold([subroot for _, subroot, _ in trees])
    return sorted(((doc_id, leaf, subroot, root, digest("".join(beside + up))) for (own, subroot, paths), up in zip(trees, above, strict=True)
                   for (doc_id, leaf), beside in zip(own, paths, strict=True)), key=repr)


@pytest.mark.parametrize("block", [7, 2048])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, block):
    monkeypatch.setattr(dataset_manifest, "BLOCK_ROWS", block)
    rows = [(i, "hot" if i % 3 else f"é{i % 40}", "en", i, f"Text {i}", f"Text {i}" if i % 5 else f"text {i}", "x", 1) for i in range(900)]
    rows += [(None, None, None, None, None, None, None, None), (5, None, None, 1, "", "", None, None), (5, "", "x", 1, None, None, None, None), rows[1], rows[1],
             (1, "hot", "en", 1, "another text under a used id", "another", "x", 1)]
    found = audited_documents(spark.createDataFrame(rows, COLUMNS).repartition(5)).collect()
    assert sorted((tuple(r)[:5] for r in found), key=repr) == expected(rows)
    intact = {row_leaf(*r[:5]) for r in rows if r[4] == r[5]}
    for row in found:
        assert row["verified"] == (row["folded_root"] == row["root"]) == (row["leaf"] in intact)


def test_small_tables(spark):
    rows = [(3, "a", None, 1, "x", "x", None, None)]
    found = audited_documents(spark.createDataFrame(rows, COLUMNS)).collect()
    assert [tuple(r)[:5] for r in found] == expected(rows) and found[0]["root"] == row_leaf(*rows[0][:5]) and found[0]["verified"]
    assert audited_documents(spark.createDataFrame([], COLUMNS)).count() == 0
