"""The Merkle manifest against trees built in plain Python, on small rows made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest

from moodflow.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, received string, tree string, root int"


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row, text) -> str:
    values = (row[0], row[3], row[2], row[4], text)
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _plain(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The top of a tree, and for each leaf the digests left and right of its path."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(places):
            run = at - at % 3
            paths[leaf].append((nodes[run:at], nodes[at + 1 : run + 3]))
        places = [at // 3 for at in places]
        nodes = [_hash(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def expected(rows) -> list[tuple]:
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in sources:
        members = sorted((r for r in rows if r[3] == s), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r, r[1])))
        trees[s] = members, *_plain([_leaf(r, r[1]) for r in members])
    root, upper = _plain([trees[s][1] for s in sources])
    out = []
    for s, above in zip(sources, upper):
        members, subroot, paths = trees[s]
        for row, path in zip(members, paths):
            folded = _leaf(row, row[5])
            for left, right in path + above:
                folded = _hash(*left, folded, *right)
            proof = _hash(*[x for left, right in path + above for x in left + right])
            out.append((row[0], _leaf(row, row[1]), subroot, root, proof, folded, folded == root))
    return sorted(out, key=str)


def _rows(n: int) -> list[tuple]:
    texts = [None, "", "a\nb", "é\n" * 40, "plain"]
    sources = [None, "", "=", "é", "z", *["big"] * 6]
    rows = []
    for i in range(n):
        text = texts[i % 5]
        rows.append((i * 7 % 1000 - 3, text, None if i % 4 else "en", sources[i % 11], None if i % 3 else i, text and text.replace("\n", "") if i % 2 else text, "x", 1))
    return rows


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_matches_plain_trees(spark, levels):
    """Low blocks make several layers of blocks out of few rows."""
    rows = _rows(150)
    rows += [rows[9], (None, "no id", "en", "big", 1, "no id", "x", 1)]
    got = merkle.manifest(spark.createDataFrame(rows, SCHEMA).repartition(3), received="received", levels=levels)
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows)


def test_one_row_and_none(spark):
    row = (1, "a", "en", "s", 1, "a", "x", 1)
    assert [tuple(r) for r in merkle.manifest(spark.createDataFrame([row], SCHEMA)).collect()] == expected([row])
    assert merkle.manifest(spark.createDataFrame([], SCHEMA)).count() == 0


def test_versions_share_what_they_do_not_change():
    tree = merkle.build([str(i) for i in range(20)], merkle.height(20))
    version = merkle.replaced(tree, 3, 4, "other")
    assert version == merkle.build([str(i) if i != 4 else "other" for i in range(20)], 3)
    assert version.children[1] is tree.children[1] and version.children[0].children[0] is tree.children[0].children[0]
