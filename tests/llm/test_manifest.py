"""The manifest against a plain tree built in memory, on made-up documents."""

from hashlib import sha256

import pytest

from clickwatch.llm.manifest import FAN_OUT, verify_documents

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, shown string, leaf string"


def _leaf(row, text):
    parts = [row[0], row[1], row[2], row[3], text]
    return _h("".join("-" if p is None else f"{len(str(p).encode())}:{p}" for p in parts))


def _h(text):
    return sha256(text.encode()).hexdigest()


def _tree(nodes):
    """The top of a tree and the siblings of each node, level by level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + FAN_OUT] for i in range(0, len(nodes), FAN_OUT)]
        for way, i in zip(ways, at):
            run = runs[i // FAN_OUT]
            way.append((run[:i % FAN_OUT], run[i % FAN_OUT + 1:]))
        nodes, at = [_h("".join(run)) for run in runs], [i // FAN_OUT for i in at]
    return nodes[0], ways


def _expected(rows):
    langs = {}
    for row in rows:
        langs.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, _leaf(row, row[4]), row))
    trees, found = [], []
    for lang in sorted(langs, key=lambda v: (v is not None, (v or "").encode())):
        members = sorted(langs[lang], key=lambda m: m[:3])
        trees.append((members, *_tree([m[2] for m in members])))
    root, upper = _tree([top for _, top, _ in trees])
    for (members, top, ways), above in zip(trees, upper):
        for (_, _, leaf, row), way in zip(members, ways):
            way, node = way + above, _leaf(row, row[5])
            for before, behind in way:
                node = _h("".join([*before, node, *behind]))
            proof = _h("".join("".join(before + behind) for before, behind in way))
            found.append((row[0], leaf, top, root, proof, node, node == root))
    return found


@pytest.mark.parametrize("counts", [{"en": 1}, {"en": 8, None: 1}, {"en": 1200, "é": 513, "de": 65, "z": 9, None: 3, "": 2}])
def test_proofs_equal_a_plain_tree(spark, counts):
    rows = []
    for lang, n in counts.items():
        for i in range(n):
            text = None if i % 11 == 3 else "" if i % 11 == 4 else f"Text {i} ß"
            shown = text.lower() if text and i % 3 == 0 else text
            rows.append((i * 7 if i % 50 else None, None if i % 5 == 0 else "web", lang, i, text, shown, "clash"))
    rows.append(rows[0])  # a repeated row
    got = verify_documents(spark.createDataFrame(rows, SCHEMA).repartition(4), "shown").collect()
    def order(r):
        return tuple(str(v) for v in r)
    assert sorted(map(tuple, got), key=order) == sorted(_expected(rows), key=order)


def test_no_documents_give_no_rows(spark):
    assert verify_documents(spark.createDataFrame([], SCHEMA)).collect() == []
