"""Deep-shallow sorting of suffixes, cut to one width.

The first characters are sorted by a multikey quicksort: the members of each
class of equal beginnings are sorted by their next eight characters, and only
classes that are still tied go on. Behind a shallow depth, few differences are
left in long common prefixes, and each tied class is ordered by a blind trie:
its nodes hold branching characters alone, so a suffix finds its place by one
look at each node and one comparison with a single member.
"""

from __future__ import annotations

import numpy as np

# Characters that are sorted before the tries take over, a multiple of eight.
SHALLOW = 16


def blind_trie_order(members: list[int], texts: list[bytes]) -> list[int]:
    """``members`` in the order of their ``texts``, which have one width; equal ones stay as they are."""
    width = len(texts[members[0]])
    numbers = {m: int.from_bytes(texts[m]) for m in members}
    # A leaf is a list of members with equal texts, a branch the depth of its characters and a node for each.
    root: list | tuple = [members[0]]
    for member in members[1:]:
        text, node, way = texts[member], root, []
        while isinstance(node, tuple):
            way.append(node)
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        shared = width - ((numbers[member] ^ numbers[node[0]]).bit_length() + 7) // 8
        if shared == width:
            node.append(member)
            continue
        above = [branch for branch in way if branch[0] < shared]
        below = way[len(above)] if len(above) < len(way) else node
        if isinstance(below, tuple) and below[0] == shared:
            below[1][text[shared]] = [member]
            continue
        branch = (shared, {texts[node[0]][shared]: below, text[shared]: [member]})
        if above:
            above[-1][1][text[above[-1][0]]] = branch
        else:
            root = branch
    ordered, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        if isinstance(node, tuple):
            waiting.extend(node[1][c] for c in sorted(node[1], reverse=True))
        else:
            ordered.extend(node)
    return ordered


def deep_shallow_sort(groups: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``texts`` within ``groups``, and what each shares with the one before it.

    ``texts`` is a matrix with one row of bytes for each text. The common
    prefix of the first of a group is -1.
    """
    order, width = np.argsort(groups, kind="stable"), texts.shape[1]
    classes = groups[order]
    for start in range(0, min(SHALLOW, width), 8):
        fresh = np.append(True, classes[1:] != classes[:-1])
        number = np.cumsum(fresh)
        tied = np.flatnonzero(np.bincount(number)[number] > 1)
        word = np.ascontiguousarray(texts[:, start:start + 8]).view(">u8")[:, 0].astype(np.uint64)
        own = word[order[tied]]
        # Classes keep their places, so their tied members are sorted among themselves.
        moved = np.lexsort((own, number[tied]))
        order[tied], own = order[tied][moved], own[moved]
        beside = np.zeros(len(order), dtype=np.uint64)
        beside[tied] = own
        classes = np.cumsum(np.append(True, (number[1:] != number[:-1]) | (beside[1:] != beside[:-1])))
    starts = np.flatnonzero(np.append(True, classes[1:] != classes[:-1]))
    ends = np.append(starts[1:], len(order))
    deep = ends - starts > 1
    rows = {}
    for a, b in zip(starts[deep].tolist(), ends[deep].tolist()):
        members = order[a:b].tolist()
        rows = {m: texts[m].tobytes() for m in members}
        order[a:b] = blind_trie_order(members, rows)
    differ = texts[order[1:]] != texts[order[:-1]]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    common[groups[order[1:]] != groups[order[:-1]]] = -1
    return order, np.append(-1, common)
