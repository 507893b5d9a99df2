"""Deep-shallow sorting of suffixes up to a fixed length.

Suffixes are first sorted to a shallow depth by multikey quicksort, with eight bytes as
one character: all are sorted by the first character, and those equal in it by the next.
Groups that are still equal have a long common prefix, on which comparing wastes time.
Each is ordered by a blind trie, which only looks at the bytes where its strings differ and
compares each new string once with one other.
"""

from __future__ import annotations

import numpy as np

WIDE = 8
SHALLOW = 2 * WIDE


def wide_characters(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Eight bytes from each place as one number that sorts like them."""
    return np.ndarray((len(text) - WIDE + 1,), ">u8", text, 0, (1,))[at].astype("u8")


def groups_of(*keys: np.ndarray) -> np.ndarray:
    """Start of each run of equal keys, and the end."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.r_[np.flatnonzero(new), len(new)]


class BlindTrie:
    """Strings of one length by the places where they differ.

    An inner node is (place, children by their byte there); a leaf is a list with a string
    and the members that equal it.
    """

    def __init__(self):
        self.root = None

    def add(self, string: bytes, member: int) -> None:
        node = self.root
        if node is None:
            self.root = [string, member]
            return
        while type(node) is tuple:
            place, children = node
            node = children.get(string[place]) or next(iter(children.values()))
        other = node[0]
        if other == string:
            node.append(member)
            return
        differ = next(i for i, (a, b) in enumerate(zip(string, other)) if a != b)
        above, node = None, self.root
        while type(node) is tuple and node[0] < differ:
            above, node = node, node[1][string[node[0]]]
        leaf = [string, member]
        if type(node) is tuple and node[0] == differ:
            node[1][string[differ]] = leaf
            return
        branch = (differ, {string[differ]: leaf, other[differ]: node})
        if above is None:
            self.root = branch
        else:
            above[1][string[above[0]]] = branch

    def groups(self) -> list[list[int]]:
        """Members with equal strings, in the order of the strings."""
        found, waiting = [], [self.root]
        while waiting:
            node = waiting.pop()
            if type(node) is tuple:
                waiting += [child for _, child in sorted(node[1].items(), reverse=True)]
            else:
                found.append(node[1:])
        return found


def sort_suffixes(text: bytes, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Orders the strings of ``length`` bytes (16 at least) that begin at ``starts``.

    Returns the order, as places in ``starts``, and where each group of equal strings
    begins in it, with the end.
    """
    array = np.frombuffer(text, "u1")
    if not len(starts):
        return np.zeros(0, "i8"), np.zeros(1, "i8")
    first = wide_characters(array, starts)
    order = np.argsort(first, kind="quicksort")
    bounds = groups_of(first[order])
    group = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    second = wide_characters(array, starts[order] + WIDE)
    tied = np.flatnonzero(np.repeat(np.diff(bounds) > 1, np.diff(bounds)))
    inner = tied[np.lexsort((second[tied], group[tied]))]
    order[tied], second[tied] = order[inner], second[inner]
    bounds = groups_of(group, second)
    begins = [0]
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - begin > 1:
            trie = BlindTrie()
            members = order[begin:end].tolist()
            for member, start in zip(members, starts[order[begin:end]].tolist()):
                trie.add(text[start + SHALLOW : start + length], member)
            sizes = []
            at = begin
            for equal in trie.groups():
                order[at : at + len(equal)] = equal
                at += len(equal)
                sizes.append(at)
            begins += sizes
        else:
            begins.append(end)
    return order, np.array(begins)
