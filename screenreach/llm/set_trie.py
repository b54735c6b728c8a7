"""Trie-based set similarity join within one tile of sets.

Sets are sorted by the global token order and stored in a compressed trie. A probe traverses the
trie with a running overlap count that applies to all sets below a node. A subtree is pruned when
that overlap plus the shorter of the two remaining lengths cannot reach the threshold, or when all
its sets are already in the probe's connected component. Tokens and sets are stored as bitmasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise

import numpy as np

# Split long edges into segments of increasing length so non-matching probes are pruned early.
FIRST_EDGE_TOKENS = 32
EDGE_GROWTH = 4


@dataclass(slots=True)
class _Node:
    tokens: int
    last_token: int
    members: int
    smallest_size: int
    longest_rest: int
    ending: range
    children: list["_Node"] = field(default_factory=list)


def _to_bitmask(positions: np.ndarray) -> int:
    """Return a bitmask with the given bits set. ``positions`` must be in ascending order."""
    if not len(positions):
        return 0
    flags = np.zeros(positions[-1] + 1, bool)
    flags[positions] = True
    return int.from_bytes(np.packbits(flags, bitorder="little"), "little")


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())


class SetTrie:
    """Compressed trie over lexicographically sorted sets, each an ascending array of small ids.

    A set's size may exceed its array length, because tokens unique to that set can be omitted.
    """

    def __init__(self, sets: list[np.ndarray], sizes: list[int]) -> None:
        self._sets, self._sizes = sets, sizes
        lengths = [len(tokens) for tokens in sets]
        lcp = [0, *(_common_prefix_length(*pair) for pair in pairwise(sets))]
        self._roots: list[_Node] = []
        stack = [(self._roots, 0, len(sets), 0)]
        while stack:
            siblings, low, high, start = stack.pop()
            max_end = max(FIRST_EDGE_TOKENS, EDGE_GROWTH * start)
            end = min(max_end, lengths[low], *lcp[low + 1 : high])
            child_start = low + lengths[low:high].count(end)
            node = _Node(
                tokens=_to_bitmask(sets[low][start:end]),
                last_token=int(sets[low][end - 1]) if end else -1,
                members=(1 << high) - (1 << low),
                smallest_size=min(sizes[low:high]),
                longest_rest=max(lengths[low:high]) - end,
                ending=range(low, child_start),
            )
            siblings.append(node)
            splits = [
                i for i in range(child_start, high) if i == child_start or lcp[i] == end
            ]
            stack += [
                (node.children, *bounds, end) for bounds in pairwise([*splits, high])
            ]

    def similar(
        self, probe: int, candidate_mask: int, threshold: Fraction
    ) -> Iterator[int]:
        """Yield candidate indices whose Jaccard similarity to set ``probe`` is >= ``threshold``."""
        tokens = _to_bitmask(self._sets[probe])
        size = self._sizes[probe]
        # overlap / (a + b - overlap) >= p / q is equivalent to (p + q) * overlap >= p * (a + b).
        size_coef = threshold.numerator
        overlap_coef = threshold.numerator + threshold.denominator
        stack = [(self._roots, 0)]
        while stack:
            nodes, parent_overlap = stack.pop()
            for node in nodes:
                if not node.members & candidate_mask:
                    continue
                overlap = parent_overlap + (node.tokens & tokens).bit_count()
                remaining = min(
                    (tokens >> node.last_token + 1).bit_count(), node.longest_rest
                )
                if overlap_coef * (overlap + remaining) < size_coef * (
                    size + node.smallest_size
                ):
                    continue
                stack.append((node.children, overlap))
                for index in node.ending:
                    is_similar = overlap_coef * overlap >= size_coef * (
                        size + self._sizes[index]
                    )
                    if is_similar and candidate_mask >> index & 1:
                        yield index


def find_component_links(
    sets: list[np.ndarray], sizes: list[int], labels: list[int], threshold: Fraction
) -> list[tuple[int, int]]:
    """Cluster similar sets with union-find and return ``(label, root)`` for each non-root label.

    The root is the smallest label in a connected component. Each set's tokens must be in ascending
    order. Sets with the same label are treated as already connected.
    """
    _, dense_ids = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(
        dense_ids, np.cumsum([len(tokens) for tokens in sets[:-1]], dtype=int)
    )
    order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
    trie = SetTrie([sets[i] for i in order], [sizes[i] for i in order])
    labels = [labels[i] for i in order]

    parents = {label: label for label in labels}
    members = dict.fromkeys(labels, 0)
    for i, label in enumerate(labels):
        members[label] |= 1 << i

    def find_root(label: int) -> int:
        while parents[label] != label:
            parents[label] = label = parents[parents[label]]
        return label

    for probe, label in enumerate(labels):
        later_mask = (1 << len(labels)) - (2 << probe)
        if candidate_mask := later_mask & ~members[find_root(label)]:
            for match_index in trie.similar(probe, candidate_mask, threshold):
                low, high = sorted((find_root(label), find_root(labels[match_index])))
                parents[high] = low
                members[low] |= members[high]
    return [(label, find_root(label)) for label in parents if find_root(label) != label]
