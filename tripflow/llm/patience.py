"""Patience diff: align two sequences on the items that occur exactly once in each."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence


def _find_unique_positions(items: Sequence[Hashable], start: int, end: int) -> dict:
    positions = {}
    for index in range(start, end):
        positions[items[index]] = None if items[index] in positions else index
    return {item: index for item, index in positions.items() if index is not None}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Find the longest subsequence of pairs with increasing second elements by patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    node = chains[-1] if chains else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[tuple[int, int]]:
    """Return the (left, right) index pairs of matching items, increasing in both indices."""
    matches = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        i, left_end, j, right_end = gaps.pop()
        while i < left_end and j < right_end and left[i] == right[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while (
            i < left_end
            and j < right_end
            and left[left_end - 1] == right[right_end - 1]
        ):
            left_end, right_end = left_end - 1, right_end - 1
            matches.append((left_end, right_end))
        if i == left_end or j == right_end:
            continue
        left_unique, right_unique = _find_unique_positions(
            left, i, left_end
        ), _find_unique_positions(right, j, right_end)
        anchors = _longest_increasing_subsequence(
            [
                (left_unique[item], right_unique[item])
                for item in left_unique
                if item in right_unique
            ]
        )
        matches += anchors
        for left_anchor, right_anchor in anchors:
            gaps.append((i, left_anchor, j, right_anchor))
            i, j = left_anchor + 1, right_anchor + 1
        if anchors:
            gaps.append((i, left_end, j, right_end))
    return sorted(matches)


def find_common_blocks(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[range]:
    """Return the ranges of ``left`` that align with a contiguous range of ``right``."""
    blocks, expected = [], None
    for i, j in align(left, right):
        blocks.append(range(blocks.pop().start if (i, j) == expected else i, i + 1))
        expected = (i + 1, j + 1)
    return blocks
