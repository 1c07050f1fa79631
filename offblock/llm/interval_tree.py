"""Maximal repeats from an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004)."""

from collections import defaultdict
from collections.abc import Iterator, Sequence


def common_prefix(one: bytes, other: bytes) -> int:
    length = min(len(one), len(other))
    diff_bits = int.from_bytes(one[:length]) ^ int.from_bytes(other[:length])
    return length - (diff_bits.bit_length() + 7) // 8


def iter_lcp_intervals(strings: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
    """Yield the nodes of the LCP interval tree over sorted ``strings`` in post-order.

    A node (depth, start, stop) is a maximal run of two or more strings whose longest common prefix
    (LCP) has length ``depth``. One pass over the adjacent LCP values finds every node: the stack
    holds the open intervals, which are closed when the depth decreases.
    """
    stack = []
    for i, depth in enumerate([*map(common_prefix, strings, strings[1:]), -1]):
        start = i
        while stack and stack[-1][0] > depth:
            closed_depth, start = stack.pop()
            yield closed_depth, start, i + 1
        if not stack or stack[-1][0] < depth:
            stack.append((depth, start))


def find_maximal_repeats(
    suffixes: Sequence[bytes], left_contexts: Sequence[bytes], min_length: int
) -> Iterator[tuple[int, int, list[int]]]:
    """Yield each maximal repeat of at least ``min_length`` bytes as (left, right, suffix indices).

    ``suffixes`` must be sorted, and ``left_contexts`` holds the bytes before each one, reversed.
    The occurrences share ``right`` bytes from the suffix start and ``left`` bytes before it.

    An LCP interval is right-maximal, and is a maximal repeat if it is also left-diverse. A sparse
    suffix array omits the suffixes further left, so each interval is extended left until its
    contexts differ, as is every subgroup that still matches beyond that point.
    """
    for right, start, stop in iter_lcp_intervals(suffixes):
        min_left = max(min_length - right, 0)
        by_context = defaultdict(list)
        for i in range(start, stop):
            if len(left_contexts[i]) >= min_left:
                by_context[left_contexts[i][:min_left]].append(i)
        for indices in (bucket for bucket in by_context.values() if len(bucket) > 1):
            indices.sort(key=left_contexts.__getitem__)
            for left, low, high in iter_lcp_intervals(
                [left_contexts[i] for i in indices]
            ):
                group = indices[low:high]
                # A group contained in a single child interval is reported by that child.
                if common_prefix(suffixes[min(group)], suffixes[max(group)]) == right:
                    yield left, right, group
