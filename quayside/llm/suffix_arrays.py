"""Find maximal repeats in a bucket of fragments using an enhanced suffix array (Abouelhoda et al., 2004)."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from quayside.llm.fragments import Fragment, common_prefix


class Repeat(NamedTuple):
    """A repeat of ``length`` bytes that starts ``reach`` bytes before the seed in each of ``suffixes[interval]``.

    ``innermost`` lists the fragments in that interval that are not part of a longer repeat with the same start.
    """

    reach: int
    length: int
    suffixes: Sequence[Fragment]
    interval: slice
    innermost: list[Fragment]


def iter_lcp_intervals(strings: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
    """Yield the nodes of the LCP interval tree of sorted strings in post-order, as (prefix length, start, stop).

    A single scan of the LCP array tracks open intervals on a stack. A single string is an interval of its own length.
    """
    lcp_array = [*map(common_prefix, strings, strings[1:]), -1]
    stack = [(-1, 0)]
    for i, (string, lcp) in enumerate(zip(strings, lcp_array)):
        if len(string) > stack[-1][0]:
            stack.append((len(string), i))
        start = i
        while stack[-1][0] > lcp:
            length, start = stack.pop()
            yield length, start, i + 1
        if stack[-1][0] < lcp:
            stack.append((lcp, start))


def find_maximal_repeats(bucket: list[Fragment], min_length: int) -> Iterator[Repeat]:
    """Yield repeats of at least ``min_length`` bytes that cannot be extended in either direction within the fragments.

    A maximal repeat can only start where the bytes before the seed diverge. These positions correspond to the LCP
    intervals of the reversed left contexts, so only the suffixes that start there are sorted.
    """
    left_contexts, fragments = zip(
        *sorted(
            (fragment.content[: fragment.lead][::-1], fragment) for fragment in bucket
        )
    )
    for seed_offset, start, stop in iter_lcp_intervals(left_contexts):
        suffixes = (
            (fragment.content[fragment.lead - seed_offset :], fragment)
            for fragment in fragments[start:stop]
        )
        suffix_array = sorted(
            suffix for suffix in suffixes if len(suffix[0]) >= min_length
        )
        if len(suffix_array) > 1 or any(
            fragment.is_repeated for _, fragment in suffix_array
        ):
            yield from _iter_left_diverse_intervals(
                *zip(*suffix_array), seed_offset, min_length
            )


def find_essential_repeats(bucket: list[Fragment], min_length: int) -> Iterator[Repeat]:
    """Filter :func:`find_maximal_repeats` to those with a ``min_length``-byte window in no more frequent repeat."""

    def get_window_mask(repeat: Repeat, fragment: Fragment) -> int:
        """Return a bitmask with one bit per window of the fragment, set if the repeat covers that window."""
        return ((1 << (repeat.length - min_length + 1)) - 1) << (
            fragment.lead - repeat.reach
        )

    covered_masks: dict[Fragment, int] = defaultdict(int)
    repeats = find_maximal_repeats(bucket, min_length)
    for repeat in sorted(
        repeats, key=lambda r: r.interval.stop - r.interval.start, reverse=True
    ):
        representative = repeat.suffixes[repeat.interval.start]
        if get_window_mask(repeat, representative) & ~covered_masks[representative]:
            yield repeat
            for fragment in repeat.suffixes[repeat.interval]:
                covered_masks[fragment] |= get_window_mask(repeat, fragment)


def _iter_left_diverse_intervals(
    strings: Sequence[bytes],
    suffixes: Sequence[Fragment],
    seed_offset: int,
    min_length: int,
) -> Iterator[Repeat]:
    """Yield the LCP intervals that are maximal repeats.

    An interval is right-maximal by construction, and left-maximal unless the same byte precedes all its suffixes.
    """
    preceding_bytes = [
        (
            fragment.content[fragment.lead - seed_offset - 1]
            if fragment.lead > seed_offset
            else None
        )
        for fragment in suffixes
    ]
    change_counts = list(
        accumulate(
            (left != right for left, right in pairwise(preceding_bytes)), initial=0
        )
    )
    unassigned, next_index = [], 0
    for length, start, stop in iter_lcp_intervals(strings):
        is_repeated = stop - start > 1 or suffixes[start].is_repeated
        is_left_diverse = (
            preceding_bytes[start] is None
            or change_counts[stop - 1] > change_counts[start]
        )
        if length >= min_length and is_repeated and is_left_diverse:
            unassigned += range(next_index, stop)
            next_index, inner_start = stop, bisect_left(unassigned, start)
            yield Repeat(
                seed_offset,
                length,
                suffixes,
                slice(start, stop),
                [suffixes[i] for i in unassigned[inner_start:]],
            )
            del unassigned[inner_start:]
