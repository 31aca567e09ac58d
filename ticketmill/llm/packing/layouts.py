"""Plan which piece lengths share a sequence, using linear grouping (de la Vega and Lueker, 1981).

Planning operates on a histogram of piece lengths, so its cost depends on the sequence capacity
rather than the corpus size.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from ticketmill.llm.packing.configurations import solve_fractional_bin_packing


class Layout(NamedTuple):
    """A count of ``sequences`` with the same (length, copies) contents and free space (``room``)."""

    sequences: int
    room: int
    contents: tuple[tuple[int, int], ...] = ()

    def filled(self, num_sequences: int, length: int, copies: int) -> Layout:
        """Return a layout for ``num_sequences``, each with ``copies`` more pieces of ``length``."""
        return Layout(
            num_sequences,
            self.room - length * copies,
            (*self.contents, (length, copies)),
        )


def plan_layouts(
    counts: Mapping[int, int], capacity: int, groups: int, small_share: float
) -> list[Layout]:
    """Return layouts with one slot per piece, given the piece count for each length.

    Pieces longer than ``small_share`` of the capacity are sorted, split into equal-sized
    ``groups``, and rounded up to their group's maximum length. The best configurations of these
    rounded sizes are then filled with actual lengths. Small pieces, and large ones left over from
    fractional configurations, are packed with best-fit decreasing.
    """
    large = {
        length: count
        for length, count in counts.items()
        if length > small_share * capacity
    }
    small = {length: count for length, count in counts.items() if length not in large}

    # Pieces too long to share a sequence with another large piece do not need rounding.
    min_large_length = min(large, default=0)
    singleton_lengths = sorted(
        length for length in large if length + min_large_length > capacity
    )
    layouts = [
        Layout(0, capacity).filled(large.pop(length), length, 1)
        for length in singleton_lengths
    ]

    if large:
        sizes, demands = _round_up_lengths(large, groups)
        configurations, bin_counts = solve_fractional_bin_packing(
            sizes, demands, capacity
        )
        slots_per_config = (
            np.repeat(sizes, copies)[::-1].tolist() for copies in configurations
        )
        for slot_sizes, bin_count in sorted(
            zip(slots_per_config, bin_counts), reverse=True
        ):
            layouts += _fill_configuration(
                Layout(int(bin_count + 1e-6), capacity), slot_sizes, large
            )
    return _pack_best_fit(
        [layout for layout in layouts if layout.contents], large | small, capacity
    )


def _round_up_lengths(
    counts: Mapping[int, int], groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Round lengths up within equal-sized groups; return the distinct sizes and their counts."""
    lengths = np.array(sorted(counts))
    cumulative_counts = np.cumsum([counts[length] for length in lengths.tolist()])
    group_ends = np.arange(
        cumulative_counts[-1], 0, -math.ceil(cumulative_counts[-1] / groups)
    )[::-1]
    max_lengths = lengths[np.searchsorted(cumulative_counts, group_ends)]
    sizes, groups_per_size = np.unique(max_lengths, return_counts=True)
    return sizes, np.diff(group_ends[np.cumsum(groups_per_size) - 1], prepend=0)


def _fill_configuration(
    empty_layout: Layout, slot_sizes: list[int], unassigned: dict[int, int]
) -> list[Layout]:
    """Assign pieces to a configuration's slots, removing them from ``unassigned`` in place.

    Each slot gets the longest piece that leaves enough capacity for the remaining slots, so any
    slack from rounding carries over to the next slot.
    """
    lengths = sorted(unassigned)
    layouts = [empty_layout]
    reserved = sum(slot_sizes)
    for size in slot_sizes:
        reserved -= size
        next_layouts = []
        for layout in layouts:
            num_unfilled = layout.sequences
            while num_unfilled and (
                num_feasible := bisect_right(lengths, layout.room - reserved)
            ):
                length = lengths[num_feasible - 1]
                num_assigned = min(num_unfilled, unassigned[length])
                next_layouts.append(layout.filled(num_assigned, length, 1))
                num_unfilled -= num_assigned
                unassigned[length] -= num_assigned
                if not unassigned[length]:
                    del unassigned[length], lengths[num_feasible - 1]
            if num_unfilled:
                next_layouts.append(layout._replace(sequences=num_unfilled))
        layouts = next_layouts
    return layouts


def _pack_best_fit(
    layouts: list[Layout], counts: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Assign each piece to the fullest sequence it fits in, or to a new one if none has space."""
    by_free_space = attrgetter("room")
    layouts = sorted(layouts, key=by_free_space)
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            best_fit_index = bisect_left(layouts, length, key=by_free_space)
            is_new = best_fit_index == len(layouts)
            target = Layout(count, capacity) if is_new else layouts.pop(best_fit_index)
            copies = min(count, target.room // length)
            num_used = min(target.sequences, count // copies)
            insort(layouts, target.filled(num_used, length, copies), key=by_free_space)
            if num_used < target.sequences and not is_new:
                insort(
                    layouts,
                    target._replace(sequences=target.sequences - num_used),
                    key=by_free_space,
                )
            count -= num_used * copies
    return layouts
