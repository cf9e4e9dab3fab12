"""Bin packing by best-fit decreasing, followed by a local search over item exchanges.

An exchange moves one item, swaps one for one, or swaps two for one, so that the fuller of two
underfull bins becomes fuller still. That increases the sum of squared loads and drains the emptiest
bins until they can be removed (Loh, Golden and Wasil, 2008). Sets of sizes are stored as integer
bitsets, so the best-fitting size is found in one step.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

Bin = list[int]
Items = tuple[int, ...]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins: list[Bin] = []
    bins_by_free_space: dict[int, list[Bin]] = defaultdict(list)
    free_space_bitset = 0
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        if fit_bitset := free_space_bitset >> sizes[item]:
            free_space = sizes[item] + (fit_bitset & -fit_bitset).bit_length() - 1
            target_bin = bins_by_free_space[free_space].pop()
            free_space_bitset ^= (not bins_by_free_space[free_space]) << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(item)
        bins_by_free_space[free_space - sizes[item]].append(target_bin)
        free_space_bitset |= 1 << free_space - sizes[item]
    return bins


def _subsets_by_total(
    bin_items: Bin, sizes: Sequence[int], count: int
) -> dict[int, Items]:
    """Map each possible total size of ``count`` items in a bin to one subset with that total."""
    items_by_size = defaultdict(list)
    for item in bin_items:
        items_by_size[sizes[item]].append(item)
    candidates = [item for items in items_by_size.values() for item in items[:count]]
    return {
        sum(map(sizes.__getitem__, items)): items
        for items in combinations(candidates, count)
    }


class _ExchangeIndex:
    """An index of the item subsets available in unprocessed bins, by item count and total size."""

    def __init__(self, bins: list[Bin], sizes: Sequence[int]) -> None:
        self._bins, self._sizes = bins, sizes
        self._listed: dict[tuple[int, int], list[tuple[int, Items]]] = defaultdict(list)
        self._totals = {1: 0, 2: 0}
        for source_index in range(len(bins)):
            self.add(source_index)

    def add(self, source_index: int) -> None:
        """Index a bin's item subsets. Stale entries are removed lazily during lookup."""
        for count in self._totals:
            for total, items in _subsets_by_total(
                self._bins[source_index], self._sizes, count
            ).items():
                self._listed[count, total].append((source_index, items))
                self._totals[count] |= 1 << total

    def largest(
        self, count: int, lower_bound: int, upper_bound: int, target_index: int
    ) -> tuple[int, int, Items] | None:
        """Find the largest ``count``-item subset with a total in ``(lower_bound, upper_bound]``.

        Only bins after ``target_index`` are considered. Returns (total, bin index, items) or None.
        """
        while (
            total := (self._totals[count] & (2 << upper_bound) - 1).bit_length() - 1
        ) > lower_bound:
            entries = self._listed[count, total]
            while entries:
                source_index, items = entries[-1]
                if source_index > target_index and all(
                    item in self._bins[source_index] for item in items
                ):
                    return total, source_index, items
                entries.pop()
            self._totals[count] ^= 1 << total
        return None


# The number of items moved (out of, into) the fuller bin in each type of exchange.
EXCHANGES = ((0, 1), (1, 1), (2, 1), (1, 2))


def _run_exchange_pass(bins: list[Bin], sizes: Sequence[int], capacity: int) -> bool:
    """Fill each underfull bin, fullest first, from emptier bins; return whether any bin changed."""

    def get_free_space(bin_items: Bin) -> int:
        return capacity - sum(map(sizes.__getitem__, bin_items))

    underfull = sorted(
        (bin_items for bin_items in bins if bin_items and get_free_space(bin_items)),
        key=get_free_space,
    )
    exchange_index = _ExchangeIndex(underfull, sizes)
    changed = False
    for target_index, target_bin in enumerate(underfull):
        while target_bin and (free_space := get_free_space(target_bin)):
            candidates = [
                (subset[0] - total, outgoing, *subset[1:])
                for out_count, in_count in EXCHANGES
                for total, outgoing in _subsets_by_total(
                    target_bin, sizes, out_count
                ).items()
                if (
                    subset := exchange_index.largest(
                        in_count, total, total + free_space, target_index
                    )
                )
            ]
            if not candidates:
                break
            gain, outgoing, source_index, incoming = max(
                candidates, key=lambda candidate: candidate[0]
            )
            source_bin = underfull[source_index]
            if free_space - gain >= get_free_space(source_bin):
                break
            target_bin[:] = [
                item for item in target_bin if item not in outgoing
            ] + list(incoming)
            source_bin[:] = [
                item for item in source_bin if item not in incoming
            ] + list(outgoing)
            exchange_index.add(source_index)
            changed = True
    return changed


def pack_bins(sizes: Sequence[int], capacity: int, sweeps: int) -> list[Bin]:
    """Pack items into bins of item indices. The search stops at the lower bound on the bin count,
    when no improving exchange is left, or after ``sweeps`` passes over the underfull bins.
    """
    if not all(0 < size <= capacity for size in sizes):
        raise ValueError(f"every length must be from 1 to {capacity}")
    bins = best_fit_decreasing(sizes, capacity)
    min_bins = max(
        -(-sum(sizes) // capacity), sum(2 * size > capacity for size in sizes)
    )
    for _ in range(sweeps):
        if len(bins) == min_bins or not _run_exchange_pass(bins, sizes, capacity):
            break
        bins = [bin_items for bin_items in bins if bin_items]
    return bins
