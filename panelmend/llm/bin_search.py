"""Bin packing for one pool of items: best-fit decreasing, then local search on underfull bins."""

from bisect import bisect_left, insort
from collections import defaultdict
from itertools import combinations

# The items a bin can exchange, keyed by (total length, item count).
ExchangeCandidates = dict[tuple[int, int], tuple[int, ...]]


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Return bins of item indices, placing items longest first in the fullest bin that fits."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        position = bisect_left(open_bins, (lengths[item], 0))
        if position < len(open_bins):
            free_space, bin_id = open_bins.pop(position)
        else:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        bins[bin_id].append(item)
        if free_space > lengths[item]:
            insort(open_bins, (free_space - lengths[item], bin_id))
    return bins


def improve_packing(
    bins: list[list[int]], lengths: list[int], capacity: int
) -> list[list[int]]:
    """Exchange items between underfull bins while the sum of squared bin loads increases.

    An exchange is a move, a 1-for-1 swap or a 2-for-1 swap. Each leaves one bin fuller than either
    was before, concentrating free space in fewer bins until they are empty and can be dropped. The
    search stops when no exchange improves the packing or the free space totals less than one bin.
    """
    search = _LocalSearch(bins, lengths, capacity)
    while search.free_room() >= capacity and search.sweep():
        pass
    return [items for items in search.bins if items]


class _LocalSearch:
    """Search state: the bins and an index of underfull bins' candidates by length and count."""

    def __init__(
        self, bins: list[list[int]], lengths: list[int], capacity: int
    ) -> None:
        self.bins = [list(items) for items in bins]
        self._lengths, self._capacity = lengths, capacity
        self._fills: dict[int, int] = {}
        self._offers: dict[int, ExchangeCandidates] = {}
        self._offered_by: dict[tuple[int, int], set[int]] = defaultdict(set)
        for bin_id in range(len(bins)):
            self._enter(bin_id)

    def free_room(self) -> int:
        return self._capacity * len(self._fills) - sum(self._fills.values())

    def sweep(self) -> bool:
        """Try to fill each underfull bin, emptiest first, and return whether any bin changed."""
        changed = False
        for target_bin in sorted(self._fills, key=self._fills.get):
            while target_bin in self._fills and self._top_up(target_bin):
                changed = True
        return changed

    def _top_up(self, target_bin: int) -> bool:
        """Apply the improving exchange that adds the most load to ``target_bin``, if any."""
        load = self._fills[target_bin]
        outgoing_candidates = [((0, 0), ()), *self._offers[target_bin].items()]
        for gain in range(self._capacity - load, 0, -1):
            for (length, count), outgoing in outgoing_candidates:
                for key in ((length + gain, 1), (length + gain, 2))[: 3 - count]:
                    for source_bin in self._offered_by.get(key, ()):
                        if (
                            source_bin != target_bin
                            and self._fills[source_bin] < load + gain
                        ):
                            incoming = self._offers[source_bin][key]
                            self._swap(target_bin, outgoing, incoming)
                            self._swap(source_bin, incoming, outgoing)
                            return True
        return False

    def _swap(
        self, bin_id: int, outgoing: tuple[int, ...], incoming: tuple[int, ...]
    ) -> None:
        del self._fills[bin_id]
        for key in self._offers.pop(bin_id):
            self._offered_by[key].remove(bin_id)
        self.bins[bin_id] = [
            item for item in self.bins[bin_id] if item not in outgoing
        ] + [*incoming]
        self._enter(bin_id)

    def _enter(self, bin_id: int) -> None:
        items, lengths = self.bins[bin_id], self._lengths
        load = sum(lengths[item] for item in items)
        if not 0 < load < self._capacity:
            return
        # Two items per distinct length are enough to generate all of the bin's candidate keys.
        last, first = (
            {lengths[item]: item for item in order} for order in (items, items[::-1])
        )
        pairs = combinations(sorted({*first.values(), *last.values()}), 2)
        candidates: ExchangeCandidates = {
            (length, 1): (item,) for length, item in first.items()
        }
        candidates |= {(lengths[i] + lengths[j], 2): (i, j) for i, j in pairs}
        self._fills[bin_id], self._offers[bin_id] = load, candidates
        for key in candidates:
            self._offered_by[key].add(bin_id)
