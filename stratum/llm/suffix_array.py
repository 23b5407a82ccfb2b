"""Linear-time suffix sorting by grouping, without recursion or renaming."""

from __future__ import annotations

from itertools import accumulate


def suffix_array(text: bytes) -> list[int]:
    """Start positions of the suffixes of ``text`` in ascending order, the empty suffix first.

    First, suffixes are grouped by their Lyndon prefix.  Groups are taken from
    the largest down; every member points at the nearest earlier suffix of a
    smaller group, and suffixes pointed at equally often leave their group
    together for a new one just above it.  Then one ascending pass puts the
    members of each group in order: each sorted suffix settles those that its
    left neighbour's chain of pointers leads to.
    """
    symbols = [0, *(b + 1 for b in reversed(text))]
    symbols.reverse()  # the end mark, 0, is smaller than every byte
    n = len(symbols)
    order = sorted(range(n), key=symbols.__getitem__)
    slot, size = [0] * n, [0] * n
    for k, i in enumerate(order):
        slot[i] = k
    counts = [0] * 257
    for s in symbols:
        counts[s] += 1
    first = [0, *accumulate(counts)]
    start = [first[s] for s in symbols]
    for low, count in zip(first, counts):
        if count:
            size[low] = count
    smaller = _group(order, slot, start, size)
    return _emit(start, smaller)


def _group(order: list[int], slot: list[int], start: list[int], size: list[int]) -> list[int]:
    """Refine the groups in place until each holds one Lyndon prefix; returns the pointers."""
    smaller = [-1] * len(order)
    end = len(order)
    while end:
        low = start[order[end - 1]]
        members = order[low:end]
        end = low
        members.sort()
        pointed: dict[int, int] = {}
        for i in members:
            j = i - 1
            while j >= 0 and start[j] >= low:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        times: dict[int, list[int]] = {}
        for j, count in pointed.items():
            times.setdefault(count, []).append(j)
        for count in sorted(times, reverse=True):
            for j in times[count]:  # to the end of its group
                group = start[j]
                size[group] -= 1
                last, here = group + size[group], slot[j]
                other = order[last]
                order[here], order[last], slot[other], slot[j] = other, j, here, last
            for j in times[count]:
                start[j] += size[start[j]]
            for j in times[count]:
                size[start[j]] += 1
    return smaller


def _emit(start: list[int], smaller: list[int]) -> list[int]:
    n = len(start)
    suffixes, free, placed = [n - 1] * n, list(range(n)), bytearray(n)
    for k in range(n):
        j = suffixes[k] - 1
        while j >= 0 and not placed[j]:
            group = start[j]
            suffixes[free[group]] = j
            free[group] += 1
            placed[j] = 1
            j = smaller[j]
    return suffixes
