"""Suffix sorting by grouping: suffixes are grouped by their longest Lyndon prefix, then each group is put in order.

Both steps are linear in the length of the text and use pointers from each suffix to the last earlier one
in a lower group; no suffix is renamed or compared with another.
"""

from __future__ import annotations

from collections import Counter


def suffix_array(text: list[int]) -> list[int]:
    """The starts of all suffixes of ``text`` in order; its last symbol must be lower than all others."""
    n = len(text)
    if n < 2:
        return list(range(n))
    # A group is known by its place in the order; it has the places from there on for its size.
    size = Counter(text)
    first, at = {}, 0
    for symbol in sorted(size):
        first[symbol] = at
        at += size[symbol]
    size = {first[symbol]: count for symbol, count in size.items()}
    group = [first[symbol] for symbol in text]
    members: dict[int, list[int]] = {start: [] for start in size}
    for i, start in enumerate(group):
        members[start].append(i)

    lower = [-1] * n
    end = n
    while end > 0:
        # The highest group that is left: those below it may still be split, but not it.
        start = end - 1
        while start not in size:
            start -= 1
        own = sorted(i for i in members.pop(start) if group[i] == start)
        times: dict[int, int] = {}
        for i in own:
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = lower[j]
            lower[i] = j
            if j >= 0:
                times[j] = times.get(j, 0) + 1
        # What precedes this group's prefix once or more now includes it, and moves to the top of its old group.
        levels: dict[int, dict[int, list[int]]] = {}
        for j, k in times.items():
            levels.setdefault(k, {}).setdefault(group[j], []).append(j)
        for k in sorted(levels, reverse=True):
            for old, moved in levels[k].items():
                if len(moved) < size[old]:
                    size[old] -= len(moved)
                    new = old + size[old]
                    size[new], members[new] = len(moved), moved
                    for j in moved:
                        group[j] = new
        end = start

    order, free, placed = [0] * n, {}, bytearray(n)
    order[0], placed[n - 1] = n - 1, 1
    for at in range(n):
        j = order[at] - 1
        while j >= 0 and not placed[j]:
            place = free.get(group[j], group[j])
            order[place], free[group[j]], placed[j] = j, place + 1, 1
            j = lower[j]
    return order
