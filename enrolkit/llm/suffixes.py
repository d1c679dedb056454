"""Sorted suffixes of a collection of short strings, built column by column in sequential files.

Round t puts the t-th last symbol of every string in front of the suffix that the string got in round t - 1. The sorted
list of all suffixes so far is kept as three files in step: the symbol before each suffix (the collection's
Burrows-Wheeler transform), the length of the prefix that it shares with the suffix above it, and which suffix it is.
A round reads the files once from front to back and writes new ones. Where a new suffix belongs follows from counting
its first symbol in the transform; what it shares with its neighbours follows from the least shared length between two
occurrences of that symbol. In memory are one block of the files and one position for each string.

The files live inside one task and go with it; they stay in memory while they are small.
"""

from __future__ import annotations

from collections.abc import Iterator
from tempfile import SpooledTemporaryFile

import numpy as np

BLOCK = 1 << 20
IN_MEMORY = 1 << 25
LENGTH_BITS = 8

SYMBOLS = np.arange(257)
TYPES = {"symbol": np.uint8, "shared": np.uint8, "suffix": np.uint32}


class Files:
    """Columns of the suffix list, each a sequential file of its own."""

    def __init__(self) -> None:
        self.size = 0
        self.files = {name: SpooledTemporaryFile(max_size=IN_MEMORY) for name in TYPES}

    def append(self, **columns: np.ndarray) -> None:
        self.size += len(columns["symbol"])
        for name, values in columns.items():
            self.files[name].write(values.astype(TYPES[name], copy=False).tobytes())

    def blocks(self, *names: str) -> Iterator[tuple[int, list[np.ndarray]]]:
        for name in names:
            self.files[name].seek(0)
        for start in range(0, self.size, BLOCK):
            n = min(BLOCK, self.size - start)
            yield start, [self.read(name, n) for name in names]

    def read(self, name: str, n: int) -> np.ndarray:
        values = np.empty(n, TYPES[name])
        self.files[name].readinto(values.view(np.uint8))
        return values

    def close(self) -> None:
        for file in self.files.values():
            file.close()


def least_between(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Minimum of values[first..last], ends included, for many ranges."""
    if len(first) == 0:
        return np.zeros(0, values.dtype)
    level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
    found = np.empty(len(first), values.dtype)
    table = values
    for k in range(int(level.max()) + 1):
        if k:
            table = np.minimum(table[: -(1 << (k - 1))], table[1 << (k - 1) :])
        at = np.flatnonzero(level == k)
        found[at] = np.minimum(table[first[at]], table[last[at] - (1 << k) + 1])
    return found


def insert_column(old: Files, where: np.ndarray, symbols: np.ndarray, active: np.ndarray, length: int) -> Files:
    """One round: put `symbols` in front of the latest suffixes of the `active` strings; `where` moves to the new ones."""
    places = where[active]
    order = np.argsort(places)
    places, added, strings = places[order], symbols[order], active[order]
    count, carry = np.zeros(256, np.int64), np.full(256, 255, np.uint8)
    was_new = np.zeros(256, bool)
    rank, common = np.empty(len(places), np.int64), np.empty(len(places), np.uint8)
    moved: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for start, (symbol, shared) in old.blocks("symbol", "shared"):
        lo, hi = np.searchsorted(places, [start, start + len(symbol)])
        symbol[places[lo:hi] - start] = added[lo:hi]
        new = np.zeros(len(symbol), bool)
        new[places[lo:hi] - start] = True
        # Occurrences of each symbol one after another, in their order in the list; symbol 0 stands for none.
        by_symbol = np.argsort(symbol, kind="stable")
        heads = np.searchsorted(symbol[by_symbol], SYMBOLS)
        by_symbol, heads = by_symbol[heads[1] :], heads - heads[1]
        fresh = new[by_symbol]
        before = np.empty_like(fresh)
        before[1:] = fresh[:-1]
        present = np.flatnonzero(heads[2:] > heads[1:-1]) + 1
        before[heads[present]] = was_new[present]
        asked = np.flatnonzero(fresh | before)
        places_asked = by_symbol[asked]
        kinds = symbol[places_asked]
        head = asked == heads[kinds]
        last = by_symbol[heads[present + 1] - 1]
        # For each asked occurrence back to the one before it; for each symbol from its last occurrence to the end.
        first = np.concatenate([np.where(head, 0, by_symbol[asked - 1] + 1), np.minimum(last + 1, len(symbol) - 1)])
        least = least_between(shared, first, np.concatenate([places_asked, np.full(len(last), len(symbol) - 1)]))
        least, rest = least[: len(asked)], least[len(asked) :]
        number = asked - heads[kinds] + count[kinds]
        least = np.where(head, np.minimum(least, carry[kinds]), least) + np.uint8(1)
        least[number == 0] = 0
        own = fresh[asked]
        at = lo + np.searchsorted(places[lo:hi], places_asked[own] + start)
        rank[at], common[at] = number[own], least[own]
        moved.append((kinds[~own], number[~own], least[~own]))
        carry = np.minimum(carry, shared.min())
        carry[present] = np.where(last + 1 < len(symbol), rest, 255)
        was_new[present] = fresh[heads[present + 1] - 1]
        count[present] += heads[present + 1] - heads[present]
    starts = len(where) + np.concatenate([[0], np.cumsum(count)[:-1]])
    target = starts[added] + rank
    where[strings] = target
    order = np.argsort(target)
    target, common, strings = target[order], common[order], strings[order]
    changed = np.concatenate([starts[k] + n for k, n, _ in moved])
    values = np.concatenate([v for *_, v in moved])
    order = np.argsort(changed)
    changed, values = changed[order], values[order]

    out = Files()
    before_old = target - np.arange(len(target))
    for start, (symbol, shared, suffix) in old.blocks(*TYPES):
        lo, hi = np.searchsorted(places, [start, start + len(symbol)])
        symbol[places[lo:hi] - start] = added[lo:hi]
        end = start + len(symbol)
        lo, hi = np.searchsorted(before_old, [start, end]) if end < old.size else (np.searchsorted(before_old, start), len(target))
        base = start + lo
        put = target[lo:hi] - base
        kept = np.ones(len(symbol) + len(put), bool)
        kept[put] = False
        columns = {}
        for name, values_old, values_new in (("symbol", symbol, 0), ("shared", shared, common[lo:hi]), ("suffix", suffix, (strings[lo:hi] << LENGTH_BITS) | length)):
            column = np.empty(len(kept), TYPES[name])
            column[kept], column[put] = values_old, values_new
            columns[name] = column
        a, b = np.searchsorted(changed, [base, base + len(kept)])
        columns["shared"][changed[a:b] - base] = values[a:b]
        out.append(**columns)
    old.close()
    return out


def sorted_suffixes(data: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> Files:
    """Suffix list of the strings data[ends - lengths : ends], of at most 255 symbols from 1 to 255 each.

    Equal suffixes follow the order of their strings. The list starts with the empty suffix of every string.
    """
    n = len(ends)
    if n >= 1 << (32 - LENGTH_BITS):
        raise ValueError("too many strings for one list")
    files = Files()
    files.append(symbol=np.zeros(n, np.uint8), shared=np.zeros(n, np.uint8), suffix=np.arange(n) << LENGTH_BITS)
    where = np.arange(n)
    for length in range(1, int(lengths.max(initial=0)) + 1):
        active = np.flatnonzero(lengths >= length)
        files = insert_column(files, where, data[ends[active] - length], active, length)
    return files


def least_by_window(data: np.ndarray, ends: np.ndarray, lengths: np.ndarray, owners: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of `width` symbols: its string, its start there, and the least owner of a string that has it."""
    files = sorted_suffixes(data, ends, lengths)
    strings, starts, groups, group, least = [], [], [], -1, []
    for _, (shared, suffix) in files.blocks("shared", "suffix"):
        suffix = suffix.astype(np.int64)
        length = suffix & ((1 << LENGTH_BITS) - 1)
        number = group + np.cumsum(shared < width)
        whole = np.flatnonzero(length >= width)
        group = int(number[-1])
        strings.append(suffix[whole] >> LENGTH_BITS)
        starts.append(lengths[strings[-1]] - length[whole])
        groups.append(number[whole])
    files.close()
    string, start, number = np.concatenate(strings), np.concatenate(starts), np.concatenate(groups)
    if len(number) == 0:
        return string, start, number
    heads = np.flatnonzero(np.concatenate([[True], number[1:] != number[:-1]]))
    least = np.minimum.reduceat(owners[string], heads)
    return string, start, np.repeat(least, np.diff(np.append(heads, len(number))))
