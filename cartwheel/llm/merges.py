"""Byte-pair merges of many short byte strings at once, as rows of padded numpy matrices."""

from __future__ import annotations

from collections.abc import Iterable
from heapq import heappop, heappush

import numpy as np

NONE = np.int32(2**31 - 1)
LONG = 256
ROWS = 1 << 14


class PairMerger:
    """Merges the pair of lowest id, leftmost first, until no known pair is left.

    ``pairs`` maps (left id, right id) to the merged id; a lower merged id merges earlier.
    ``inner`` and ``last`` give the first id of each byte value, ``last`` for a string's final byte.
    """

    def __init__(self, pairs: dict[tuple[int, int], int], inner: np.ndarray, last: np.ndarray) -> None:
        self.pairs = pairs
        self.inner, self.last = inner.astype(np.int32), last.astype(np.int32)
        keys = np.array([left << 32 | right for left, right in pairs], np.int64)
        merged = np.fromiter(pairs.values(), np.int32, len(pairs))
        self.bits = int(np.ceil(np.log2(len(keys) + 1))) + 2
        self.keys, self.merged = np.full(1 << self.bits, -1, np.int64), np.full(1 << self.bits, NONE)
        slot = self._slot(keys)
        while len(keys):  # linear probing: the first claimant of a free slot stays, the others move on
            free = np.flatnonzero(self.keys[slot] == -1)
            placed = free[np.unique(slot[free], return_index=True)[1]]
            self.keys[slot[placed]], self.merged[slot[placed]] = keys[placed], merged[placed]
            rest = np.ones(len(keys), bool)
            rest[placed] = False
            keys, merged, slot = keys[rest], merged[rest], (slot[rest] + 1) % len(self.keys)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).view(np.int64)

    def merged_ids(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged id of each pair; ``NONE`` where there is none or an id is padding (-1)."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slot = self._slot(keys)
        at = self.keys[slot]
        found = np.where((at == keys) & (keys >= 0), self.merged[slot], NONE)
        moving = np.flatnonzero((at != keys) & (at != -1) & (keys >= 0))
        while len(moving):
            slot[moving] = (slot[moving] + 1) % len(self.keys)
            at = self.keys[slot[moving]]
            hit = at == keys[moving]
            found[moving[hit]] = self.merged[slot[moving[hit]]]
            moving = moving[~hit & (at != -1)]
        return found.reshape(left.shape)

    def merge(self, strings: Iterable[bytes]) -> list[bytes]:
        """Each string's ids after all merges, packed as little-endian unsigned 32-bit integers."""
        strings = list(strings)
        sizes = np.fromiter(map(len, strings), np.int64, len(strings))
        found = [b""] * len(strings)
        for row in np.flatnonzero(sizes > LONG):
            found[row] = self.merge_long(strings[row]).astype("<u4").tobytes()
        bucket = np.where(sizes > 16, -(-sizes // 8) * 8, sizes)  # longer strings are rare and share wider rows
        order = np.argsort(bucket, kind="stable")
        order = order[(sizes[order] > 0) & (sizes[order] <= LONG)]
        cuts = np.flatnonzero(np.diff(bucket[order])) + 1
        for group in np.split(order, cuts):
            for rows in np.split(group, range(ROWS, len(group), ROWS)):
                if len(rows):
                    self._merge_rows([strings[i] for i in rows], sizes[rows], rows.tolist(), found)
        return found

    def _merge_rows(self, strings: list[bytes], sizes: np.ndarray, places: list[int], found: list[bytes]) -> None:
        width = int(sizes.max())
        ids = np.full((len(sizes), width), -1, np.int32)
        filled = np.arange(width) < sizes[:, None]
        raw = np.frombuffer(b"".join(strings), np.uint8)
        ids[filled] = self.inner[raw]
        ids[np.arange(len(sizes)), sizes - 1] = self.last[raw[np.cumsum(sizes) - 1]]
        done, rows = np.full_like(ids, -1), np.arange(len(sizes))
        pairs = self.merged_ids(ids[:, :-1], ids[:, 1:])
        while pairs.shape[1]:
            best = pairs.argmin(axis=1)
            low = pairs[np.arange(len(rows)), best]
            live = low != NONE
            if not live.all():
                done[rows[~live], : ids.shape[1]] = ids[~live]
                rows, ids, pairs, best, low = rows[live], ids[live], pairs[live], best[live], low[live]
                if not len(rows):
                    break
            n, each = len(rows), np.arange(len(rows))
            ids[each, best] = low
            kept = np.ones(ids.shape, bool)
            kept[each, best + 1] = False
            ids = ids[kept].reshape(n, -1)
            kept = np.ones(pairs.shape, bool)
            kept[each, best] = False
            pairs = pairs[kept].reshape(n, -1)
            for side in (best - 1, best):
                at = np.flatnonzero((side >= 0) & (side < pairs.shape[1]))
                pairs[at, side[at]] = self.merged_ids(ids[at, side[at]], ids[at, side[at] + 1])
        done[rows, : ids.shape[1]] = ids
        packed = done[done >= 0].astype("<u4").tobytes()
        end = 0
        for place, n in zip(places, (4 * (done >= 0).sum(axis=1)).tolist()):
            found[place] = packed[end : end + n]
            end += n

    def merge_long(self, string: bytes) -> np.ndarray:
        """Ids of one long string: a queue gives the lowest pair, links between ids tell its new neighbours."""
        raw = np.frombuffer(string, np.uint8)
        start = self.inner[raw]
        start[-1] = self.last[raw[-1]]
        low = self.merged_ids(start[:-1], start[1:])
        at = np.flatnonzero(low != NONE)
        queue = np.sort(low[at].astype(np.int64) << 32 | at).tolist()  # a sorted list is a heap
        ids, end = start.tolist(), len(start)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        gone = bytearray(end)
        while queue:
            merged, left = divmod(heappop(queue), 1 << 32)
            right = after[left]
            if gone[left] or right == end or self.pairs.get((ids[left], ids[right])) != merged:
                continue  # an earlier merge took one of the two
            ids[left], gone[right], after[left] = merged, 1, after[right]
            if after[left] < end:
                before[after[left]] = left
            for first in (before[left], left):
                if first >= 0 and after[first] < end:
                    new = self.pairs.get((ids[first], ids[after[first]]))
                    if new is not None:
                        heappush(queue, new << 32 | first)
        return np.array(ids, np.int32)[np.frombuffer(gone, np.uint8) == 0]
