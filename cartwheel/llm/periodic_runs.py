"""Periodic runs: stretches of words that repeat with a fixed period, as boilerplate loops and stuck generators leave them.

A run's last square (its last two periods) starts at a word whose suffix shares exactly one period of words with the
suffix one period on. So the two stand in different children of an interval of the suffix array whose common prefix
is that long. For each such interval, the suffixes of its smaller side look up, in the inverse suffix array, whether
the suffix one period before or behind stands in the other side. Every square found is rotated to the left as far as
the words repeat; squares of one stretch merge into a run with the smallest period.

Many documents share one suffix array. It holds only words inside passages that occur twice in their document, as
all words of a run do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cartwheel.llm.common import blocks, extended, utf8

#: Bytes that separate words: space and the control characters from tab to carriage return.
SEPARATES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BLOCK_BYTES = 2 << 20
#: Suffixes that look up their partners at once.
LOOKUPS = 1 << 20


@dataclass(frozen=True)
class Words:
    """The words of some rows: their texts, a number for each different word, and where each row's words start."""

    texts: pa.LargeBinaryArray
    ids: np.ndarray
    at: np.ndarray


def split(raw: np.ndarray, at: np.ndarray) -> Words:
    """Words of UTF-8 rows that start at the offsets ``at``."""
    inside = ~SEPARATES[raw]
    before = np.append(False, inside[:-1])[: len(raw)]
    before[at[:-1][at[:-1] < len(raw)]] = False
    starts = np.flatnonzero(inside & ~before)
    letters = np.append(0, np.cumsum(inside))
    offsets = np.append(letters[starts], letters[-1])
    texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(raw[inside])])
    return Words(texts, np.asarray(texts.dictionary_encode().indices, np.int64), np.searchsorted(starts, at))


def repeated(words: Words, length: int) -> np.ndarray:
    """Whether each word stands in a passage of ``length`` words that its row holds twice (rarely, also others)."""
    n = len(words.ids)
    row = np.repeat(np.arange(len(words.at) - 1), np.diff(words.at))
    mark = np.zeros(max(n - length + 1, 0), np.uint64)
    for i in range(length):
        mark = (mark ^ mark >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + words.ids[i : i + len(mark)].astype(np.uint64)
    mark = (mark ^ mark >> np.uint64(31)) * np.uint64(0x94D049BB133111EB) + row[: len(mark)].astype(np.uint64)
    whole = np.flatnonzero(row[: len(mark)] == row[length - 1 :]) if len(mark) else np.zeros(0, np.int64)
    ordered = np.sort(mark[whole])
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    start = whole[np.isin(mark[whole], again)]
    depth = np.bincount(start, minlength=n + 1) - np.bincount(start + length, minlength=n + 1)
    return np.cumsum(depth)[:n] > 0


class SuffixArray:
    """Suffixes of a sequence in order, with the lengths of their common prefixes.

    ``ranks[j]`` tells, for each position, the rank of the 2**j symbols from there on: equal ranks mean equal stretches.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.size = len(symbols)
        self.ranks = [np.unique(symbols, return_inverse=True)[1].astype(np.int32)]
        while True:
            rank, step = self.ranks[-1], 1 << len(self.ranks) - 1
            behind = np.zeros(self.size, np.int64)
            behind[: max(self.size - step, 0)] = rank[step:] + 1
            pair = rank.astype(np.int64) * (self.size + 1) + behind
            self.order = np.argsort(pair, kind="stable")
            new = np.append(0, np.cumsum(np.diff(pair[self.order]) != 0)).astype(np.int32)
            self.place = np.empty(self.size, np.int32)
            self.place[self.order] = new
            if new[-1] == self.size - 1:
                break
            self.ranks.append(self.place)
        self.common = np.append(-1, self.extend(self.order[:-1], self.order[1:], 1))

    def extend(self, a: np.ndarray, b: np.ndarray, direction: int) -> np.ndarray:
        """How many symbols are equal from positions ``a`` and ``b`` on, to the right (1) or before them to the left (-1)."""
        found = np.zeros(len(a), np.int64)
        for level in range(len(self.ranks) - 1, -1, -1):
            shift = found if direction == 1 else -found - (1 << level)
            x, y = a + shift, b + shift
            able = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < self.size)
            same = np.flatnonzero(able)
            same = same[self.ranks[level][x[same]] == self.ranks[level][y[same]]]
            found[same] += 1 << level
        return found

    def intervals(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every border between suffixes with a common prefix, and the first and last suffix that share that prefix.

        Borders of equal prefixes are taken from the left, so each splits its interval into two sides.
        """
        border = np.flatnonzero(self.common > 0)
        depth, least = self.common[border], [self.common]
        while 2 << len(least) - 1 <= self.size:
            half = 1 << len(least) - 1
            least.append(np.minimum(least[-1][:-half], least[-1][half:]))
        first, last = border - 1, border + 1  # candidates for the next smaller prefix to the left and right
        for level in range(len(least) - 1, -1, -1):
            span = 1 << level
            move = np.flatnonzero(first - span + 1 >= 0)
            move = move[least[level][first[move] - span + 1] > depth[move]]
            first[move] -= span
            move = np.flatnonzero(last + span <= self.size)
            move = move[least[level][last[move]] >= depth[move]]
            last[move] += span
        return border, first, last - 1

    def squares(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and period of every square whose next word breaks the period."""
        border, first, last = self.intervals()
        depth, left = self.common[border], border - first <= last - border + 1
        low, high = np.where(left, first, border), np.where(left, border - 1, last)  # the smaller side
        other_low, other_high = np.where(left, border, first), np.where(left, last, border - 1)
        total, found = np.append(0, np.cumsum(high - low + 1)), [(np.zeros(0, np.int64),) * 2]
        at = 0
        while at < len(border):
            until = max(at + 1, int(np.searchsorted(total, total[at] + LOOKUPS, side="right")) - 1)
            which = np.repeat(np.arange(at, until), (high - low + 1)[at:until])
            suffix = self.order[low[which] + np.arange(len(which)) - (total[which] - total[at])]
            for sign in (1, -1):
                partner = suffix + sign * depth[which]
                inside = np.flatnonzero((partner >= 0) & (partner < self.size))
                place, of = self.place[partner[inside]], which[inside]
                hit = inside[(place >= other_low[of]) & (place <= other_high[of])]
                found.append((np.minimum(suffix[hit], partner[hit]), depth[which[hit]]))
            at = until
        start, period = (np.concatenate(x) for x in zip(*found))
        return start, period


def runs(words: Words, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run of at least two periods and ``shortest`` words, by start, then period."""
    kept = np.flatnonzero(repeated(words, max((shortest + 1) // 2, 1)))
    if not len(kept):
        return (np.zeros(0, np.int64),) * 3
    row = np.searchsorted(words.at, kept, side="right") - 1
    part = np.append(0, np.cumsum((np.diff(kept) > 1) | (np.diff(row) > 0)))
    # each stretch of kept words has its own symbols and ends with one that occurs nowhere else
    place = np.arange(len(kept)) + part
    symbols = np.empty(place[-1] + 2, np.int64)
    words_at = np.zeros(len(symbols), np.int64)
    ends = np.append(np.flatnonzero(np.diff(part)), len(kept) - 1)
    kinds = int(words.ids.max()) + 2
    symbols[place], symbols[place[ends] + 1] = part * kinds + words.ids[kept] + 1, part[ends] * kinds
    words_at[place] = kept
    suffixes = SuffixArray(symbols)
    start, period = suffixes.squares()
    rotated = suffixes.extend(start, start + period, -1)
    start, end = words_at[start - rotated], words_at[start] + 2 * period
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    first = np.append(True, (np.diff(start) != 0) | (np.diff(end) != 0))[: len(start)]
    first &= end - start >= np.maximum(shortest, 2 * period)
    start, end, period = start[first], end[first], period[first]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def with_runs(documents: DataFrame, *, text: str = "text", shortest: int = 12) -> DataFrame:
    """Add every text's periodic ``runs`` and its ``collapsed`` text, which keeps only the first period of each run.

    Words are separated by spaces and ASCII line or tab characters. A run is a longest stretch of at least ``shortest``
    words in which each word equals the one a period before, at least two periods long; ``runs`` tells start, length
    and smallest period in words, by start, then period. The collapsed text joins the kept words by single spaces.
    A null text counts as empty: no runs, and empty collapsed text. Columns of these names in the input are replaced.
    """
    kept = documents.drop("runs", "collapsed")
    schema = extended(kept, "runs array<struct<start: long, length: long, period: long>>, collapsed string")
    kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, at = utf8(batch.column(text))
            for i, j in blocks(at, BLOCK_BYTES):
                words = split(raw[at[i] : at[j]], at[i : j + 1] - at[i])
                start, end, period = runs(words, shortest)
                row = np.searchsorted(words.at, start, side="right") - 1
                values = pa.StructArray.from_arrays([pa.array(x) for x in (start - words.at[row], end - start, period)], fields=list(kind))
                listed = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(j - i + 1)), pa.int32()), values)
                change = np.bincount(start + period, minlength=len(words.ids) + 1) - np.bincount(end, minlength=len(words.ids) + 1)
                stays = np.cumsum(change)[: len(words.ids)] == 0
                texts = words.texts.filter(pa.array(stays)).cast(pa.large_string())
                lists = pa.LargeListArray.from_arrays(pa.array(np.append(0, np.cumsum(stays))[words.at]), texts)
                joined = pc.binary_join(lists.cast(pa.list_(pa.large_string())), pa.scalar(" ", pa.large_string())).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*batch.slice(i, j - i).columns, listed, joined], [*batch.schema.names, "runs", "collapsed"])

    return kept.mapInArrow(find, schema)
