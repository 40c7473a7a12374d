"""Removes passages that stand earlier in the corpus, found by a distributed merge sort of suffixes.

Only suffixes at anchors are sorted. A window of the repeat length is anchored at the substring of
least hash in it, so equal windows have equal anchors, and a run of windows shares one. Anchors that
occur once can't lie in a repeat and are dropped first. The other suffixes are sorted where they are,
front-coded (shared prefix length and the rest) and exchanged by anchor; a loser tree merges the runs
and never compares a prefix again that is known to be shared. The prefix lengths between neighbours
then tell which windows are equal, and all but the first of each are marked.

An anchor that very many documents share would bring all their suffixes together. Windows with such an anchor
are exchanged by a 128-bit hash of the whole window instead, each one once from every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import blocks, extended, read_table, utf8

LENGTH = 100
ANCHOR = 24
PLACE_BITS = 24
#: Bytes of text whose anchors are gathered or sorted at once.
AT_ONCE = 1 << 22
#: Bytes of text whose windows are hashed at once, few enough that the temporaries stay in cache.
HASHED_AT_ONCE = 1 << 18
#: Documents, about, from which common anchors are told, and how often one must stand there at least.
SAMPLE, OFTEN = 4000, 16
#: Windows at common anchors that a task gathers before it sends them on.
WINDOWS_HELD = 1 << 19
#: A window by the hash of its bytes: where it starts in which document.
WINDOW = np.dtype([("hash", "<u8"), ("check", "<u8"), ("key", "<i8"), ("start", "<i8"), ("tie", "<i4")])
#: Key that stands for a null one: the least.
NULL_KEY = -(2**63)


def gram_hashes(raw: np.ndarray, length: int = ANCHOR, factor: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes that start at each place."""
    h, size, parts = raw.astype(np.uint64) + np.uint64(1), 1, {}
    while size <= length:
        parts[size] = h, factor
        h = h[:-size] * np.uint64(factor) + h[size:] if len(h) > size else h[:0]
        factor, size = factor * factor % 2**64, 2 * size
    n, total, at = len(raw) - length + 1, np.zeros(max(len(raw) - length + 1, 0), np.uint64), 0
    for size in sorted(parts, reverse=True):
        if at + size <= length and n > 0:
            total = total * np.uint64(parts[size][1]) + parts[size][0][at : at + n]
            at += size
    total ^= total >> np.uint64(29)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return total ^ total >> np.uint64(32)


@dataclass
class Anchors:
    """Runs of windows with one anchor: its place, first and last window start, document and 48-bit hash."""

    place: np.ndarray
    first: np.ndarray
    last: np.ndarray
    row: np.ndarray
    gram: np.ndarray


def anchors(raw: np.ndarray, at: np.ndarray) -> Anchors:
    """The anchors of all windows of ``LENGTH`` bytes that lie within one document (``at``: their offsets)."""
    found = []
    for begin in range(0, max(len(raw) - LENGTH + 1, 0), HASHED_AT_ONCE):
        part = raw[begin : begin + HASHED_AT_ONCE + LENGTH - 1]
        hashes = gram_hashes(part)
        places = np.arange(len(hashes), dtype=np.uint64)
        least, size, wanted = hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | places, 1, LENGTH - ANCHOR + 1
        while 2 * size <= wanted:
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        if size < wanted:
            least = np.minimum(least[: -(wanted - size)], least[wanted - size :])
        start = np.arange(len(least)) + begin
        row = np.searchsorted(at, start, side="right") - 1
        inside = start + LENGTH <= at[row + 1]
        start, row, place = start[inside], row[inside], (least[inside] & np.uint64(2**PLACE_BITS - 1)).astype(np.int64)
        if len(start):
            cut = np.flatnonzero((np.diff(place) != 0) | (np.diff(row) != 0)) + 1
            first = np.append(0, cut)
            found.append((place[first] + begin, start[first], start[np.append(cut, len(start)) - 1], row[first], hashes[place[first]] >> np.uint64(16)))
    return Anchors(*(np.concatenate(x) for x in zip(*found))) if found else Anchors(*[np.zeros(0, np.int64)] * 4, np.zeros(0, np.uint64))


def packed(grams: np.ndarray) -> bytes:
    """48-bit hashes in six bytes each."""
    return np.ascontiguousarray(grams.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpacked(content: bytes) -> np.ndarray:
    """The hashes that ``packed`` wrote."""
    wide = np.zeros((len(content) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(content, np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel().astype(np.uint64)


def common_anchors(documents: DataFrame, parts: int) -> np.ndarray:
    """Hashes of anchors so common that one alone would fill a part of ``parts``, judged from a sample of documents."""
    share = SAMPLE / max(documents.count(), 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, at = utf8(batch.column("text"))
            for i, j in blocks(at, AT_ONCE):
                gram, n = np.unique(anchors(raw[at[i] : at[j]], at[i : j + 1] - at[i]).gram.astype(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.append(gram, -1)), pa.array(np.append(n, n.sum()))], ["gram", "n"])

    drawn = documents.where(F.pmod(F.xxhash64("key"), F.lit(1_000_003)) < share * 1_000_003)
    table = drawn.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") >= OFTEN).toArrow()
    gram, n = table.column("gram").to_numpy(), table.column("n").to_numpy()  # -1 stands for all anchors
    return np.sort(gram[(gram >= 0) & (n * parts > n[gram < 0].sum())]).astype(np.uint64)


def hashed_windows(raw: np.ndarray, at: np.ndarray, found: Anchors, keys: np.ndarray, ties: np.ndarray) -> np.ndarray:
    """All windows of some anchors of a block, as ``WINDOW`` rows."""
    size = found.last - found.first + 1
    start = np.arange(size.sum()) + np.repeat(found.first - np.cumsum(size) + size, size)
    row, windows = np.repeat(found.row, size), np.zeros(len(start), WINDOW)
    for begin in range(0, len(raw), HASHED_AT_ONCE):
        i, j = np.searchsorted(start, [begin, begin + HASHED_AT_ONCE])
        if i < j:
            part = raw[begin : begin + HASHED_AT_ONCE + LENGTH - 1]
            for name, factor in (("hash", 0xD6E8FEB86659FD93), ("check", 0xA0761D6478BD642F)):
                windows[name][i:j] = gram_hashes(part, LENGTH, factor)[start[i:j] - begin]
    windows["key"], windows["tie"], windows["start"] = keys[row], ties[row], start - at[row]
    return windows


def told_apart(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first of each set of equal windows, by hash, and all windows that stand after an equal one."""
    windows = windows[np.lexsort([windows[c] for c in ("start", "tie", "key", "check", "hash")])]
    new = np.ones(len(windows), bool)
    new[1:] = (windows["hash"][1:] != windows["hash"][:-1]) | (windows["check"][1:] != windows["check"][:-1])
    firsts = windows[new]
    own = firsts[np.cumsum(new) - 1]
    return firsts, windows[(windows["key"] != own["key"]) | (windows["tie"] != own["tie"]) | (windows["start"] != own["start"])]


def covered(windows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Keys, ties and byte ranges that some windows cover; those that touch make one range."""
    windows = windows[np.lexsort([windows[c] for c in ("start", "tie", "key")])]
    key, tie, start = windows["key"], windows["tie"], windows["start"]
    new = np.ones(len(windows) + 1, bool)
    new[1:-1] = (key[1:] != key[:-1]) | (tie[1:] != tie[:-1]) | (start[1:] - start[:-1] > LENGTH)
    first, last = new[:-1], new[1:]
    return key[first], tie[first], start[first], start[last] + LENGTH


def repeated_anchors(documents: DataFrame, parts: int, common: np.ndarray) -> DataFrame:
    """``key`` and ``grams``: packed hashes of the document's anchors that occur more than once in the corpus.

    Those in ``common`` are known to, and aren't brought together.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, at = utf8(batch.column("text"))
            keys = batch.column("key").to_numpy()
            for i, j in blocks(at, AT_ONCE):
                found = anchors(raw[at[i] : at[j]], at[i : j + 1] - at[i])
                part = (np.where(np.isin(found.gram, common), found.row.astype(np.uint64), found.gram) % np.uint64(parts)).astype(np.int32)
                order = np.lexsort((found.row, found.gram, part))
                gram, row, part = found.gram[order], found.row[order], part[order]
                third = np.zeros(len(gram), bool)  # two of a document tell that an anchor repeats
                third[2:] = (gram[2:] == gram[:-2]) & (row[2:] == row[:-2])
                gram, row, part = gram[~third], row[~third], part[~third]
                cut = np.append(0, np.flatnonzero(np.diff(part)) + 1) if len(part) else np.zeros(0, np.int64)
                ends = np.append(cut[1:], len(part))
                rows = [(part[a], packed(gram[a:b]), row[a:b].astype("<u2").tobytes(), keys[i:j].tobytes()) for a, b in zip(cut, ends)]
                yield batch_of(rows, ["part", "grams", "rows", "keys"], [pa.int32(), pa.binary(), pa.binary(), pa.binary()])

    def repeated(table: pa.Table) -> pa.Table:
        grams, keys = [], []
        for one in table.select(["grams", "rows", "keys"]).to_pylist():
            grams.append(unpacked(one["grams"]))
            keys.append(np.frombuffer(one["keys"], np.int64)[np.frombuffer(one["rows"], "<u2")])
        gram, key = np.concatenate(grams), np.concatenate(keys)
        order = np.argsort(gram, kind="stable")
        gram, key = gram[order], key[order]
        same = gram[1:] == gram[:-1]
        again = np.append(same, False) | np.append(False, same) | np.isin(gram, common)
        gram, key = gram[again], key[again]
        order = np.argsort(key, kind="stable")
        gram, key = gram[order], key[order]
        cut = np.append(0, np.flatnonzero(np.diff(key)) + 1) if len(key) else np.zeros(0, np.int64)
        rows = [(key[a], packed(gram[a:b])) for a, b in zip(cut, np.append(cut[1:], len(key)))]
        return pa.Table.from_batches([batch_of(rows, ["key", "grams"], [pa.int64(), pa.binary()])])

    rows = documents.mapInArrow(gather, "part int, grams binary, rows binary, keys binary")
    return rows.groupBy("part").applyInArrow(repeated, "key long, grams binary")


def batch_of(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    """A record batch from row tuples."""
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def shared_prefixes(strings: list[bytes]) -> np.ndarray:
    """How many bytes each string shares with the one before it; 0 for the first."""
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    matrix = np.zeros((len(strings), int(sizes.max(initial=0)) + 1), np.uint8)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = np.frombuffer(b"".join(strings), np.uint8)
    differ = matrix[1:] != matrix[:-1]
    differ[np.arange(len(differ)), np.minimum(sizes[1:], sizes[:-1])] = True
    return np.append(0, differ.argmax(axis=1))[: len(strings)]


#: What a front-coded run holds of each suffix besides its text, and each field's type.
FIELDS = {"shared": "u1", "rest": "u1", "before_shared": "u1", "before_rest": "u1", "nearest": "u1", "key": "<i8", "tie": "<i4", "place": "<i8"}


def front_coded(items: list[tuple[bytes, bytes, int, int, int, int]]) -> bytes:
    """A sorted run of (suffix, reversed bytes before it, distance of its last window, key, tie, place)."""
    suffix, before, *numbers = zip(*items)
    columns = {}
    texts = []
    for name, strings in (("", suffix), ("before_", before)):
        shared = shared_prefixes(strings)
        columns[name + "shared"] = shared
        columns[name + "rest"] = np.fromiter(map(len, strings), np.int64, len(strings)) - shared
        texts.append(b"".join([s[n:] for s, n in zip(strings, shared.tolist())]))
    columns.update(zip(("nearest", "key", "tie", "place"), numbers))
    head = np.array([len(items), len(texts[0])], "<i8").tobytes()
    fields = b"".join(np.array(columns[f], kind).tobytes() for f, kind in FIELDS.items())
    return zstandard.compress(head + fields + texts[0] + texts[1])


def opened(run: bytes) -> tuple[dict[str, np.ndarray], bytes, np.ndarray]:
    """A run's fields, the rests of its suffixes, and a matrix of the reversed bytes before them."""
    run = zstandard.decompress(run)
    (n, size), at, fields = np.frombuffer(run, "<i8", 2), 16, {}
    for name, kind in FIELDS.items():
        fields[name] = np.frombuffer(run, kind, n, at).astype(np.int64)
        at += fields[name].size * np.dtype(kind).itemsize
    shared, rest = fields["before_shared"], fields["before_rest"]
    before = np.zeros((n, LENGTH), np.uint8)
    columns = np.arange(LENGTH)
    before[(columns >= shared[:, None]) & (columns < (shared + rest)[:, None])] = np.frombuffer(run, np.uint8, offset=at + size)
    source = np.maximum.accumulate(np.where(columns >= shared[:, None], np.arange(n)[:, None], 0), axis=0)
    return fields, run[at : at + size], before[source, columns]


def suffixes(fields: dict[str, np.ndarray], rests: bytes) -> Iterator[tuple[int, bytes]]:
    """Each suffix of a run with the length of the prefix it shares with the one before."""
    now, at = b"", 0
    for shared, rest in zip(fields["shared"].tolist(), fields["rest"].tolist()):
        now = now[:shared] + rests[at : at + rest]
        at += rest
        yield shared, now


def merged(runs: list[Iterator[tuple[int, bytes]]]) -> tuple[list[int], list[int]]:
    """Merge sorted runs: the run of each suffix in order, and the prefix it shares with the one before.

    A loser tree whose players remember how much they share with the last winner. The one that shares
    more comes first; only equals are compared, from there on.
    """
    size = 1 << max(len(runs) - 1, 0).bit_length()
    end = (-1, b"")
    now = [next(r, end) for r in runs] + [end] * (size - len(runs))
    text, known = [t for _, t in now], [h for h, _ in now]  # known: shared with the last winner, -1 at a run's end
    loser = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        if known[a] < 0:
            return a, b
        x, y, h = text[a], text[b], known[a]
        n = min(len(x), len(y))
        if x[h:n] == y[h:n]:
            h = n
        else:
            while x[h : h + 8] == y[h : h + 8]:
                h += 8
            while x[h] == y[h]:
                h += 1
        first, second = (a, b) if x[h:] <= y[h:] else (b, a)
        known[second] = h
        return first, second

    up = {size + i: i for i in range(size)}
    for node in range(size - 1, 0, -1):
        up[node], loser[node] = play(up[2 * node], up[2 * node + 1])
    winner, order, shared = up[1], [], []
    while known[winner] >= 0:
        order.append(winner)
        shared.append(known[winner])
        known[winner], text[winner] = next(runs[winner], end)
        node = (winner + size) >> 1
        while node:
            other = loser[node]
            if known[other] > known[winner]:
                winner, loser[node] = other, winner
            elif known[other] == known[winner] >= 0:
                winner, loser[node] = play(winner, other)
            node >>= 1
    return order, shared


def repeats_in(runs: list[bytes]) -> tuple[np.ndarray, ...]:
    """Keys, ties and byte ranges of the windows in some runs that stand earlier in one of them."""
    parts = [opened(run) for run in runs]
    order, shared = merged([suffixes(fields, rests) for fields, rests, _ in parts])
    order, shared = np.array(order), np.array(shared)
    starts = np.append(0, np.cumsum([len(f["key"]) for f, _, _ in parts]))
    index = np.zeros(len(order), np.int64)
    for run in range(len(parts)):
        here = np.flatnonzero(order == run)
        index[here] = starts[run] + np.arange(len(here))
    alone = (shared < ANCHOR) & (np.append(shared[1:], 0) < ANCHOR)
    group = np.cumsum(shared < ANCHOR)[~alone]
    index, shared = index[~alone], np.where(np.append(True, np.diff(group) > 0) if len(group) else alone[:0], 0, shared[~alone])
    fields = {name: np.concatenate([f[name] for f, _, _ in parts])[index] for name in FIELDS}
    before = np.concatenate([b for _, _, b in parts])[index]
    farthest, nearest = fields["before_shared"] + fields["before_rest"], fields["nearest"]
    rank = np.empty(len(index), np.int64)
    rank[np.lexsort((fields["place"], fields["tie"], fields["key"]))] = np.arange(len(index))
    low, high = np.full(len(index), LENGTH), np.full(len(index), -1)
    left = np.zeros(len(index), np.int64)  # class of equal bytes before the anchor, so far
    for distance in range(LENGTH - ANCHOR + 1):
        here = np.flatnonzero((nearest <= distance) & (farthest >= distance))
        right = np.cumsum(shared < LENGTH - distance)
        kind = right[here] * (len(index) + 1) + left[here]
        by = np.lexsort((rank[here], kind))
        again = here[by[1:][kind[by[1:]] == kind[by[:-1]]]]
        low[again] = np.minimum(low[again], distance)
        high[again] = distance
        if distance < LENGTH - ANCHOR:
            left = np.unique(left * 256 + before[:, distance], return_inverse=True)[1]
    some = high >= 0
    place = fields["place"][some]
    return fields["key"][some], fields["tie"][some], place - high[some], place - low[some] + LENGTH


def united(ranges: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """The ranges (key, tie, start, end) with those of a document that touch made one."""
    found: list[tuple[int, int, int, int]] = []
    for key, tie, start, end in sorted(ranges):
        if found and found[-1][:2] == (key, tie) and start <= found[-1][3]:
            found[-1] = key, tie, found[-1][2], max(end, found[-1][3])
        else:
            found.append((key, tie, start, end))
    return found


#: What tasks exchange, with types: suffix runs and hashed windows for a part, or ranges found already.
EXCHANGED = {"part": pa.int32(), "run": pa.binary(), "windows": pa.binary(), "key": pa.int64(), "tie": pa.int32(), "start": pa.int64(), "end": pa.int64()}


def dealt(documents: DataFrame, parts: int) -> DataFrame:
    """Suffixes at repeated anchors, and windows at common ones, by the part in which equal ones meet."""
    common = common_anchors(documents.select("key", "text"), parts)
    wanted = repeated_anchors(documents.select("key", "text"), parts, common).groupBy("key").agg(F.collect_list("grams").alias("grams"))
    names, kinds = list(EXCHANGED), list(EXCHANGED.values())

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[int, dict[tuple[bytes, bytes, int], tuple[int, int, int]]] = {}
        held, windows = 0, []
        for batch in batches:
            raw, at = utf8(batch.column("text"))
            keys, ties, lists = batch.column("key").to_pylist(), batch.column("tie").to_pylist(), batch.column("grams").to_pylist()
            for i, j in blocks(at, AT_ONCE):
                text, copies = raw[at[i] : at[j]].tobytes(), []
                found = anchors(raw[at[i] : at[j]], at[i : j + 1] - at[i])
                known = np.concatenate([unpacked(b"".join(lists[d])) | np.uint64((d - i) << 48) for d in range(i, j)])
                chosen = np.flatnonzero(np.isin(found.gram | found.row.astype(np.uint64) << np.uint64(48), known))
                shared = np.isin(found.gram[chosen], common)
                for begin in range(0, int(shared.sum()), WINDOWS_HELD // LENGTH):
                    some = chosen[shared][begin : begin + WINDOWS_HELD // LENGTH]
                    often = Anchors(*(x[some] for x in (found.place, found.first, found.last, found.row, found.gram)))
                    windows.append(hashed_windows(raw[at[i] : at[j]], at[i : j + 1] - at[i], often, np.array(keys[i:j]), np.array(ties[i:j])))
                    if sum(map(len, windows)) > WINDOWS_HELD:
                        yield from by_hash(windows)
                        windows = []
                chosen = chosen[~shared]
                part = (found.gram[chosen] % np.uint64(parts)).astype(np.int64).tolist()
                rows = (found.row[chosen] + i).tolist()
                for p, d, place, first, last in zip(part, rows, *(x[chosen].tolist() for x in (found.place, found.first, found.last))):
                    what = text[place : last + LENGTH], text[first:place][::-1], place - last
                    base = int(at[d] - at[i])
                    one, run = (keys[d], ties[d], place - base), runs.setdefault(p, {})
                    other = run.setdefault(what, one)
                    if other is not one:  # of equal suffixes here only the first travels on; the rest are repeats of it
                        if one != other:
                            run[what], (key, tie, at_) = min(one, other), max(one, other)
                            copies.append((key, tie, at_ - len(what[1]), at_ - what[2] + LENGTH))
                    else:
                        held += len(what[0]) + 200
                yield batch_of([(-1 - c[0] % parts, None, None, *c) for c in united(copies)], names, kinds)
                if held > 64 << 20:
                    yield batch_of([(p, coded(run), None, None, None, None, None) for p, run in runs.items()], names, kinds)
                    runs, held = {}, 0
        yield batch_of([(p, coded(run), None, None, None, None, None) for p, run in runs.items()], names, kinds)
        if windows:
            yield from by_hash(windows)

    def by_hash(windows: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Of equal windows only the first travels on; the rest are repeats of it."""
        firsts, again = told_apart(np.concatenate(windows))
        ranges = zip(*(x.tolist() for x in covered(again)))
        yield batch_of([(-1 - c[0] % parts, None, None, *c) for c in ranges], names, kinds)
        part = (firsts["hash"] % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        ends = np.cumsum(np.bincount(part, minlength=parts))
        rows = [(p, None, firsts[order[a:b]].tobytes(), None, None, None, None) for p, (a, b) in enumerate(zip([0, *ends], ends)) if a < b]
        yield batch_of(rows, names, kinds)

    def coded(run: dict[tuple[bytes, bytes, int], tuple[int, int, int]]) -> bytes:
        return front_coded([(*what, *one) for what, one in sorted(run.items())])

    return documents.join(wanted, "key").mapInArrow(sort, "part int, run binary, windows binary, key long, tie int, start long, end long")


def repeated_ranges(documents: DataFrame, parts: int) -> DataFrame:
    """Byte ranges (``start`` to ``end``) of every document, by ``key`` and ``tie``, that stand earlier in the corpus."""
    names = ["key", "tie", "start", "end"]

    def find(table: pa.Table) -> pa.Table:
        runs, windows = ([x for x in table.column(c).to_pylist() if x is not None] for c in ("run", "windows"))
        found = [repeats_in(runs)] if runs else []
        if windows:
            found.append(covered(told_apart(np.concatenate([np.frombuffer(w, WINDOW) for w in windows]))[1]))
        if not found:
            return table.select(names)
        return pa.concat_tables([pa.table([pa.array(x, EXCHANGED[c]) for x, c in zip(f, names)], names) for f in found])

    return dealt(documents, parts).groupBy("part").applyInArrow(find, "key long, tie int, start long, end long")


def without_repeats(documents: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``kept`` (the remaining UTF-8 bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` to every row.

    A byte is removed when a string of 100 bytes covers it that also starts earlier: in a document of smaller
    ``key`` or before it in the same document. Null text counts as empty, a null key as the least. Rows that
    share a key and text count as one document; rows that share only the key are told apart by their text.
    Columns of the added names are replaced.
    """
    added = ["kept", "n_bytes", "n_removed", "n_spans"]
    plain = documents.drop(*added)
    names = [*plain.columns, *added]
    key_, tie = F.coalesce(F.col(key).cast("long"), F.lit(NULL_KEY)), F.hash(F.col(text))
    parts = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = repeated_ranges(plain.select(key_.alias("key"), tie.alias("tie"), F.coalesce(text, F.lit("")).alias("text")), parts)
    spans = ranges.groupBy("key", "tie").agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
    spans = spans.withColumnsRenamed({"key": "_key", "tie": "_tie"})
    joined = plain.join(spans, (key_ == F.col("_key")) & (tie == F.col("_tie")), "left").drop("_key", "_tie")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, at = utf8(batch.column(text))
            found = []
            for i, j, spans_ in zip(at.tolist(), at[1:].tolist(), batch.column("_spans").to_pylist()):
                kept, done, n, removed = [], 0, 0, 0
                for start, end in sorted((s["start"], s["end"]) for s in spans_ or []):
                    if start > done or not n:
                        kept.append(raw[i + done : i + start].tobytes())
                        n, done = n + 1, start
                    removed += max(0, end - done)
                    done = max(done, end)
                found.append((b"".join([*kept, raw[i + done : j].tobytes()]), j - i, removed, n))
            new = batch_of(found, added, [pa.binary(), pa.int64(), pa.int64(), pa.int64()])
            yield pa.RecordBatch.from_arrays([*batch.drop_columns(["_spans"]).columns, *new.columns], names)

    return joined.mapInArrow(cut, extended(plain, "kept binary, n_bytes long, n_removed long, n_spans long"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages of 100 bytes or more that stand earlier."""
    cut = without_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
