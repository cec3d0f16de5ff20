"""External induced sorting of suffixes, with their common prefixes.

Follows Nong, Zhang and Chan (2009) and, for external memory, Bingmann, Fischer
and Osipov (2013). Suffixes that start where the text begins to rise after a
fall are sorted first; all others are induced from them, by one scan upwards
and one downwards. Tuples of a place and the length of the prefix shared with
the tuple before wait in disk-backed queues, one for each first byte, so memory
holds the text and a small part of the queues. Scans work on whole runs of
tuples with the same first byte.

Only the first LIMIT bytes decide, as no caller asks for longer matches. They
hold at most LIMIT / 2 of the pieces between the suffixes sorted first, so the
shorter text made of the pieces' names is sorted by doubling.
"""

from __future__ import annotations

from tempfile import SpooledTemporaryFile

import numpy as np

LIMIT = 200
TUPLE = np.dtype([("at", "<u4"), ("shared", "<i2")])
#: Tuples scanned at a time, and bytes of a queue kept in memory.
RUN = 1 << 16
HELD = 1 << 18


class Queue:
    """Tuples in the order they came; memory first, then a temporary file."""

    def __init__(self):
        self.file = None
        self.size = 0

    def push(self, at: np.ndarray, shared: np.ndarray) -> None:
        rows = np.empty(len(at), TUPLE)
        rows["at"], rows["shared"] = at, shared
        if self.file is None:
            self.file = SpooledTemporaryFile(max_size=HELD)
        self.file.seek(self.size * TUPLE.itemsize)
        self.file.write(rows.tobytes())
        self.size += len(rows)

    def read(self, start: int, stop: int) -> np.ndarray:
        if start >= stop:
            return np.empty(0, TUPLE)
        self.file.seek(start * TUPLE.itemsize)
        return np.frombuffer(self.file.read((stop - start) * TUPLE.itemsize), TUPLE)

    def upwards(self):
        """Runs of tuples, those pushed meanwhile included."""
        done = 0
        while done < self.size:
            rows = self.read(done, min(self.size, done + RUN))
            done += len(rows)
            yield rows["at"].astype(np.int64), rows["shared"]

    def downwards(self, shared: int):
        """Runs from the last tuple to the first. ``shared`` is for the last."""
        for stop in range(self.size, 0, -RUN):
            rows = self.read(max(0, stop - RUN), stop)[::-1]
            yield rows["at"].astype(np.int64), np.append(np.int16(shared), rows["shared"][:-1])
            shared = rows["shared"][-1]

    def close(self):
        if self.file:
            self.file.close()


class Text:
    """Strings joined by zero bytes. Their own bytes are raised by one."""

    def __init__(self, strings: list[bytes]):
        sizes = np.array([len(s) + 1 for s in strings])
        joined = np.frombuffer(b"\xff".join(strings) + b"\xff", np.uint8) + np.uint8(1)
        self.size = len(joined)
        self.starts = np.cumsum(sizes) - sizes
        padded = np.zeros(self.size + LIMIT + 8, np.uint8)
        padded[: self.size] = joined
        self.bytes = padded
        self.words = np.ndarray((len(padded) - 7,), ">u8", padded, strides=(1,))
        # A suffix rises (type S) if the first different byte after it is larger.
        step = np.diff(padded[: self.size].astype(np.int16))
        last = np.where(step != 0, np.arange(self.size - 1, dtype=np.int32), np.int32(self.size))
        until = np.minimum.accumulate(last[::-1])[::-1]
        self.rises = np.ones(self.size, bool)
        inside = until < self.size
        self.rises[:-1][inside] = step[until[inside]] > 0
        self.valleys = np.flatnonzero(self.rises[1:] & ~self.rises[:-1]) + 1

    def shared(self, a, b) -> np.ndarray:
        """Length of the common prefix of suffixes a and b, LIMIT at most."""
        a, b = np.atleast_1d(a).astype(np.int64), np.atleast_1d(b).astype(np.int64)
        found = np.full(len(a), LIMIT, np.int16)
        live = np.flatnonzero(np.maximum(a, b) < self.size)
        for k in range(0, LIMIT, 8):
            differ = self.words[np.minimum(a[live] + k, len(self.words) - 1)].astype(np.uint64)
            differ = differ ^ self.words[np.minimum(b[live] + k, len(self.words) - 1)].astype(np.uint64)
            ends = differ != 0
            same = sum((differ[ends] < np.uint64(1 << (64 - 8 * j))).astype(np.int16) for j in range(1, 8))
            found[live[ends]] = np.minimum(k + same, LIMIT)
            live = live[~ends]
            if not len(live):
                break
        return found


class Scan:
    """One scan: each suffix met induces the one before it, if of its type."""

    def __init__(self, text: Text, rising: bool):
        self.text, self.rising = text, rising
        self.queues = [Queue() for _ in range(256)]
        #: Least prefix shared since a first byte was last pushed; -1: never.
        self.since = np.full(256, -1, np.int16)

    def feed(self, at: np.ndarray, shared: np.ndarray) -> None:
        n = len(at)
        use = np.flatnonzero((at > 0) & (self.text.rises[at - 1] == self.rising))
        least_after = np.minimum.accumulate(np.append(shared, np.int16(LIMIT))[::-1])[::-1]
        if len(use):
            use = use[np.argsort(self.text.bytes[at[use] - 1], kind="stable")]
            first = self.text.bytes[at[use] - 1]
            opens = np.append(True, first[1:] != first[:-1])
            low = np.append(0, use[:-1] + 1)
            low[opens] = 0
            common = range_minimum(shared, low, use)
            common[opens] = np.minimum(common[opens], self.since[first[opens]])
            common = np.minimum(common + 1, LIMIT).astype(np.int16)
            bounds = np.append(np.flatnonzero(opens), len(use))
        self.since = np.minimum(self.since, least_after[0])
        if len(use):
            for i, j in zip(bounds[:-1], bounds[1:]):
                self.queues[first[i]].push(at[use[i:j]] - 1, common[i:j])
                self.since[first[i]] = least_after[use[j - 1] + 1] if use[j - 1] + 1 < n else LIMIT

    def close(self):
        for q in self.queues:
            q.close()


def range_minimum(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Least of values[low..high], both ends included, for each pair."""
    length = high - low + 1
    level = np.frexp(length)[1] - 1
    found = np.empty(len(low), np.int16)
    row = values
    for k in range(int(level.max()) + 1):
        own = level == k
        found[own] = np.minimum(row[low[own]], row[high[own] - (1 << k) + 1])
        row = np.minimum(row[: -(1 << k)], row[1 << k :]) if len(row) > 1 << k else row
    return found


def induce(text: Text, seeds: np.ndarray, shared: np.ndarray):
    """All suffixes by first byte: (places, prefix shared with the one before).

    ``seeds`` are the valleys in order, ``shared`` their common prefixes.
    """
    up = Scan(text, rising=False)
    bounds = np.searchsorted(text.bytes[seeds], np.arange(257))
    for c in range(256):
        last = None
        for at, common in up.queues[c].upwards():
            up.feed(at, common)
            last = at[-1]
        for i in range(bounds[c], bounds[c + 1], RUN):
            j = min(bounds[c + 1], i + RUN)
            common = shared[i:j].copy()
            if i == bounds[c]:
                common[0] = 0 if last is None else text.shared(last, seeds[i])[0]
            up.feed(seeds[i:j], common)
    down = Scan(text, rising=True)
    for c in range(255, -1, -1):
        last = None
        for at, common in down.queues[c].upwards():
            down.feed(at, common)
            last = at[-1]
        falling = up.queues[c]
        joint = 0
        if falling.size and last is not None:
            joint = int(text.shared(last, falling.read(falling.size - 1, falling.size)["at"])[0])
        for at, common in falling.downwards(joint):
            down.feed(at, common)
    for c in range(256):
        joint = 0
        for at, common in up.queues[c].upwards():
            yield at, common
            joint = at[-1] + 1
        rising = list(down.queues[c].downwards(0))
        if rising:
            if joint:
                rising[0][1][0] = text.shared(joint - 1, rising[0][0][0])[0]
            yield from rising
    up.close()
    down.close()


def sorted_valleys(text: Text) -> np.ndarray:
    """Valleys in the order of their suffixes, as far as LIMIT bytes decide."""
    seeds = text.valleys[np.argsort(text.bytes[text.valleys], kind="stable")]
    is_valley = np.zeros(text.size, bool)
    is_valley[text.valleys] = True
    length = np.zeros(text.size, np.int32)
    length[text.valleys[:-1]] = np.minimum(np.diff(text.valleys) + 1, LIMIT)
    # Seeds in any order sort the pieces up to the next valley.
    order, common, least = [], [], LIMIT
    for at, shared in induce(text, seeds, np.ones(len(seeds), np.int16)):
        own = np.flatnonzero(is_valley[at])
        if not len(own):
            least = min(least, int(shared.min()))
            continue
        met = np.minimum.reduceat(shared[: own[-1] + 1], np.append(0, own[:-1] + 1))
        met[0] = min(met[0], least)
        least = int(shared[own[-1] + 1 :].min(initial=LIMIT))
        order.append(at[own])
        common.append(met)
    end = text.valleys[-1]  # the last byte: no suffix follows that could induce it
    order = np.concatenate([[end], *order]).astype(np.int64)
    common = np.concatenate([[0], *common])
    if len(common) > 1:
        common[1] = 0
    size = length[order]
    same = np.append(False, (size[1:] == size[:-1]) & (common[1:] >= size[1:]))
    name = np.zeros(text.size, np.int32)
    name[order] = np.cumsum(~same)
    rank = name[text.valleys].astype(np.int64)
    step = 1
    while step < LIMIT and rank.max() < len(rank):  # names count from 1 without gaps
        after = np.append(rank[step:], np.zeros(min(step, len(rank)), np.int64))
        rank = np.unique(rank * (rank.max() + 1) + after, return_inverse=True)[1] + 1
        step *= 2
    return text.valleys[np.argsort(rank, kind="stable")]


def repeated_starts(strings: list[bytes]) -> list[np.ndarray]:
    """For each string, the starts whose next LIMIT bytes occur again.

    Occurrences in the same string and in others both count.
    """
    none = np.empty(0, np.int64)
    long = [s for s in strings if len(s) >= LIMIT]
    if not long:
        return [none] * len(strings)
    text = Text(long)
    seeds = sorted_valleys(text)
    shared = np.append(np.int16(0), text.shared(seeds[:-1], seeds[1:]))
    found = np.zeros(text.size, bool)
    last = 0
    for at, common in induce(text, seeds, shared):
        again = common >= LIMIT
        found[at[again]] = True
        found[np.append(last, at[:-1])[again]] = True
        last = at[-1]
    ends = np.append(text.starts[1:], text.size) - LIMIT  # later starts reach past the string
    starts = iter(np.flatnonzero(found[a:b]) for a, b in zip(text.starts, ends))
    return [next(starts) if len(s) >= LIMIT else none for s in strings]
