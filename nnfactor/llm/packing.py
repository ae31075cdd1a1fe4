"""Pack pieces of token sequences into as few fixed-size sequences as possible.

Each group of pieces is packed best-fit: the longest piece first, always into
the fullest sequence that still takes it. Local search then works on the
sequences that are not full. It moves a piece, exchanges one piece for one,
or two for one, between two of them whenever that raises the sum of squared
fills: full sequences get fuller and poor ones poorer, until some are empty.

A group is one partition of bounded size, so the number of groups grows with
the table and each leaves at most a few sequences underfull.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP = 100_000
AT_ONCE = 1_000_000  # exchanges compared at a time


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of places in ``lengths``: longest first, each into the fullest bin with room."""
    bins: list[list[int]] = []
    with_room: dict[int, list[int]] = defaultdict(list)
    rooms: list[int] = []  # the rooms that occur, ascending
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = bisect_left(rooms, lengths[i])
        if at < len(rooms):
            room = rooms[at]
            b = with_room[room].pop()
            if not with_room[room]:
                rooms.pop(at)
            bins[b].append(i)
        else:
            room, b = capacity, len(bins)
            bins.append([i])
        left = room - lengths[i]
        if left:
            if not with_room[left]:
                insort(rooms, left)
            with_room[left].append(b)
    return bins


def _offers(pieces: list[int], lengths: list[int]) -> dict[int, tuple[int, ...]]:
    """Every total length of one or two of the pieces, with pieces that have it; one is preferred to two."""
    alike: dict[int, list[int]] = defaultdict(list)
    for i in pieces:
        alike[lengths[i]].append(i)
    offers: dict[int, tuple[int, ...]] = {size: (same[0],) for size, same in alike.items()}
    for (a, same), (b, others) in combinations_with_replacement(alike.items(), 2):
        if a != b or len(same) > 1:
            offers.setdefault(a + b, (same[0], others[-1]))
    return offers


class _Partners:
    """The underfull bins, found by their room and the length of a piece in them.

    A key is ``room * (capacity + 1) + length``; length 0 stands for no piece.
    """

    def __init__(self, capacity: int):
        self.unit = capacity + 1
        self.bins: dict[int, dict[int, None]] = {}
        self.keys = np.zeros(0, np.int64)
        self.rooms = np.zeros(0, np.int64)

    def change(self, b: int, room: int, held: list[int], add: bool) -> None:
        """Add or remove bin ``b`` with this room and these lengths; full and empty bins are no partners."""
        if not held or not room:
            return
        keys = sorted({room * self.unit + length for length in (0, *held)})
        changed = []
        for key in keys:
            if add:
                if key not in self.bins:
                    changed.append(key)
                self.bins.setdefault(key, {})[b] = None
            else:
                del self.bins[key][b]
                if not self.bins[key]:
                    del self.bins[key]
                    changed.append(key)
        self.keys = self._changed(self.keys, changed, add)
        if keys[0] in changed:
            self.rooms = self._changed(self.rooms, [room], add)

    @staticmethod
    def _changed(values: np.ndarray, some: list[int], add: bool) -> np.ndarray:
        at = values.searchsorted(some)
        return np.insert(values, at, some) if add else np.delete(values, at)

    def best(self, sizes: list[int], room: int) -> tuple[int, int, int] | None:
        """The exchange that raises the sum of squared fills most: size to give, the partner, length that comes back.

        ``room`` is that of the giving bin; partners have no more. Of each room, the
        shortest piece is taken back that still lets the given ones fit.
        """
        rooms = self.rooms[: self.rooms.searchsorted(room, "right")]
        most, found = 0, None
        for start in range(0, len(sizes) if len(rooms) else 0, step := AT_ONCE // max(1, len(rooms)) + 1):
            size = np.array(sizes[start : start + step])[:, None]
            first = rooms * self.unit
            at = self.keys.searchsorted(first + np.maximum(size - rooms, 0))
            back = self.keys[np.minimum(at, len(self.keys) - 1)] - first
            moved = np.where((at < len(self.keys)) & (back < np.minimum(size, self.unit)), size - back, 0)
            gain = moved * (room - rooms + moved)
            n, m = divmod(int(gain.argmax()), len(rooms))
            if gain[n, m] > most:
                most = gain[n, m]
                found = int(size[n, 0]), next(iter(self.bins[int(first[m] + back[n, m])])), int(back[n, m])
        return found


def local_search(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Exchange pieces between underfull bins while the sum of squared fills rises; drop bins that empty.

    Each bin, the emptiest first, looks among all fuller ones for the best
    exchange. At the end no single exchange between any two bins would help.
    """
    bins = [list(b) for b in bins]
    room = [capacity - sum(lengths[i] for i in b) for b in bins]
    partners = _Partners(capacity)

    def change(b: int, add: bool) -> None:
        partners.change(b, room[b], [lengths[i] for i in bins[b]], add)

    for b in range(len(bins)):
        change(b, True)
    improved = True
    while improved:
        improved = False
        for poor in sorted((b for b in range(len(bins)) if bins[b] and room[b]), key=lambda b: -room[b]):
            change(poor, False)
            while bins[poor] and room[poor]:
                offers = _offers(bins[poor], lengths)
                if not (exchange := partners.best(list(offers), room[poor])):
                    break
                size, rich, back = exchange
                change(rich, False)
                take = [next(i for i in bins[rich] if lengths[i] == back)] if back else []
                bins[poor] = [i for i in bins[poor] if i not in offers[size]] + take
                bins[rich] = [i for i in bins[rich] if i not in take] + list(offers[size])
                room[poor] += size - back
                room[rich] -= size - back
                change(rich, True)
                improved = True
            change(poor, True)
    return [b for b in bins if b]


def pack_pieces(pieces: DataFrame, capacity: int, groups: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece.

    ``pieces`` has a ``length`` between 1 and ``capacity``; other columns are
    carried along. Offsets follow each other without gaps from 0 in every
    sequence. Sequence ids are unique but not consecutive. ``groups`` should
    rise with the number of pieces, about one for every 100,000. Repeated
    pieces are packed each; an empty table gives an empty result.
    """
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        parts = list(batches)
        if not sum(map(len, parts)):
            return
        # One order for the same rows, in whatever order the shuffle brought them.
        rows = pd.concat(parts, ignore_index=True).sort_values(names, ignore_index=True)
        lengths = rows["length"].tolist()
        bins = local_search(best_fit(lengths, capacity), lengths, capacity)
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        first = TaskContext.get().partitionId() << 33
        for n, members in enumerate(bins):
            sequence[members] = first + n
            offset[members] = np.cumsum([0, *(lengths[i] for i in members[:-1])])
        yield rows.assign(sequence_id=sequence, offset=offset)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(names).schema)
    return pieces.select(names).repartition(groups).mapInPandas(place, f"{schema}, sequence_id long, offset long")


def group_count(rows: int) -> int:
    """How many groups to pack ``rows`` pieces in."""
    return rows // GROUP + 1


def checksum(ids: str = "ids"):
    """CRC-32 of a piece's id bytes."""
    return F.crc32(F.col(ids))
