"""Packing pieces into as few fixed-length sequences as possible.

Partitions pack on their own by best-fit decreasing.  A lower bound from dual
feasible functions certifies a partition whose sequences cannot be fewer;
where room is left, its pieces are exchanged with other partitions' and packed
again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.tables import by_groups, runs, stored


def pack(pieces: DataFrame, capacity: int = 4096, partition_pieces: int = 100_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: who shares a sequence, and where each begins.

    Needs a column ``length`` from 1 to ``capacity`` and keeps all columns
    (earlier ones of the added names are replaced) and all rows.  Sequences
    have no gap before their end.  ``partition_pieces`` is what one task packs.
    """
    pieces = pieces.drop("sequence_id", "offset")
    names = pieces.columns
    open_pieces = stored(pieces.withColumn("_order", F.monotonically_increasing_id()), "pieces")
    count, longest, shortest = open_pieces.agg(F.count("*"), F.max("length"), F.min("length")).first()
    if count and not 0 < shortest <= longest <= capacity:
        raise ValueError(f"lengths from {shortest} to {longest} don't all fit sequences of {capacity}")
    done, exchange = [], 0
    while True:
        parts = max(1, -(-count // partition_pieces))
        dealt = open_pieces.withColumn("_part", F.pmod(F.xxhash64("_order", F.lit(exchange)), F.lit(parts)))
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema) + ", sequence_id long, offset long, _open boolean"
        packed = stored(by_groups(dealt, "_part", _pack_parts(capacity, exchange), schema).drop("_part"), "packed")
        left = packed.where("_open").count() if parts > 1 else 0
        # the last exchange, in one partition or with nothing gained, stands as it is
        if parts == 1 or left > 0.9 * count or not left:
            done.append(packed)
            break
        done.append(packed.where("not _open"))
        open_pieces, count, exchange = packed.where("_open").drop("sequence_id", "offset", "_open"), left, exchange + 1
    result = done[0]
    for other in done[1:]:
        result = result.unionByName(other)
    return result.select(*[F.col(f"`{n}`") for n in names], "sequence_id", "offset")


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing can beat.

    For each bound up to half a sequence, pieces too long to share with one of
    that length count as whole sequences, shorter ones than the bound as nothing.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    counted, summed = np.cumsum(count), np.cumsum(count * np.arange(capacity + 1))
    bound = np.arange(1, capacity // 2 + 1)
    between = summed[capacity - bound] - summed[bound - 1]
    whole = counted[capacity] - counted[capacity - bound]
    return int(max([-(-int(summed[capacity]) // capacity), *(-(-between // capacity) + whole)]))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each piece's sequence and offset, and the room left in each sequence."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, left = 0, []  # bit r of rooms: some sequence has room for exactly r
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            s = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, s = capacity, len(left)
            left.append(0)
        sequence[i], offset[i], left[s] = s, capacity - room, room - size
        if room > size:
            with_room[room - size].append(s)
            rooms |= 1 << (room - size)
    return sequence, offset, np.array(left, np.int64)


def _pack_parts(capacity: int, exchange: int):
    def solve(parts: pa.Table) -> Iterator[pa.RecordBatch]:
        for start, end in zip(*runs(parts.column("_part").to_numpy())):
            part = parts.slice(start, end - start)
            lengths = part.column("length").to_numpy()
            sequence, offset, left = best_fit(lengths, capacity)
            # certified: only the emptiest sequence may still find others to share with
            certified = len(left) == fewest_sequences(lengths, capacity)
            again = left == left.max() if certified else left > 0
            again &= left > 0
            if certified and again.any():
                again[np.flatnonzero(again)[1:]] = False
            number = (exchange << 56) + (int(part.column("_part")[0].as_py()) << 24) + sequence
            part = part.append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset)).append_column("_open", pa.array(again[sequence]))
            yield from part.combine_chunks().to_batches()

    return solve
