"""Removing passages that an earlier document already holds, byte for byte.

Every window of ``length`` bytes picks an anchor, the smallest hash of the short
strings in it, so equal windows pick equal anchors.  Only text at anchors that
several texts share can repeat; pieces of such text meet by anchor, and a
suffix array over the distinct pieces tells which windows are equal.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.llm.shingles import sliding_minimum, text_grams
from stratum.llm.suffix_array import suffix_array
from stratum.llm.tables import by_groups, passing_tables, runs, stored, text_slices

_ANCHOR = np.uint64((1 << 48) - 1)
_LONGEST_RUN = 512


def remove_repeats(docs: DataFrame, length: int = 50, gram: int = 16, group_pieces: int = 20_000, carried: Sequence[str] = (), whole_characters: bool = False) -> DataFrame:
    """The documents without what smaller ids already say: ``doc_id, kept, n_bytes, n_removed, n_spans``.

    A byte goes if some ``length``-byte string over it also starts in a document
    with a smaller ``doc_id``; strings are judged on the input.  ``kept`` is the
    rest as bytes; it may hold parts of a character, unless ``whole_characters``
    makes each go with any of its bytes.  Null texts are empty, and
    rows with a null ``doc_id`` neither lose nor repeat anything.  Rows that
    repeat a ``doc_id`` don't count as earlier than each other.  The columns
    ``carried`` follow each row unchanged, others are ignored.

    ``gram`` is the length of anchors.  Anchors with more than ``group_pieces``
    distinct pieces, such as the edges of a passage in very many documents, are
    cut into single windows, which spread over all tasks.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), *(F.col(c).alias(f"carried_{c}") for c in carried))
    along = [f"carried_{c}" for c in carried]
    schema = T.StructType.fromDDL("doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
    schema = T.StructType([*schema, *(docs.schema[c] for c in along)])
    docs = docs.select("*", F.xxhash64("text").alias("text_id"), F.xxhash64(F.lit(1), "text").alias("text_id2"))
    buckets = 4 * docs.rdd.getNumPartitions()
    anchored = docs.where(F.octet_length("text") >= length).mapInArrow(_anchors(length, gram, buckets), "bucket int, anchors binary, texts binary")
    shared = by_groups(anchored, "bucket", _shared, "text_id long, anchor long")
    shared = shared.groupBy("text_id").agg(F.collect_list("anchor").alias("anchors"))
    firsts = docs.where("doc_id is not null").groupBy("text_id", "text_id2").agg(F.min("doc_id").alias("first_id"))
    marks = stored(firsts.join(shared, "text_id", "left"), "shared-anchors")
    marked = docs.join(marks, ["text_id", "text_id2"])
    with passing_tables(docs.sparkSession) as passing:
        pieces = marked.where("doc_id = first_id and anchors is not null").select("doc_id", "text_id", "text_id2", "text", "anchors")
        pieces = pieces.mapInArrow(_pieces(length, gram), "doc_id long, text_id long, text_id2 long, at int, anchor long, piece binary")
        pieces = passing(pieces.withColumn("piece_id", F.xxhash64("piece")), "pieces")
        distinct = passing(_distinct(pieces), "distinct-pieces")
        large = distinct.groupBy("anchor").count().where(F.col("count") > group_pieces)
        large = passing(large.select("anchor"), "large-groups")
        if not large.isEmpty():
            cut = _single_windows(pieces.join(large, "anchor"), length)
            pieces = pieces.join(large, "anchor", "left_anti").unionByName(cut)
            distinct = distinct.join(large, "anchor", "left_anti").unionByName(_distinct(cut))
        solved = passing(by_groups(distinct, "anchor", _earliest(length), "anchor long, piece_id long, first int, windows int, low long"), "earliest")
        spans = pieces.drop("piece").join(solved, ["anchor", "piece_id"]).where("low < doc_id")
        spans = spans.groupBy("text_id", "text_id2").agg(F.collect_list(F.struct((F.col("at") + F.col("first")).alias("at"), "windows")).alias("spans"))
        spans = stored(spans, "repeated-spans")
    found = docs.join(marks.drop("anchors").join(spans, ["text_id", "text_id2"], "left"), ["text_id", "text_id2"], "left")
    found = found.select("doc_id", "text", (F.col("first_id") < F.col("doc_id")).alias("copied"), F.when(F.col("doc_id").isNotNull(), F.col("spans")).alias("spans"), *along)
    left = found.mapInArrow(_removed(length, along, whole_characters), schema)
    return left.withColumnsRenamed(dict(zip(along, carried)))


def _anchor_runs(text: bytes, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text's windows: each run's anchor, its first window and the window after it."""
    grams = text_grams(np.frombuffer(text, np.uint8), gram)
    chosen = sliding_minimum(grams, length - gram + 1) & _ANCHOR
    starts, ends = runs(chosen)
    if len(starts) and (ends - starts).max() > _LONGEST_RUN:
        starts = np.concatenate([np.arange(a, b, _LONGEST_RUN) for a, b in zip(starts, ends)])
        ends = np.append(starts[1:], len(chosen))
    return chosen[starts], starts, ends


def _anchors(length: int, gram: int, buckets: int):
    """Each bucket's anchors of a few texts, packed, with the texts that hold them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("text_id").to_numpy()
            for first, texts in text_slices(batch, "text", 32 << 20):
                found = [np.unique(_anchor_runs(t, length, gram)[0]) for t in texts]
                anchors = np.concatenate(found)
                owners = np.repeat(ids[first:first + len(texts)], [len(a) for a in found])
                bucket = (anchors % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                bucket, anchors, owners = bucket[order], anchors[order], owners[order]
                starts, ends = runs(bucket)
                six = anchors.view(np.uint8).reshape(-1, 8)[:, :6]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket[starts]), pa.array([six[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()), pa.array([owners[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    ["bucket", "anchors", "texts"],
                )

    return run


def _shared(buckets: pa.Table) -> Iterator[pa.RecordBatch]:
    """The anchors that several texts hold, for each of those texts."""
    packed = np.frombuffer(b"".join(buckets.column("anchors").to_pylist()), np.uint8).reshape(-1, 6)
    anchors = np.zeros((len(packed), 8), np.uint8)
    anchors[:, :6] = packed
    anchors = anchors.view(np.int64).ravel()
    owners = np.frombuffer(b"".join(buckets.column("texts").to_pylist()), np.int64)
    order = np.argsort(anchors)
    anchors, owners = anchors[order], owners[order]
    starts, ends = runs(anchors)
    several = np.repeat(np.minimum.reduceat(owners, starts) != np.maximum.reduceat(owners, starts), ends - starts)
    if several.any():
        yield pa.RecordBatch.from_arrays([pa.array(owners[several]), pa.array(anchors[several])], ["text_id", "anchor"])


def _pieces(length: int, gram: int):
    """The pieces of each text whose anchors other texts share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = batch.column("anchors")
            for first, texts in text_slices(batch, "text"):
                rows, at, anchors, pieces = [], [], [], []
                for i, text in enumerate(texts, first):
                    anchor, starts, ends = _anchor_runs(text, length, gram)
                    hit = np.isin(anchor, shared[i].values.to_numpy().view(np.uint64))
                    rows.append(np.full(hit.sum(), i))
                    at.append(starts[hit])
                    anchors.append(anchor[hit])
                    pieces += [text[a:b + length - 1] for a, b in zip(starts[hit].tolist(), ends[hit].tolist())]
                of = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(of) for c in ("doc_id", "text_id", "text_id2")), pa.array(np.concatenate(at).astype(np.int32)), pa.array(np.concatenate(anchors).view(np.int64)), pa.array(pieces, pa.binary())],
                    ["doc_id", "text_id", "text_id2", "at", "anchor", "piece"],
                )

    return run


def _distinct(pieces: DataFrame) -> DataFrame:
    """Each anchor's different pieces, with the first and the last document that hold them."""
    return pieces.groupBy("anchor", "piece_id").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.first("piece").alias("piece"))


def _single_windows(pieces: DataFrame, length: int) -> DataFrame:
    """Pieces cut into single windows, each with an anchor of its own."""
    pieces = pieces.withColumn("cut", F.explode(F.sequence(F.lit(0), F.octet_length("piece") - length)))
    pieces = pieces.withColumn("piece", F.substring("piece", F.col("cut") + 1, F.lit(length))).withColumn("at", F.col("at") + F.col("cut"))
    return pieces.withColumn("anchor", F.xxhash64("piece")).withColumn("piece_id", F.col("anchor")).drop("cut")


def _earliest(length: int):
    """For windows of distinct pieces, the smallest document that holds them."""

    def solve(groups: pa.Table) -> Iterator[pa.RecordBatch]:
        anchors, ids, lows, highs = (groups.column(c).to_numpy() for c in ("anchor", "piece_id", "low", "high"))
        pieces = groups.column("piece").to_pylist()
        windows = np.array([len(p) for p in pieces]) - length + 1
        base = np.flatnonzero(lows < highs)
        starts, ends = runs(anchors)
        several = np.flatnonzero(np.repeat(ends - starts > 1, ends - starts))
        held = [*_equal_windows([pieces[i] for i in several], lows[several], length)]
        rows = np.array([several[i] for i, *_ in held], np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([anchors[base], anchors[rows]])),
                pa.array(np.concatenate([ids[base], ids[rows]])),
                pa.array(np.concatenate([np.zeros(len(base)), [first for _, first, _, _ in held]]).astype(np.int32)),
                pa.array(np.concatenate([windows[base], [count for _, _, count, _ in held]]).astype(np.int32)),
                pa.array(np.concatenate([lows[base], np.array([low for *_, low in held], np.int64)]).astype(np.int64)),
            ],
            ["anchor", "piece_id", "first", "windows", "low"],
        )

    return solve


def _equal_windows(pieces: list[bytes], lows: np.ndarray, length: int) -> Iterator[tuple[int, int, int, int]]:
    """Windows that an earlier document holds in another piece: piece, first window, count, that document.

    Stretches whose windows' hashes occur once are put aside; the suffix array
    of the distinct stretches that are left brings equal windows together.
    """
    stretches = list(_repeating(pieces, length))
    distinct: dict[bytes, int] = {}
    for i, _, text in stretches:
        distinct[text] = min(distinct.get(text, lows[i]), lows[i])
    texts = list(distinct)
    mixed_up = {texts[k] for k, _, _ in _repeating(texts, length)}
    texts = [t for t in texts if t in mixed_up]
    lowest: dict[bytes, np.ndarray] = {t: np.full(len(t) - length + 1, low) for t, low in distinct.items()}
    if texts:
        joined = b"\n".join(texts)
        size = np.array([len(t) for t in texts])
        begin = np.cumsum(size + 1) - size - 1
        order = np.array(suffix_array(joined))
        owner = np.searchsorted(begin, order, side="right") - 1
        inside = order + length <= begin[owner] + size[owner]
        order, owner = order[inside], owner[inside]
        rows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(joined, np.uint8), length)
        new = np.concatenate([[True], *((rows[order[a + 1:a + 65537]] != rows[order[a:a + 65536]][: len(order) - a - 1]).any(1) for a in range(0, len(order) - 1, 65536))])
        first = np.flatnonzero(new)
        low = np.array([distinct[t] for t in texts])[owner]
        low = np.repeat(np.minimum.reduceat(low, first), np.diff(first, append=len(order)))
        of_window = np.zeros(len(joined), np.int64)
        of_window[order] = low
        for t, b in zip(texts, begin):
            lowest[t] = of_window[b:b + len(t) - length + 1]
    for i, first, text in stretches:
        low = lowest[text]
        for a, b in zip(*runs(low)):
            if low[a] < lows[i]:
                yield i, first + a, b - a, low[a]


def _repeating(pieces: list[bytes], length: int) -> Iterator[tuple[int, int, bytes]]:
    """The stretches of each piece whose windows have hashes that occur more than once: piece, first window, text."""
    if not pieces:
        return
    data = np.frombuffer(b"".join(pieces), np.uint8)
    size = np.array([len(p) for p in pieces])
    begin = np.cumsum(size) - size
    window = np.ones(len(data), bool)
    for back in range(1, length):
        window[begin + size - back] = False
    where = np.flatnonzero(window)
    _, which, count = np.unique(text_grams(data, length)[where], return_inverse=True, return_counts=True)
    where = where[count[which] > 1]
    if len(where):
        piece = np.searchsorted(begin, where, side="right") - 1
        starts = np.flatnonzero(np.concatenate([[True], (np.diff(where) > 1) | (np.diff(piece) > 0)]))
        for a, b in zip(starts, np.append(starts[1:], len(where))):
            i, first = piece[a], where[a] - begin[piece[a]]
            yield int(i), int(first), pieces[i][first:first + b - a + length - 1]


def _removed(length: int, along: list[str], whole_characters: bool):
    """Each text without the bytes under its repeated windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copied, spans = batch.column("copied").to_pylist(), batch.column("spans")
            for first, texts in text_slices(batch, "text", 32 << 20):
                kept, removed, count = [], [], []
                for i, text in enumerate(texts, first):
                    if copied[i] and len(text) >= length:
                        kept.append(b"")
                        removed.append(len(text))
                        count.append(1)
                        continue
                    own = spans[i].values if spans[i].is_valid else None
                    if own is None or not len(own):
                        kept.append(text)
                        removed.append(0)
                        count.append(0)
                        continue
                    change = np.zeros(len(text) + 1, np.int64)
                    at, windows = (own.field(c).to_numpy() for c in ("at", "windows"))
                    np.add.at(change, at, 1)
                    np.add.at(change, at + windows + length - 1, -1)
                    gone = np.cumsum(change[:-1]) > 0
                    units = np.frombuffer(text, np.uint8)
                    if whole_characters:
                        starts = np.flatnonzero(units & 0xC0 != 0x80)
                        gone = np.repeat(np.logical_or.reduceat(gone, starts), np.diff(starts, append=len(text)))
                    kept.append(units[~gone].tobytes())
                    removed.append(int(gone.sum()))
                    count.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.array(kept, pa.binary()), pa.array([len(t) for t in texts], pa.int64()), pa.array(removed, pa.int64()), pa.array(count, pa.int64()), *(batch.column(c).slice(first, len(texts)) for c in along)],
                    ["doc_id", "kept", "n_bytes", "n_removed", "n_spans", *along],
                )

    return run
