"""Groups of tokens that two tokenizers cut out of the same bytes, and how often ids meet.

Both tokenizers spell a text in bytes.  Where a token of each ends at the same
byte, both id lists are cut; what lies between two cuts is a group, and its ids
are linked with each other.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.llm.tables import stored, text_slices

# How byte-level tokenizers split text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PAIRS_AT_ONCE = 1 << 20


def _byte_level(file: str):
    """The tokenizer of a byte-level BPE file, special tokens left out, and its vocabulary's bytes."""
    import tiktoken

    with open(file, encoding="utf-8") as f:
        layout = json.load(f)
    if layout["model"]["type"] != "BPE" or layout["pre_tokenizer"]["type"] != "ByteLevel" or layout["normalizer"]:
        raise ValueError(f"{file}: not a plain byte-level BPE")
    # such files spell each byte as a visible character: itself, or one from 256 up
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    byte = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in visible)}
    special = {token["content"] for token in layout["added_tokens"]}
    spelled = {i: bytes(map(byte.__getitem__, token)) for token, i in layout["model"]["vocab"].items() if token not in special}
    merges = [m.split(" ") if isinstance(m, str) else m for m in layout["model"]["merges"]]
    if any(layout["model"]["vocab"][a + b] != 256 + k for k, (a, b) in enumerate(merges)):
        raise ValueError(f"{file}: ids don't follow the order of merges")
    encoding = tiktoken.Encoding(file, pat_str=_SPLIT, mergeable_ranks={b: i for i, b in spelled.items()}, special_tokens={})
    return encoding, [spelled.get(i, b"") for i in range(max(spelled) + 1)]


def _sentence_pieces(file: str):
    """The tokenizer of a SentencePiece file, and its vocabulary's bytes."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=file)
    names = map(pieces.id_to_piece, range(pieces.get_piece_size()))
    return pieces, [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]


def _cuts(a_ends: list[int], b_ends: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each list end by each byte offset at which both have an end."""
    a_at, b_at = dict(zip(a_ends, count(1))), dict(zip(b_ends, count(1)))
    both = sorted(a_at.keys() & b_at.keys())
    return np.array([a_at[end] for end in both], np.int64), np.array([b_at[end] for end in both], np.int64)


def _linked(a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct linked id pairs, each as a * 2**32 + b, and how often tokens link them."""
    a_from, b_from = np.append(0, a_cuts[:-1]), np.append(0, b_cuts[:-1])
    a_size, b_size = a_cuts - a_from, b_cuts - b_from
    links = a_size * b_size
    pairs, times = [], []
    for g in np.flatnonzero(links > _PAIRS_AT_ONCE):  # a long stretch without a common end: by distinct ids
        a_ids, a_uses = np.unique(a[a_from[g]:a_cuts[g]], return_counts=True)
        b_ids, b_uses = np.unique(b[b_from[g]:b_cuts[g]], return_counts=True)
        pairs.append((a_ids[:, None] << 32 | b_ids).ravel())
        times.append((a_uses[:, None] * b_uses).ravel())
    usual = np.flatnonzero(links <= _PAIRS_AT_ONCE)
    ends = np.cumsum(links[usual])
    first = 0
    while first < len(usual):  # groups whose links fit in memory together
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + _PAIRS_AT_ONCE, "right")))
        part = usual[first:last]
        of = np.repeat(part, links[part])
        place = np.arange(len(of)) - np.repeat(np.cumsum(links[part]) - links[part], links[part])
        pair = a[a_from[of] + place // b_size[of]] << 32 | b[b_from[of] + place % b_size[of]]
        found, uses = np.unique(pair, return_counts=True)
        pairs.append(found)
        times.append(uses)
        first = last
    if len(pairs) == 1:
        return pairs[0], times[0]
    found, where = np.unique(np.concatenate(pairs), return_inverse=True)
    total = np.zeros(len(found), np.int64)
    np.add.at(total, where, np.concatenate(times))
    return found, total


class _Aligner:
    def __init__(self, byte_file: str, piece_file: str):
        self.a, self.a_bytes = _byte_level(byte_file)
        self.b, self.b_bytes = _sentence_pieces(piece_file)
        self.a_length, self.b_length = np.array(list(map(len, self.a_bytes))), np.array(list(map(len, self.b_bytes)))
        # how an id is written inside a group, and where its side of the group ends
        self.written = [f"{i}{mark}" for size, marks in ((len(self.a_bytes), ",|"), (len(self.b_bytes), ",;")) for mark in marks for i in range(size)]

    def __call__(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, str, np.ndarray, np.ndarray]]:
        """Per text: tokens of each side, groups, links, the groups written out, linked pairs and their uses."""
        for text, a, b in zip(texts, self.a.encode_ordinary_batch([" " + t for t in texts], num_threads=1), self.b.encode(texts, num_threads=1)):
            whole = b" " + text.encode()
            if not text or b"".join(map(self.a_bytes.__getitem__, a)) != whole or b"".join(map(self.b_bytes.__getitem__, b)) != whole:
                yield 0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)
                continue
            a, b = np.array(a, np.int64), np.array(b, np.int64)
            a_cuts, b_cuts = _cuts(np.cumsum(self.a_length[a]).tolist(), np.cumsum(self.b_length[b]).tolist())
            pairs, times = _linked(a, b, a_cuts, b_cuts)
            yield len(a), len(b), len(a_cuts), int(times.sum()), self._write(a, b, a_cuts, b_cuts), pairs, times

    def _write(self, a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> str:
        a_size, b_size = np.diff(a_cuts, prepend=0), np.diff(b_cuts, prepend=0)
        b_start = 2 * len(self.a_bytes)
        a_marked, b_marked = a.copy(), b + b_start
        a_marked[a_cuts - 1] += len(self.a_bytes)
        b_marked[b_cuts - 1] += len(self.b_bytes)
        both = np.empty(len(a) + len(b), np.int64)
        both[np.arange(len(a)) + np.repeat(b_cuts - b_size, a_size)] = a_marked
        both[np.arange(len(b)) + np.repeat(a_cuts, b_size)] = b_marked
        return "".join(map(self.written.__getitem__, both.tolist()))[:-1]


_LOADED: dict[tuple[str, str], _Aligner] = {}  # kept by a worker process from task to task

_ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, run bigint, pairs array<bigint>, times array<bigint>"


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Align each text's ids by a byte-level BPE (A, read with a space before the text) and a SentencePiece model (B).

    Returns per document the number of tokens, groups and links (A and B tokens
    that share a group), and ``groups`` written as ``a1,a2|b1;a3|b2,b3``.
    ``pairs`` and ``times`` hold the distinct linked ids (A * 2**32 + B) and how
    often they are linked; ``run`` numbers runs of a few megabytes of text, which
    :func:`count_links` works by.

    Null and empty texts, and those that a tokenizer doesn't keep byte for byte,
    have no tokens.  Every row counts, repeated ones and those with a null
    ``doc_id`` too; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (byte_file, piece_file)
        if files not in _LOADED:
            _LOADED[files] = _Aligner(*files)
        number = count(TaskContext.get().partitionId() << 33)
        for batch in batches:
            for first, texts in text_slices(batch, "text"):
                rows = list(zip(*_LOADED[files]([t.decode() for t in texts])))
                lists = [pa.array(column, pa.list_(pa.int64())) for column in rows[5:]]
                columns = [batch.column("doc_id").slice(first, len(texts)), *(pa.array(c, pa.int64()) for c in rows[:4]), pa.array(rows[4], pa.string())]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array([next(number)] * len(texts), pa.int64()), *lists],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "run", "pairs", "times"],
                )

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, _ALIGNED)


def count_links(aligned: DataFrame) -> DataFrame:
    """Add how widespread the links of each row of :func:`align_tokens` are.

    A pair's count is the number of rows that link it.  ``count_sum`` adds it over
    a row's links; ``n_best`` counts those links whose count no other pair of the
    same A id exceeds.  ``run``, ``pairs`` and ``times`` are dropped, other
    columns stay.  Rows meet the counts run by run, so that each pair travels once
    a run and not once a document.
    """
    aligned = stored(aligned, "aligned")
    held = aligned.select("run", F.explode("pairs").alias("pair")).groupBy("run", "pair").agg(F.count("*").alias("rows"))
    held = stored(held, "linked")
    counts = held.groupBy("pair").agg(F.sum("rows").alias("count"))
    same_a = Window.partitionBy(F.shiftright("pair", 32))
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(same_a))
    known = held.select("run", "pair").join(counts, "pair")
    kept = [f for f in aligned.schema.fields if f.name not in ("run", "pairs", "times")]
    schema = T.StructType([*kept, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])

    def add_up(rows: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("pair")
        pairs = rows["pairs"].combine_chunks()
        times = rows["times"].combine_chunks().flatten().to_numpy()
        at = np.searchsorted(known["pair"].to_numpy(), pairs.flatten().to_numpy())
        ends = np.cumsum(pairs.value_lengths().to_numpy())
        table = rows.select([f.name for f in kept])
        for name, weight in (("n_best", known["best"]), ("count_sum", known["count"])):
            total = np.append(0, np.cumsum(times * weight.to_numpy()[at]))[ends]
            table = table.append_column(name, pa.array(np.diff(total, prepend=0), pa.int64()))
        return table

    return aligned.groupBy("run").cogroup(known.groupBy("run")).applyInArrow(add_up, schema)
