"""Benchmark questions inside documents, also with other numbers, names or units.

Texts are reduced to templates: numbers, names and units become placeholders.
Windows of template words are joined by hash, and the values behind the
placeholders must map onto the benchmark's one to one.  Items too short or too
full of values for that are looked up word by word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.shingles import mixed, powers
from stratum.llm.tables import stored, text_slices

# Units that count as a placeholder after a number.
UNITS = "mm cm m km in ft yd mi mg g kg t oz lb lbs ml cl l gal s sec min h hr hrs day days week weeks month months year years hour hours minute minutes second seconds meter meters metre metres mile miles gram grams liter liters litre litres dollar dollars euro euros cent cents percent degrees usd eur gbp kmh mph"
_UPPER, _DIGIT, _WORD, _STOP, _SPACE = (np.zeros(256, bool) for _ in range(5))
_UPPER[65:91] = _DIGIT[48:58] = True
_WORD[97:123] = _WORD[128:] = True
_WORD |= _UPPER | _DIGIT
_STOP[[ord(c) for c in ".!?:"]] = True
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_VALUE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_VALUE[65:91] = _VALUE[97:123]
_VALUE[~_WORD] = 0
_NUMBER, _NAME, _UNIT = (np.uint64(n) for n in (1, 2, 3))
WINDOWS = "hash long, at int, width int, slots array<string>"
_TABLE = (1 << 22) - 1


class Template(NamedTuple):
    """A text's words as hashes, and where each begins and ends.

    Letters count without case, marks around and inside words not at all.  A
    name is a capitalised word.  One that begins a sentence or line may be a name
    or not: it is a word in ``words`` and a name in ``named``.
    """

    literal: np.ndarray
    words: np.ndarray
    named: np.ndarray
    number: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def template(text: bytes) -> Template:
    data = np.frombuffer(text, np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    if not len(starts):
        none = np.zeros(0, np.uint64)
        return Template(none, none, none, none > 0, starts, starts)
    word = _WORD[data]
    kept = np.concatenate([[0], np.cumsum(word)])
    ends = np.flatnonzero(~space & np.concatenate([space[1:], [True]])) + 1
    reach = np.diff(starts, append=len(data))
    place = kept[starts[0]:-1] - np.repeat(kept[starts], reach)
    hashes = mixed(np.add.reduceat(_VALUE[data[starts[0]:]] * powers(int(place.max()) + 1)[place], starts - starts[0]))
    upper, digits = (np.add.reduceat(of[data], starts, dtype=np.int64) for of in (_UPPER, _DIGIT))
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    begins = np.ones(len(starts), bool)
    begins[1:] = _STOP[data[ends[:-1] - 1]] | (breaks[starts[1:]] > breaks[ends[:-1]])
    capital = _UPPER[data[starts]] & (upper == 1) & (ends - starts > 1)
    number = digits > 0
    unit = np.isin(hashes, _unit_hashes()) & np.concatenate([[False], number[:-1]])
    words, named = hashes.copy(), hashes.copy()
    for reading, name in ((words, capital & ~begins), (named, capital)):
        reading[name], reading[unit], reading[number] = _NAME, _UNIT, _NUMBER
    real = kept[ends] > kept[starts]
    return Template(*(of[real] for of in (hashes, words, named, number, starts, ends)))


def _unit_hashes() -> np.ndarray:
    if not _UNIT_HASHES:
        for unit in UNITS.encode().split():
            data = np.frombuffer(unit, np.uint8)
            _UNIT_HASHES.append(mixed(np.add.reduce(_VALUE[data] * powers(len(data)), keepdims=True))[0])
    return np.array(_UNIT_HASHES, np.uint64)


_UNIT_HASHES: list[np.uint64] = []


def _template_windows(text: Template, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Windows of ``size`` template words, at least half of them plain words: 0, places, hashes and which words are values."""
    every = np.arange(max(0, len(text.words) - size + 1))
    # the second reading differs only around words that begin a sentence
    differs = np.concatenate([[0], np.cumsum(text.words != text.named)])
    for reading, where in ((text.words, every), (text.named, every[differs[every + size] > differs[every]])):
        slot = reading <= _UNIT
        before = np.concatenate([[0], np.cumsum(slot)])
        where = where[before[where + size] - before[where] <= size // 2]
        yield 0, where, _hashed(reading, where, size, 0), slot


def _exact_windows(text: Template, width: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """All windows of ``width`` words as they stand."""
    where = np.arange(max(0, len(text.literal) - width + 1))
    return width, where, _hashed(text.literal, where, width, width), text.number


def _hashed(words: np.ndarray, where: np.ndarray, width: int, kind: int) -> np.ndarray:
    total = np.full(len(where), kind, np.uint64)
    for k, factor in enumerate(powers(width + 1)[1:]):
        total += words[where + k] * factor
    return mixed(total).view(np.int64)


def _windows(key: str, size: int, wanted: np.ndarray | None = None, widths: Sequence[int] = ()):
    """The windows of benchmark items or, of other texts, those with ``wanted`` hashes.

    An item without template windows has exact ones, of its full length up to
    ``size``; ``widths`` are the lengths to look for.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if wanted is not None:
            likely = np.zeros(_TABLE + 1, bool)  # spares most searches
            likely[wanted & _TABLE] = True
        for batch in batches:
            rows, hashes, at, of, slots = [], [], [], [], []
            for first, texts in text_slices(batch, "text"):
                for i, text in enumerate(texts, first):
                    words = template(text)
                    found = [*_template_windows(words, size), *(_exact_windows(words, width) for width in widths)]
                    if wanted is None and len(words.words) and not any(len(where) for _, where, _, _ in found):
                        found = [_exact_windows(words, min(size, len(words.words)))]
                    for width, where, total, slot in found:
                        if wanted is not None:
                            hit = np.flatnonzero(likely[total & _TABLE])
                            hit = hit[wanted[np.minimum(np.searchsorted(wanted, total[hit]), len(wanted) - 1)] == total[hit]]
                            where, total = where[hit], total[hit]
                        for k, value in zip(where.tolist(), total.tolist()):
                            rows.append(i)
                            hashes.append(value)
                            at.append(k)
                            of.append(width)
                            slots.append([text[words.starts[w]:words.ends[w]].decode(errors="replace").strip(".,;:!?()\"'") for w in range(k, k + (width or size)) if slot[w]])
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).take(pa.array(rows, pa.int64())), pa.array(hashes, pa.int64()), pa.array(at, pa.int32()), pa.array(of, pa.int32()), pa.array(slots, pa.list_(pa.string()))],
                [key, "hash", "at", "width", "slots"],
            )

    return run


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, size: int = 8, least_covered: float = 0.5, pass_windows: int = 200_000) -> DataFrame:
    """Which documents hold which benchmark items: ``doc_id, item_id, covered, changed``.

    ``covered`` is the share of the item's windows of ``size`` template words
    found in the document, at least ``least_covered``; ``changed`` tells whether
    numbers, names or units differ.  One value of the item must always stand for
    one value in the document.  Items of fewer words, or with more values than
    words in every window, are found only with their own values.  Null or empty
    texts and rows with a null id match nothing; repeated rows count once, other
    columns are ignored.

    Documents are read once for every ``pass_windows`` benchmark windows, which
    bounds what each task is sent.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("item_id is not null").distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    known = stored(items.mapInArrow(_windows("item_id", size), f"item_id long, {WINDOWS}"), "benchmark")
    known = known.join(known.groupBy("item_id").agg(F.countDistinct("at").alias("windows")), "item_id").withColumnsRenamed({"at": "item_at", "slots": "item_slots"})
    passes = max(1, -(-known.count() // pass_windows))
    widths = [r[0] for r in known.where("width > 0").select("width").distinct().collect()]  # at most ``size``
    found = []
    for number in range(passes):
        part = stored(known.where(F.pmod(F.xxhash64("hash"), F.lit(passes)) == number), "benchmark-part") if passes > 1 else stored(known, "benchmark-part")
        wanted = np.array(sorted(r[0] for r in part.select("hash").distinct().collect()), np.int64)
        if len(wanted):
            hits = texts.mapInArrow(_windows("doc_id", size, wanted, widths), f"doc_id long, {WINDOWS}")
            found.append(hits.join(F.broadcast(part), ["hash", "width"]).where("width = 0 or slots = item_slots"))  # about ``pass_windows`` rows
    if not found:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, covered double, changed boolean")
    pairs = F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots")))
    aligned = reduce(DataFrame.unionByName, found).groupBy("doc_id", "item_id", "windows", (F.col("at") - F.col("item_at")).alias("shift"))
    aligned = aligned.agg(F.collect_set("item_at").alias("at"), F.array_distinct(pairs).alias("pairs"))
    one_to_one = F.size("pairs") == F.size(F.array_distinct(F.transform("pairs", lambda p: p["item_slots"])))
    changed = F.exists("pairs", lambda p: p["item_slots"] != p["slots"])
    leaks = aligned.where(one_to_one).groupBy("doc_id", "item_id", "windows").agg(F.size(F.array_distinct(F.flatten(F.collect_list("at")))).alias("hit"), F.max(changed).alias("changed"))
    return leaks.select("doc_id", "item_id", (F.col("hit") / F.col("windows")).alias("covered"), "changed").where(F.col("covered") >= least_covered)


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaks = stored(benchmark_leaks(docs, benchmark, **options).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)
