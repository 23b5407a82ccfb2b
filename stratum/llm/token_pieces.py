"""Token ids of whole documents, cut into pieces that fit a training sequence."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Python splits words at these control characters, the tokenizer doesn't.
_OTHER_SPACE = re.compile("[\x1c-\x1f]")
_KNOWN_WORDS = 1_000_000


class _PieceIds(dict):
    """Ids of lower-case words and runs of marks, each worked out once."""

    def __init__(self, model):
        self.tokenize = model.tokenize
        # byte-level BPE spells each byte as a visible character: itself, or one from 256 up
        visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
        self.spelling = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in visible)}

    def __missing__(self, piece: str) -> bytes:
        spelled = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.spelling)
        self[piece] = ids = np.array([t.id for t in self.tokenize(spelled)], "<u4").tobytes()
        return ids


class WordIds(dict):
    """Ids of text by a lower-casing byte-level BPE whose words end at white space.

    Such a tokenizer treats each run between white space alone, so the ids of a
    run are worked out once and remembered, as little-endian 32-bit numbers.
    """

    def __init__(self, file: str):
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        self.model = self.tokenizer.model
        with open(file, encoding="utf-8") as f:
            layout = json.load(f)
        steps = [s["type"] for s in layout["normalizer"]["normalizers"]]
        split, last = layout["pre_tokenizer"]["pretokenizers"]
        if steps != ["NFC", "Replace", "Lowercase"] or split["type"] != "Split" or last["type"] != "ByteLevel":
            raise ValueError(f"{file}: not a lower-casing byte-level tokenizer with words split at white space")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.pieces = _PieceIds(self.model)

    def text(self, text: str) -> bytes:
        if _OTHER_SPACE.search(text):
            return self._whole(text)
        if len(self) > _KNOWN_WORDS:
            self.clear()
            self.pieces.clear()
        return b"".join(map(self.__getitem__, text.split()))

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, run: str) -> bytes:
        if "<|" in run:  # may spell a special token
            ids = self._whole(run)
        else:
            plain = run.lower() if run.isascii() else unicodedata.normalize("NFC", run).replace("Σ", "σ").lower()
            # a word of letters alone is one piece already
            ids = self.pieces[plain] if plain.isascii() and plain.isalpha() else b"".join(map(self.pieces.__getitem__, self.words.findall(plain)))
        self[run] = ids
        return ids


_LOADED: dict[str, WordIds] = {}  # kept by a worker process from task to task


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Each document's ids followed by ``end_id``: ``doc_id, piece, start, length, ids``.

    Only documents of more than ``capacity`` ids are cut, each piece but the
    last full.  ``ids`` holds little-endian unsigned 32-bit numbers.  Null and
    empty texts are the end id alone; every input row counts, repeated ones and
    those with a null ``doc_id`` too; other columns are ignored.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_file not in _LOADED:
            _LOADED[tokenizer_file] = WordIds(tokenizer_file)
        words = _LOADED[tokenizer_file]
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                rows, number, pieces = [], [], []
                for i, text in enumerate(part.column("text").to_pylist()):
                    ids = words.text(text or "") + end
                    for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                        rows.append(i)
                        number.append(k)
                        pieces.append(ids[at:at + 4 * capacity])
                piece = np.array(number, np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows)), pa.array(piece), pa.array(piece.astype(np.int64) * capacity), pa.array([len(p) // 4 for p in pieces], pa.int64()), pa.array(pieces, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")
