"""Packing, token ids and exact search against plain versions."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from stratum.llm.packing import fewest_sequences, pack
from stratum.llm.token_pieces import token_pieces
from stratum.llm.top_k import top_k


def test_pieces_spell_the_tokenizers_ids(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["The CAT's 42 cats!", None, "", "d'été ΑΣ İ x\x1cy", "a<|endoftext|>b", "word " * 50]
    rows = token_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), file, 16).collect()
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(found[r.doc_id]) and r.length == len(r.ids) // 4 <= 16
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(file)
    assert found == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}


def test_packing_is_gapless_and_near_the_bound(spark):
    rng = random.Random(4)
    lengths = [rng.choice([rng.randint(1, 100), rng.randint(1, 20), 100]) for _ in range(3000)]
    for size in (100_000, 300):
        rows = pack(spark.createDataFrame([(n, -1) for n in lengths], "length long, offset int"), 100, size).collect()
        assert sorted(r.length for r in rows) == sorted(lengths)
        sequences = defaultdict(list)
        for r in rows:
            sequences[r.sequence_id].append((r.offset, r.length))
        for held in sequences.values():
            end = 0
            for offset, length in sorted(held):
                assert offset == end
                end += length
            assert end <= 100
        assert len(sequences) <= fewest_sequences(np.array(lengths), 100) + 2
    assert pack(spark.createDataFrame([], "length long")).count() == 0


def test_bound_counts_pieces_that_cannot_share():
    assert fewest_sequences(np.array([51, 51, 51, 10]), 100) == 3
    assert fewest_sequences(np.array([60, 40, 60, 40]), 100) == 2


def test_search_matches_all_products(spark):
    rng = random.Random(6)
    vectors = {i: [rng.randint(-3, 3) * (rng.random() < 0.5) for _ in range(6)] for i in range(400)}
    rows = [*vectors.items(), (900, None), (901, [1, None]), (None, [1] * 6), (5, vectors[5])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = top_k(table.where("vec_id % 20 = 0"), table, 5, block_vectors=100, block_queries=7).collect()
    wanted = set()
    for q in range(0, 400, 20):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        wanted |= {(q, n, i, -s) for n, (s, i) in enumerate(scores[:5], 1)}
    assert set(map(tuple, found)) == wanted
    assert top_k(table.limit(0), table).count() == 0
