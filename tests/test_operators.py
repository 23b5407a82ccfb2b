"""Operators checked against brute-force answers on small made-up tables."""

import random

import pytest
from pyspark.sql import functions as F

from stratum.operators.dedup import dedup_keep_first, dedup_keep_last, dominant_value
from stratum.operators.keys import assign_surrogate_keys
from stratum.operators.merge import MergeKeyError, insert_if_absent, reject_bad_merge_keys, upsert
from stratum.operators.quality import QualityGateError, Check, check_foreign_key, check_unique, run_checks
from stratum.operators.sketches import heavy_hitters, key_sample


def test_surrogate_keys_follow_natural_order_at_any_partitioning(spark):
    rng = random.Random(3)
    ids = sorted({f"{rng.getrandbits(40):010x}" for _ in range(3000)})
    shuffled = ids[:]
    rng.shuffle(shuffled)
    df = spark.createDataFrame([(i,) for i in shuffled], "id string").repartition(7)
    for parts in (1, 5, 13):
        got = assign_surrogate_keys(df, ["id"], "k", start_after=100, partitions=parts).collect()
        assert sorted((r["id"], r["k"]) for r in got) == [(i, 101 + n) for n, i in enumerate(ids)]


def test_dedup_survivors_match_brute_force(spark):
    rng = random.Random(5)
    # a hot key holding a third of the rows, plus nulls in the ordering column
    rows = [("hot" if i % 3 == 0 else f"k{rng.randrange(50)}", rng.choice([None, "a", "b", "c"]), i)
            for i in range(900)]
    df = spark.createDataFrame(rows, "key string, o string, pos int")
    last = {r["key"]: (r["o"], r["pos"]) for r in dedup_keep_last(df, ["key"], ["o", "pos"]).collect()}
    first = {r["key"]: r["pos"] for r in dedup_keep_first(df, ["key"], ["pos"]).collect()}
    for key in {r[0] for r in rows}:
        group = [r for r in rows if r[0] == key]
        best = max(group, key=lambda r: ((r[1] is not None, r[1] or ""), r[2]))
        assert last[key] == (best[1], best[2])
        assert first[key] == min(r[2] for r in group)


def test_dominant_value_ignores_nulls_and_breaks_ties_low(spark):
    df = spark.createDataFrame([("o1", "voucher"), ("o1", "credit_card"), ("o2", "voucher"), ("o2", "voucher"),
                                ("o2", None), ("o2", None), ("o2", None), ("o3", None)], "o string, t string")
    got = {r[0]: r[1] for r in df.groupBy("o").agg(dominant_value("t")).collect()}
    assert got == {"o1": "credit_card", "o2": "voucher", "o3": None}


def test_upsert_updates_listed_columns_only_and_keeps_keys(spark):
    target = spark.createDataFrame([(1, "c1", "u1", "santos"), (2, "c3", "u2", "niteroi")],
                                   "k long, id string, person string, city string")
    source = spark.createDataFrame([("c3", "uX", None), ("c0", "u0", "recife")], "id string, person string, city string")
    out = upsert(target, source, ["id"], ["city"], "k", ["k", "id", "person", "city"])
    got = sorted(tuple(r) for r in out.collect())
    assert got == [(1, "c1", "u1", "santos"), (2, "c3", "u2", None), (3, "c0", "u0", "recife")]
    again = upsert(out, source, ["id"], ["city"], "k", ["k", "id", "person", "city"])
    assert sorted(tuple(r) for r in again.collect()) == got


def test_merge_keys_rejected(spark):
    dup = spark.createDataFrame([("a",), ("a",), ("b",)], "id string")
    with pytest.raises(MergeKeyError):
        reject_bad_merge_keys(dup, ["id"])
    nulls = spark.createDataFrame([("a",), (None,)], "id string")
    with pytest.raises(MergeKeyError):
        reject_bad_merge_keys(nulls, ["id"])


def test_insert_if_absent(spark):
    t = spark.createDataFrame([(1, "x")], "k int, v string")
    s = spark.createDataFrame([(1, "y"), (2, "z")], "k int, v string")
    assert sorted(tuple(r) for r in insert_if_absent(t, s, ["k"]).collect()) == [(1, "x"), (2, "z")]


def test_quality_gate_names_every_failure(spark):
    t = spark.createDataFrame([(1, -1.0), (1, 2.0), (None, 3.0)], "id int, v double")
    p = spark.createDataFrame([(1,)], "id int")
    checks = [
        Check("v_non_negative", "x", "t", F.count_if(F.col("v") < 0)),
        Check("rows", "x", "t", "count(*)", "gt", 0),
        check_unique("x", "t", ["id"], name="id_unique"),
        check_foreign_key("x", "t", "p", "id", name="id_fk"),
        Check("bad_op", "x", "t", "count(*)", "lt", 10),
    ]
    with pytest.raises(QualityGateError) as err:
        run_checks(spark, checks, {"t": t, "p": p})
    names = [f[0] for f in err.value.failures]
    assert names == ["v_non_negative", "id_unique", "id_fk", "bad_op"]
    report = {r["check"]: r["observed"] for r in run_checks(spark, checks, {"t": t, "p": p}, False).collect()}
    assert report == {"v_non_negative": 1, "rows": 3, "id_unique": 1, "id_fk": 1, "bad_op": 3}


def test_heavy_hitters_bounds(spark):
    rng = random.Random(11)
    items = ["hot"] * 3000 + [f"w{rng.randrange(20)}" for _ in range(2000)] + \
            [f"r{rng.randrange(100000)}" for _ in range(5000)]
    rng.shuffle(items)
    df = spark.createDataFrame([(i,) for i in items], "item string").repartition(6)
    n = len(items)
    exact = {}
    for i in items:
        exact[i] = exact.get(i, 0) + 1
    capacity = 99
    got = {r["item"]: r["count_estimate"] for r in heavy_hitters(df, "item", 0.02, capacity).collect()}
    for item, count in exact.items():
        if count >= 0.02 * n:
            assert item in got
    for item, est in got.items():
        assert exact[item] - n / (capacity + 1) <= est <= exact[item]
        assert exact[item] >= (0.02 - 1 / (capacity + 1)) * n


def test_key_sample_is_reproducible_and_whole(spark):
    df = spark.createDataFrame([(f"o{i % 500}", i) for i in range(5000)], "order_id string, line int")
    a = {tuple(r) for r in key_sample(df, "order_id", 0.1, 9).collect()}
    b = {tuple(r) for r in key_sample(df.repartition(5), "order_id", 0.1, 9).collect()}
    assert a == b
    kept = {o for o, _ in a}
    assert all((o, line) in a for o, line in [(f"o{i % 500}", i) for i in range(5000)] if o in kept)
    assert 20 < len(kept) < 90


def test_kth_smallest_matches_sorting(spark):
    from stratum.operators.stats import kth_smallest, upper_median

    rng = random.Random(8)
    values = [rng.choice([rng.random() * 100, None, 5.0]) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(4)
    ordered = sorted(v for v in values if v is not None)
    for k in (0, 17, len(ordered) // 2, len(ordered) - 1):
        assert kth_smallest(df, "x", k) == ordered[k]
    assert upper_median(df, "x") == ordered[len(ordered) // 2]


def test_lookup_matches_null_to_null_and_defaults(spark):
    import datetime as dt

    from stratum.operators.joins import lookup_with_default
    from stratum.sources.calendar import date_series

    products = spark.createDataFrame([("p1", "livros"), ("p2", "livros "), ("p3", None)], "id string, cat string")
    names = spark.createDataFrame([("livros", "books"), (None, "no category")], "name string, english string")
    got = {r["id"]: r["english"] for r in
           lookup_with_default(products, names, "cat", "name", "english", "english").collect()}
    assert got == {"p1": "books", "p2": "unknown", "p3": "no category"}
    days = [r[0] for r in date_series(spark, dt.date(2020, 2, 27), dt.date(2020, 3, 1)).collect()]
    assert days == [dt.date(2020, 2, 27), dt.date(2020, 2, 28), dt.date(2020, 2, 29), dt.date(2020, 3, 1)]
    assert date_series(spark, dt.date(2020, 3, 1), dt.date(2020, 2, 1)).count() == 0
