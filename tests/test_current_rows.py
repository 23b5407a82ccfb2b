"""The table of current rows, merged delivery by delivery."""

import random

import pytest

from stratum.operators.current_rows import merge_current, read_current


def table(spark, rows):
    return spark.createDataFrame(rows, "key string, value string, place int")


def test_any_cut_into_deliveries_gives_the_latest_rows(spark, tmp_path):
    rng = random.Random(2)
    rows = [(rng.choice(["a", "A", "b ", "b", "é", *map(str, range(40))]), rng.choice([None, "x", "y"]), place) for place in range(300)]
    latest = {(key, value) for key, value in {k: v for k, v, _ in rows}.items()}
    for number, cuts in enumerate(([0, 300], [0, 7, 150, 300])):
        path = str(tmp_path / f"current{number}")
        for start, end in zip(cuts, cuts[1:]):
            merge_current(path, table(spark, rows[start:end]), ["key"], ["place"], buckets=8)
        merge_current(path, table(spark, rows[cuts[-2]:]), ["key"], ["place"], buckets=8)  # again
        found = [tuple(r) for r in read_current(spark, path).collect()]
        assert len(found) == len(latest) and set(found) == latest


def test_only_touched_folders_are_rewritten_and_a_failed_merge_changes_nothing(spark, tmp_path):
    path = tmp_path / "current"
    merge_current(str(path), table(spark, [(str(i), "old", i) for i in range(50)]), ["key"], ["place"], buckets=8)
    files = {f.parent.name: f.name for f in path.glob("*/*.parquet")}
    merge_current(str(path), table(spark, [("7", None, 1)]), ["key"], ["place"], buckets=8)
    after = {f.parent.name: f.name for f in path.glob("*/*.parquet")}
    assert sum(files[bucket] != after[bucket] for bucket in files) == 1
    broken = table(spark, [(str(i), "new", i) for i in range(50)]).selectExpr("key", "if(key = '9', raise_error('made to fail'), value) as value", "place")
    with pytest.raises(Exception, match="made to fail"):
        merge_current(str(path), broken, ["key"], ["place"], buckets=8)
    values = {r.key: r.value for r in read_current(spark, str(path)).collect()}
    assert values == {str(i): None if i == 7 else "old" for i in range(50)}
