"""Ordered per-order summaries stay exact when an order is split into chunks."""

import random

from stratum.plans import diagnostics


def test_status_history_with_tiny_chunks(spark, monkeypatch):
    rng = random.Random(2)
    statuses = ["created", "shipped", "delivered", None]
    rows = []
    for i in range(400):
        # one hot order holds a third of the rows
        order = "hot" if i % 3 == 0 else f"o{rng.randrange(40)}"
        rows.append((order, rng.choice(statuses), None, ("f1" if i < 250 else "f2", 0, i)))
    df = spark.createDataFrame(
        rows, "order_id string, order_status string, order_delivered_customer_date timestamp_ntz, "
              "_source_pos struct<file:string,block:bigint,row:bigint>")
    monkeypatch.setattr(diagnostics, "ORDER_SCAN_CHUNK_ROWS", 7)
    got = {r["order_id"]: tuple(r)[1:5] for r in diagnostics.order_status_history({"silver_orders": df}).collect()}
    expected = {}
    for order in {r[0] for r in rows}:
        seq = [r[1] for r in sorted((r for r in rows if r[0] == order), key=lambda r: r[3])]
        changes = sum(1 for a, b in zip(seq, seq[1:]) if a != b)
        expected[order] = (seq[0], seq[-1], changes, len(seq))
    assert got == expected
