"""Jobs over a few made-up rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from vitrina.operators.prepare import bounded_broadcast
from vitrina.plans import game, insurance, tubes
from vitrina.sources.tables import RAW_SCHEMAS


def _table(spark, name, rows):
    """A table with the given values; the columns that a row doesn't name are null."""
    columns = spark.createDataFrame([], RAW_SCHEMAS[name]).columns
    return spark.createDataFrame([tuple(row.get(c) for c in columns) for row in rows], RAW_SCHEMAS[name])


def test_renewals_of_three_holders(spark, tmp_path):
    def payment(number, holder, year, kind="premium"):
        at = dt.datetime(year, 6, 1)
        return {"payment_id": number, "holder_id": holder, "policy_no": "p", "product_line": "life", "paid_at": at, "booked_at": at,
                "amount": Decimal(10), "kind": kind, "method": "card", "status": "ok"}

    # Holder 1 stays away in 2022 and comes back; holder 2 pays twice in 2021, then only gets a refund.
    payments = [payment(1, 1, 2020), payment(2, 1, 2021), payment(3, 1, 2023), payment(4, 2, 2021), payment(5, 2, 2021, "installment"),
                payment(6, 2, 2022, "refund"), payment(7, 3, 2023)]
    _table(spark, "premium_payments", payments).write.parquet(str(tmp_path / "premium_payments.parquet"))
    holders = [{"holder_id": k, "channel": "web", "registered_at": dt.datetime(2019, 1, 1)} for k in (1, 2, 3)]
    _table(spark, "policyholders", holders).write.parquet(str(tmp_path / "policyholders.parquet"))
    found = sorted(tuple(r) for r in insurance.policy_renewals(spark, str(tmp_path)).collect())
    assert found == [("life", 2020, 1, 1, 0, 1, 1.0), ("life", 2021, 2, 1, 0, 0, 0.0), ("life", 2023, 2, 1, 1, None, None)]


def test_items_of_one_hero(spark, tmp_path):
    # The fourth match has no known winner and doesn't count.
    played = {1: (True, [10, 10, None]), 2: (False, [20, 10]), 3: (True, [20]), 4: (None, [10]), 5: (True, [10])}
    matches = [{"match_id": k, "start_time": dt.datetime(2024, 1, k), "duration_s": 2000, "game_mode": "all", "lobby_type": "ranked",
                "cluster_region": "eu", "patch": "7.35", "radiant_win": won} for k, (won, _) in played.items()]
    players = [{"match_id": k, "player_slot": 0, "account_id": 1, "hero_id": 5, "items": items} for k, (_, items) in played.items()]
    _table(spark, "matches", matches).write.parquet(str(tmp_path / "matches.parquet"))
    _table(spark, "match_players", players).write.parquet(str(tmp_path / "match_players.parquet"))
    found = sorted(tuple(r) for r in game.hero_item_win_rate(spark, str(tmp_path)).collect())
    assert found == [(5, 10, 3, 2, 2 / 3, 1.0, 2 / 3 - 1), (5, 20, 2, 1, 0.5, 1.0, -0.5)]


def test_a_month_before_and_after_its_close(spark):
    def line(order, loaded, amount, status="placed"):
        return {"order_id": order, "line_no": 1, "ordered_at": dt.datetime(2024, 1, 5), "buyer_id": 1, "product_id": 7, "qty": 1,
                "unit_price": Decimal(amount), "discount": 0.0, "amount": Decimal(amount), "status": status, "channel": "web", "ingested_at": loaded}

    lines = [
        line(1, dt.datetime(2024, 1, 6), 100), line(1, dt.datetime(2024, 2, 5), 80),  # revised after the close
        line(2, dt.datetime(2024, 2, 1), 50),  # loaded just as the month had closed
        line(3, dt.datetime(2024, 1, 6), 30), line(3, dt.datetime(2024, 3, 1), 30, "cancelled"),
        line(4, dt.datetime(2024, 1, 6), 1), line(4, dt.datetime(2024, 1, 7), 7),  # revised before it
    ]
    found = tubes.month_close(_table(spark, "tube_order_lines", lines), _table(spark, "tube_products", [{"product_id": 7}])).collect()
    assert [tuple(r)[1:] for r in found] == [(137, 50, 30, -20, 137)]


def test_wide_tables_are_not_broadcast(spark):
    """Both the number of rows and their size count."""
    rows = spark.range(100).select("id", F.repeat(F.lit("x"), 1000).alias("text"), F.array("id").alias("list"))

    def hinted(**limits):
        return "broadcast" in bounded_broadcast(rows, **limits)._jdf.queryExecution().logical().toString()

    assert hinted() and hinted(max_rows=100, max_bytes=110_000)
    assert not hinted(max_rows=99) and not hinted(max_bytes=100_000)
