"""Which line of a transaction id is staged, and how the lines get there."""
import datetime as dt

import pytest

from ledgerlens.operators import staging
from ledgerlens.sources.feeds import read_transaction_lines

FEED = ("file_name string, line_no long, transaction_id string, amount string, transaction_date string, "
        "card_num string, oper_type string, oper_result string, terminal string")

# Lines made up for this test: file, line number, id, amount.
LINES = [
    ("transactions_02032021.txt", 1, "7", "1,00"), ("transactions_01032021.txt", 9, "7", "2,00"),
    ("transactions_01032021.txt", 3, "7", "none"), ("transactions_01032021.txt", 4, "8", "3,00"),
    ("transactions_01032021.txt", 5, None, "4,00"), ("transactions_01032021.txt", 6, None, "5,00"),
    ("transactions_02032021.txt", 2, "9", "6,00"),
]


def parsed(spark):
    rows = [(*row, "2021-03-01 10:00:00", "card", "PAYMENT", "SUCCESS", "t1") for row in LINES]
    return read_transaction_lines(spark.createDataFrame(rows, FEED).repartition(3))


def test_first_valid_line_wins(spark):
    lines, stored = parsed(spark), spark.createDataFrame([(9,)], "transaction_id long")
    staged = {r.transaction_id: float(r.amount) for r in staging.stage_transactions(lines, stored).collect()}
    assert staged == {7: 2.0, 8: 3.0}
    rejected = sorted((r.load_date.day, r.line_no, r.reason) for r in staging.quarantine_transactions(lines, stored).collect())
    assert rejected == [(1, 3, "bad_amount"), (1, 5, "missing_id"), (1, 6, "missing_id"),
                        (2, 1, "duplicate_id"), (2, 2, "duplicate_id")]


def test_lines_are_sorted_only_after_the_shuffle(spark):
    for stage in (staging.stage_transactions, staging.quarantine_transactions):
        plan = stage(parsed(spark))._jdf.queryExecution().sparkPlan().toString()
        assert "Window" in plan and "Aggregate" not in plan and "Join" not in plan


def test_sorted_out_lines_hold_both_results(spark):
    lines, stored = parsed(spark), spark.createDataFrame([(9,)], "transaction_id long")
    both = staging.sort_out_transactions(lines, stored)
    staged, rejected = both.filter("staged"), both.filter("reason IS NOT NULL")
    assert both.count() == len(LINES)
    for found, want in ((staged, staging.stage_transactions(lines, stored)), (rejected, staging.quarantine_transactions(lines, stored))):
        assert sorted(map(str, found.select(*want.columns).collect())) == sorted(map(str, want.collect()))
