"""Hand-worked rule cases: four clients, ten known-card operations and one unknown card.

All names, passport numbers and phones below are made up for the test.
"""
import datetime as dt

import pytest

from ledgerlens.operators import facts, rules, staging
from ledgerlens.schemas import DIM_ACCOUNTS, DIM_CARDS, DIM_CLIENTS, DIM_TERMINALS, OPEN_END
from ledgerlens.sources.feeds import read_transaction_lines

AS_OF = dt.date(2021, 3, 4)
FROM = dt.datetime(2021, 3, 1)

LINES = """1;2021-03-01 10:00:00;900,00;K1;PAYMENT;REJECT;T1
2;2021-03-01 10:05:00;800,00;K1;PAYMENT;REJECT;T1
3;2021-03-01 10:06:00;1046,40;K2;PAYMENT;SUCCESS;T1
4;2021-03-01 10:10:00;700,00;K1;PAYMENT;REJECT;T1
5;2021-03-01 10:12:00;600,00;K1;PAYMENT;SUCCESS;T1
6;2021-03-01 11:12:00;50,00;K1;PAYMENT;SUCCESS;T2
7;2021-03-01 12:00:00;40,00;K3;PAYMENT;SUCCESS;T1
8;2021-03-01 12:00:00;30,00;K3;PAYMENT;SUCCESS;T2
9;2021-03-01 13:00:00;100,00;K4;PAYMENT;SUCCESS;T1
10;2021-03-01 14:00:01;200,00;K4;PAYMENT;SUCCESS;T2
11;2021-03-01 15:00:00;10,00;K9;PAYMENT;SUCCESS;T1"""


def _scd(*values):
    return (*values, FROM, OPEN_END, 0)


@pytest.fixture(scope="module")
def world(spark):
    feed = spark.createDataFrame(
        [("transactions_01032021.txt", i + 2, *[(int(v) if j == 0 else v) for j, v in enumerate(line.split(";"))])
         for i, line in enumerate(LINES.splitlines())],
        "file_name string, line_no bigint, transaction_id bigint, transaction_date string, amount string, "
        "card_num string, oper_type string, oper_result string, terminal string")
    clients = spark.createDataFrame([
        _scd("u1", "C1", "Ivanov", "Ivan", "Ivanovich", dt.date(1980, 1, 1), "1111 111111", None, "+70000000001"),
        _scd("u2", "C2", "Petrov", "Petr", None, dt.date(1980, 1, 2), "2222 222222", dt.date(2030, 1, 1), "+70000000002"),
        _scd("u3", "C3", "Sidorova", "Anna", "Olegovna", dt.date(1980, 1, 3), "3333 333333", dt.date(2021, 3, 3),
             "+70000000003"),
        _scd("u4", "C4", "Orlov", "Oleg", None, dt.date(1980, 1, 4), "4444 444444", dt.date(2021, 3, 4),
             "+70000000004"),
    ], DIM_CLIENTS)
    accounts = spark.createDataFrame([
        _scd("a1", "A1", dt.date(2030, 1, 1), "C1"), _scd("a2", "A2", None, "C2"),
        _scd("a3", "A3", dt.date(2021, 3, 4), "C3"), _scd("a4", "A4", dt.date(2021, 3, 3), "C4")], DIM_ACCOUNTS)
    cards = spark.createDataFrame([_scd(f"k{i}", f"K{i}", f"A{i}") for i in range(1, 5)], DIM_CARDS)
    terminals = spark.createDataFrame([_scd("t1", "T1", "POS", "Moscow", "addr 1"),
                                       _scd("t2", "T2", "POS", "Kazan", "addr 2")], DIM_TERMINALS)
    blacklist = spark.createDataFrame([("2222 222222",)], "passport string")
    staged = staging.stage_transactions(read_transaction_lines(feed))
    fact = facts.fact_transactions(staged, cards)
    lookup = rules.card_lookup(cards, accounts, clients, blacklist)
    lookup_all = rules.card_lookup(cards, accounts, clients, all_versions=True)
    return {"fact": fact, "lookup": lookup, "lookup_all": lookup_all, "terminals": terminals,
            "enriched": rules.enrich_transactions(fact, lookup),
            "enriched_all": rules.enrich_transactions(fact, lookup_all)}


def ids(df, col="transaction_id"):
    return sorted(r[0] for r in df.select(col).collect())


def test_fact_keeps_known_cards(world):
    assert ids(world["fact"]) == list(range(1, 11))


def test_passport(world):
    assert ids(rules.passport_rule(world["enriched"], AS_OF)) == [3, 7, 8]
    assert ids(rules.passport_rule(world["enriched_all"], AS_OF, literal=True)) == list(range(1, 11))


def test_contract(world):
    out = rules.contract_rule(world["enriched"], AS_OF)
    assert ids(out) == [9, 10]
    assert {r["fio"] for r in out.collect()} == {"Orlov Oleg "}


def test_cities(world):
    out = rules.cities_rule(world["enriched"], world["terminals"], AS_OF)
    assert [(r["transaction_id"], r["next_transaction_id"]) for r in out.collect()] == [(5, 6)]
    again = rules.cities_rule(world["enriched"], world["terminals"], AS_OF, clients=world["enriched"].select(
        "client_id", *rules.CLIENT_COLUMNS).distinct())
    assert out.collect() == again.collect() and out.first()["source_terminal_address"] is not None


def test_guessing(world):
    assert ids(rules.guessing_rule(world["fact"], world["lookup"], AS_OF)) == [4, 5]
    literal = rules.guessing_rule(world["fact"], world["lookup_all"], AS_OF, literal=True)
    assert ids(literal) == [5, 6, 7, 8]
