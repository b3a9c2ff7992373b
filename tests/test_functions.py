import datetime as dt
from decimal import Decimal


from ledgerlens.functions import (full_name, load_date_from_file_name, parse_amount, parse_transaction_time,
                                  short_name, stable_uuid, strip_text)


def test_parse_amount_cases(spark):
    cases = {
        "1046,40": Decimal("1046.40"), "1500": Decimal("1500.00"), "1,005": Decimal("1.01"),
        "1.5": Decimal("1.50"), "1 046,40": None, "1,2,3": None, "123456789,00": None,
        "100000000,00": None, "99999999,994": Decimal("99999999.99"), "99999999,995": None,
        "-2,345": Decimal("-2.35"), "0,0049999999999999999999": Decimal("0.00"), "": None,
        "5.": None, ".5": None, "+5": None, " 5": None, "00000000000012,5": Decimal("12.50"),
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "a string")
    got = {r["a"]: r["v"] for r in df.select("a", parse_amount("a").alias("v")).collect()}
    assert got == cases


def test_parse_transaction_time(spark):
    cases = {
        "2021-03-01 10:00:00": dt.datetime(2021, 3, 1, 10, 0, 0),
        "2021-02-30 10:00:00": None, "2021-03-01 24:00:00": None, "01.03.2021 10:15": None,
        "2021-03-01T08:17:05": None, "2021-03-01 10:00": None, "2021-03-01 10:00:60": None,
        " 2021-03-01 10:00:00": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", parse_transaction_time("t").alias("v")).collect()}
    assert got == cases


def test_strip_text(spark):
    cases = {"\t a b \n": "a b", "": None, "  ": "", None: None, " 4500 123456 ": "4500 123456",
             "x\x1f": "x"}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["v"] for r in df.select("s", strip_text("s").alias("v")).collect()}
    assert got == cases


def test_load_date_from_file_name(spark):
    df = spark.createDataFrame([("transactions_01032021.txt",), ("passport_blacklist_30032021.xlsx",),
                                ("terminals_x.xlsx",)], "f string")
    got = [r[0] for r in df.select(load_date_from_file_name("f")).collect()]
    assert got == [dt.date(2021, 3, 1), dt.date(2021, 3, 30), None]


def test_names(spark):
    df = spark.createDataFrame([("Orlov", "Oleg", None), ("Petrov", None, "P")],
                               "last_name string, first_name string, patronymic string")
    rows = df.select(full_name().alias("f"), short_name().alias("s")).collect()
    assert [tuple(r) for r in rows] == [("Orlov Oleg ", "Orlov Oleg"), ("Petrov  P", None)]


def test_stable_uuid_is_deterministic_and_distinguishes_null(spark):
    df = spark.createDataFrame([("a", None), ("a", ""), ("a", None)], "k string, v string")
    ids = [r[0] for r in df.select(stable_uuid("t", "k", "v")).collect()]
    assert ids[0] == ids[2] and ids[0] != ids[1]
    assert all(len(i) == 36 and i.count("-") == 4 for i in ids)
