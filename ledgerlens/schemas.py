"""Declared schemas, column limits and constants of the warehouse."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import types as T

# Open-ended validity of the current dimension version.
OPEN_END = dt.datetime(2300, 12, 31, 0, 0, 0)

# Report event types, one per fraud rule, exactly as the report table stores them.
EVENT_PASSPORT = "Заблокированный или просроченный паспорт"
EVENT_CONTRACT = "Недействующий договор"
EVENT_CITIES = "Операции в разных городах"
EVENT_GUESSING = "Попытка подбора суммы"

# Short rule names used by the summaries.
RULE_PASSPORT = "passport"
RULE_CONTRACT = "contract"
RULE_GUESSING = "guessing"
RULE_CITIES = "cities"

SUCCESS = "SUCCESS"

# File-name templates of the three daily drops; {stamp} is the ddMMyyyy date.
FEED_TEMPLATES = {
    "transactions": "transactions_{stamp}.txt",
    "terminals": "terminals_{stamp}.xlsx",
    "passport_blacklist": "passport_blacklist_{stamp}.xlsx",
}
STAMP_FORMAT = "%d%m%Y"

# Inclusive range of load dates in the shipped configuration.
FIRST_LOAD_DATE = dt.date(2021, 3, 1)
LAST_LOAD_DATE = dt.date(2021, 3, 30)

# Character limits of the staging and fact columns.
TXN_TEXT_LIMIT = 20
TERMINAL_LIMITS = {"terminal_id": 20, "terminal_type": 20, "terminal_city": 50, "terminal_address": 255}
BLACKLIST_STAGE_LIMIT = 50
BLACKLIST_FACT_LIMIT = 15
CLIENT_LIMITS = {"client_id": 10, "last_name": 20, "first_name": 20, "patronymic": 20,
                 "passport_num": 15, "phone": 16}
ACCOUNT_LIMITS = {"account_id": 20, "client_id": 10}
CARD_LIMITS = {"card_num": 20, "account_id": 20}

AMOUNT_STAGE = T.DecimalType(10, 2)
AMOUNT_FACT = T.DecimalType(12, 2)


_SIMPLE_TYPES = {
    "string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(), "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(), "boolean": T.BooleanType(), "double": T.DoubleType(),
}


def _field_type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def parse_schema(ddl: str) -> T.StructType:
    """Schema from 'name type, ...' without needing a running session."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", ddl):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _field_type(type_name.strip())))
    return T.StructType(fields)


TXN_LINES = parse_schema(
    "load_date date, file_name string, line_no bigint, transaction_id bigint, "
    "transaction_date timestamp_ntz, amount decimal(10,2), card_num string, oper_type string, "
    "oper_result string, terminal_id string")
STG_TRANSACTIONS = parse_schema(
    "transaction_id bigint, transaction_date timestamp_ntz, amount decimal(10,2), card_num string, "
    "oper_type string, oper_result string, terminal_id string, load_date date")
QUARANTINE = parse_schema(
    "file_name string, line_no bigint, transaction_id bigint, load_date date, reason string")
STG_TERMINALS = parse_schema(
    "terminal_id string, terminal_type string, terminal_city string, terminal_address string, load_date date")
STG_BLACKLIST = parse_schema("passport string, blacklist_date date, load_date date")
STG_CLIENTS = parse_schema(
    "client_id string, last_name string, first_name string, patronymic string, date_of_birth date, "
    "passport_num string, passport_valid_to date, phone string, create_dt timestamp_ntz, update_dt timestamp_ntz")
STG_ACCOUNTS = parse_schema(
    "account_id string, valid_to date, client_id string, create_dt timestamp_ntz, update_dt timestamp_ntz")
STG_CARDS = parse_schema("card_num string, account_id string, create_dt timestamp_ntz, update_dt timestamp_ntz")

SCD_COLUMNS = ["effective_from", "effective_to", "deleted_flg"]
DIM_TERMINALS = parse_schema(
    "uuid string, terminal_id string, terminal_type string, terminal_city string, terminal_address string, "
    "effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg int")
DIM_CLIENTS = parse_schema(
    "uuid string, client_id string, last_name string, first_name string, patronymic string, date_of_birth date, "
    "passport_num string, passport_valid_to date, phone string, effective_from timestamp_ntz, "
    "effective_to timestamp_ntz, deleted_flg int")
DIM_ACCOUNTS = parse_schema(
    "uuid string, account_id string, valid_to date, client_id string, effective_from timestamp_ntz, "
    "effective_to timestamp_ntz, deleted_flg int")
DIM_CARDS = parse_schema(
    "uuid string, card_num string, account_id string, effective_from timestamp_ntz, "
    "effective_to timestamp_ntz, deleted_flg int")
FACT_TRANSACTIONS = parse_schema(
    "uuid string, transaction_id bigint, transaction_date timestamp_ntz, amount decimal(12,2), card_num string, "
    "terminal_id string, oper_type string, oper_result string, load_date date")
UNKNOWN_CARD_TRANSACTIONS = parse_schema("transaction_id bigint, card_num string, load_date date")
FACT_BLACKLIST = parse_schema("id string, passport string, blacklist_date date, load_date date")
REP_FRAUD = parse_schema(
    "report_id string, event_dt timestamp_ntz, passport string, fio string, phone string, "
    "event_type string, report_dt date")
RULE_EVENTS = parse_schema(
    "transaction_id bigint, event_dt timestamp_ntz, passport string, fio string, phone string, "
    "event_type string, report_dt date")


class Dimension:
    """Business key and tracked columns of one type-2 dimension."""

    def __init__(self, table: str, key: str, tracked: list[str], schema: T.StructType):
        self.table = table
        self.key = key
        self.tracked = tracked
        self.schema = schema

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


TERMINALS = Dimension("dim_terminals", "terminal_id",
                      ["terminal_type", "terminal_city", "terminal_address"], DIM_TERMINALS)
CLIENTS = Dimension("dim_clients", "client_id",
                    ["last_name", "first_name", "patronymic", "date_of_birth", "passport_num",
                     "passport_valid_to", "phone"], DIM_CLIENTS)
ACCOUNTS = Dimension("dim_accounts", "account_id", ["valid_to", "client_id"], DIM_ACCOUNTS)
CARDS = Dimension("dim_cards", "card_num", ["account_id"], DIM_CARDS)
DIMENSIONS = [TERMINALS, CLIENTS, ACCOUNTS, CARDS]
