"""Plan shape: the rules stay JVM-side and never pair rows without an equi-join key."""
import re

import pytest

from ledgerlens.plans import queries

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [ "fraud_cities", "fraud_guessing",
                                  "fraud_guessing_literal", "enrich_transactions", "scd2_clients"])
def test_no_pairing_without_keys_and_no_python(spark, sf001, name):
    text = plan_text(getattr(queries, name)(spark, sf001))
    for op in FORBIDDEN:
        assert op not in text, op


def test_cities_join_is_keyed_by_client_and_bucket(spark, sf001):
    text = plan_text(queries.fraud_cities(spark, sf001))
    assert re.search(r"Window \[collect_list\(_b#.*\], \[b_client_id#\d+, _stretch#\d+L\], \[_micros#", text)


def test_per_card_windows_are_partitioned(spark, sf001):
    text = plan_text(queries.fraud_guessing(spark, sf001))
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\], \[", text)
    assert windows and all(spec.strip() for spec in windows)


def test_day_filter_reaches_the_scan(spark, sf001):
    text = plan_text(queries.check_not_null(spark, sf001))
    assert "PushedFilters: [IsNotNull(file_name), EqualTo(file_name,transactions_30032021.txt)]" in text
