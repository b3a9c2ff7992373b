"""ledgerlens: a Spark-native card-fraud warehouse.

The library ingests dated transaction, terminal and passport-blacklist drops
plus operational client, account and card tables, checks them against the
declared constraints, keeps type-2 history for the four dimensions, loads the
transaction and blacklist facts, and evaluates four fraud rules into a daily
report.  Every job is a DataFrame transformation that Spark plans and runs in
parallel; nothing is collected to the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
