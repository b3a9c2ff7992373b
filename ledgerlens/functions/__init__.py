"""Column-level building blocks: parsing, cleaning, names and stable ids."""

from ledgerlens.functions.parsing import (
    load_date_from_file_name,
    parse_amount,
    parse_transaction_time,
    strip_text,
)
from ledgerlens.functions.text import full_name, short_name
from ledgerlens.functions.ids import stable_uuid, epoch_seconds

__all__ = [
    "load_date_from_file_name", "parse_amount", "parse_transaction_time", "strip_text",
    "full_name", "short_name", "stable_uuid", "epoch_seconds",
]
