"""Column expressions shared by the silver, gold and profiling operators.

All of them are compositions of ``pyspark.sql.functions`` built-ins, so they
stay inside whole-stage code generation.
"""

from bazaar.functions.cleaning import clean_city, clean_state, pad_zip, digit_count
from bazaar.functions.flags import (
    date_sequence_valid,
    null_delivery_consistent,
    payment_value_valid,
    recode,
)
from bazaar.functions.ids import pack_id, unpack_id
from bazaar.functions.timediff import days_between, hours_between, minutes_between, month_start
from bazaar.functions.numeric import exact_mean, integer_mean, round_to, share_pct

__all__ = [
    "clean_city", "clean_state", "pad_zip", "digit_count",
    "date_sequence_valid", "null_delivery_consistent", "payment_value_valid", "recode",
    "pack_id", "unpack_id",
    "days_between", "hours_between", "minutes_between", "month_start",
    "exact_mean", "integer_mean", "round_to", "share_pct",
]
