"""Column expressions shared by the operators.

Every function here returns a ``pyspark.sql.Column`` built from native Spark
SQL expressions, so it runs inside whole-stage code generation on the
executors and never round-trips through Python.
"""

from emporia.functions.text import (
    brand_key,
    clean_text,
    is_blank,
    shop_key,
    strip_controls,
)
from emporia.functions.numbers import (
    half_up,
    lenient_decimal,
    lenient_number,
    safe_divide,
    strict_int,
)
from emporia.functions.dates import (
    epoch_ms_to_timestamp,
    lenient_date,
    period_keys,
    quarter_key,
    unpadded_month,
)
from emporia.functions.labels import channel_name, decode_labels, truthy
from emporia.functions.urls import all_digits, item_id

__all__ = [
    "all_digits",
    "brand_key",
    "channel_name",
    "clean_text",
    "decode_labels",
    "epoch_ms_to_timestamp",
    "half_up",
    "is_blank",
    "item_id",
    "lenient_date",
    "lenient_decimal",
    "lenient_number",
    "period_keys",
    "quarter_key",
    "safe_divide",
    "shop_key",
    "strict_int",
    "strip_controls",
    "truthy",
    "unpadded_month",
]
