"""Column expressions: text, time and ratio helpers.

Everything here maps a :class:`~pyspark.sql.Column` to a ``Column`` built from
``pyspark.sql.functions``, so it stays inside whole-stage code generation.
"""

from cohortlens.functions.logic import ratio
from cohortlens.functions.text import (
    clean_number,
    keyword_flag,
    norm_name,
    recode_chain,
)
from cohortlens.functions.time import (
    epoch_micros,
    hours_between,
    ntz,
    order_key,
    parse_mdy,
    shift_time,
    time_bucket,
)

__all__ = [
    "clean_number",
    "epoch_micros",
    "hours_between",
    "keyword_flag",
    "norm_name",
    "ntz",
    "order_key",
    "parse_mdy",
    "ratio",
    "recode_chain",
    "shift_time",
    "time_bucket",
]
