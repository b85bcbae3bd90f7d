"""Column -> Column helpers built from Spark's built-in expressions only."""

from citylake.functions.numbers import (
    digits_to_long,
    is_number_text,
    parse_price,
    plain_decimal,
    price_residue,
    text_to_double,
    truncate_to_int,
    nonzero_flag,
    weighted_score,
)
from citylake.functions.text import (
    clean_list_text,
    default_text,
    first_segment,
    na_to_null,
    trim_spaces,
)
from citylake.functions.times import (
    epoch_nanos_to_timestamp,
    midnight,
    timestamp_to_epoch_nanos,
    tolerant_timestamp,
)

__all__ = [
    "clean_list_text", "default_text", "digits_to_long", "epoch_nanos_to_timestamp", "first_segment",
    "is_number_text", "midnight", "na_to_null", "nonzero_flag", "parse_price", "plain_decimal",
    "price_residue", "text_to_double", "timestamp_to_epoch_nanos", "tolerant_timestamp", "trim_spaces",
    "truncate_to_int", "weighted_score",
]
