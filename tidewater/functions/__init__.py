"""Column-expression helpers.  All of them compile to native Spark expressions."""

from tidewater.functions.text import java_split, split_tokens, WORD_SEPARATORS, WHITESPACE_RUN, NON_WORD_RUN
from tidewater.functions.numbers import strict_long, strict_int, java_float, INTEGER_TEXT
from tidewater.functions.time import epoch_millis_to_ts, epoch_seconds_to_ts, iso_local_to_ts, ts_to_millis

__all__ = [
    "java_split", "split_tokens", "WORD_SEPARATORS", "WHITESPACE_RUN", "NON_WORD_RUN",
    "strict_long", "strict_int", "java_float", "INTEGER_TEXT",
    "epoch_millis_to_ts", "epoch_seconds_to_ts", "iso_local_to_ts", "ts_to_millis",
]
