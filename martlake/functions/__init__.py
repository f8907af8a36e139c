"""Column expressions shared by the operators."""

from .jsonfields import encode_json, field_text, is_nonempty_object, is_object, parse, typed_field
from .money import from_cents, line_amount, round_half_up_ratio, round_money, to_cents
from .people import age_group, gender_label, user_age
from .timeparts import (date_start, millis_date, millis_hour, seconds_between, text_to_utc_timestamp,
                        utc_date, utc_hour, window_end)

__all__ = [
    "age_group", "date_start", "encode_json", "field_text", "from_cents",
    "gender_label", "is_nonempty_object", "is_object", "line_amount",
    "millis_date", "millis_hour", "parse", "round_half_up_ratio", "round_money",
    "seconds_between", "text_to_utc_timestamp", "to_cents", "typed_field", "user_age",
    "utc_date", "utc_hour", "window_end",
]
