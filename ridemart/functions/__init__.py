"""Column expressions shared by every job; all are native Spark expressions."""

from ridemart.functions.dates import (
    month_start,
    parse_compact_date,
    parse_us_date,
    weekday_name,
)
from ridemart.functions.numbers import (
    humidity_band,
    is_wet,
    lenient_int_cast,
    precip_class,
    ten_band,
)
from ridemart.functions.text import (
    is_blank,
    is_nine_digits,
    normalize_code,
    pickup_district,
    pickup_hour,
    trim_space,
)

__all__ = [
    "humidity_band",
    "is_blank",
    "is_nine_digits",
    "is_wet",
    "lenient_int_cast",
    "month_start",
    "normalize_code",
    "parse_compact_date",
    "parse_us_date",
    "pickup_district",
    "pickup_hour",
    "precip_class",
    "ten_band",
    "trim_space",
    "weekday_name",
]
