"""Table operators: header cleaning, enrichment, the day join, ranking, de-duplication."""

from ridemart.operators.dedup import duplicate_groups, first_arrivals
from ridemart.operators.enrich import (
    TRANSFORMS,
    enrich_rides,
    enrich_weather,
    transform_by_dataset,
)
from ridemart.operators.headers import clean_header_names, normalize_headers
from ridemart.operators.join import (
    pair_by_day,
)
from ridemart.operators.ranking import top_k_with_ties

__all__ = [
    "TRANSFORMS",
    "clean_header_names",
    "duplicate_groups",
    "enrich_rides",
    "enrich_weather",
    "first_arrivals",
    "normalize_headers",
    "pair_by_day",
    "top_k_with_ties",
    "transform_by_dataset",
]
