"""Column helpers: pure expressions that stay inside whole-stage codegen."""

from wxlake.functions.columns import (
    country_code,
    day_index,
    haversine_km,
    hours_since_midnight,
    is_usable,
    obs_date,
    strict_date,
    strict_decimal,
    strip_quotes,
    strip_whitespace,
    tenths,
    utc_date,
)

__all__ = [
    "country_code",
    "day_index",
    "haversine_km",
    "hours_since_midnight",
    "is_usable",
    "obs_date",
    "strict_date",
    "strict_decimal",
    "strip_quotes",
    "strip_whitespace",
    "tenths",
    "utc_date",
]
