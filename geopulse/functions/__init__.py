"""Column expressions: dates, rounding, event scoring and labels.

Every function here takes and returns ``Column`` objects built from Spark's
built-in functions, so they stay inside whole-stage code generation.
"""

from geopulse.functions.dates import (
    format_date_key,
    iso_label,
    month_key,
    parse_date_key,
    short_label,
    week_start,
)
from geopulse.functions.events import (
    event_family,
    event_intensity,
    family_predicate,
    in_box,
    trend_label,
)
from geopulse.functions.numeric import (
    nan_to_null,
    ratio,
    round_half_even,
    sum0,
)

__all__ = [
    "event_family",
    "event_intensity",
    "family_predicate",
    "format_date_key",
    "in_box",
    "iso_label",
    "month_key",
    "nan_to_null",
    "parse_date_key",
    "ratio",
    "round_half_even",
    "short_label",
    "sum0",
    "trend_label",
    "week_start",
]
