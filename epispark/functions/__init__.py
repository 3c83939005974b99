"""Column expressions shared by the jobs; all run inside the JVM."""

from epispark.functions.labels import (
    CUMULATIVE, NATIONWIDE, REPORTED, TOTAL_ROW, UNKNOWN,
    normalize_disease, normalize_metric, normalize_prefecture, normalize_value,
    strip_unicode_space, to_ascii_digits,
)
from epispark.functions.calendar import (
    calendar_features, correlation_class, epidemic_season, iso_weeks_in_year,
    month_label, season_flags, season_start_year, season_week, week_header,
)

__all__ = [
    "CUMULATIVE", "NATIONWIDE", "REPORTED", "TOTAL_ROW", "UNKNOWN",
    "normalize_disease", "normalize_metric", "normalize_prefecture", "normalize_value",
    "strip_unicode_space", "to_ascii_digits",
    "calendar_features", "correlation_class", "epidemic_season", "iso_weeks_in_year",
    "month_label", "season_flags", "season_start_year", "season_week", "week_header",
]
