"""Column-level functions: parsing, rounding and labels."""

from rallyscope.functions.labels import (SERIES_LABELS, peak_label, range_label,
                                         round_half_even, series_label,
                                         significant_text)
from rallyscope.functions.parsing import (normalize_serve_type, not_in, parse_flag,
                                          parse_number, parse_whole, serial_to_date)

__all__ = [
    "SERIES_LABELS", "peak_label", "range_label", "round_half_even", "series_label",
    "significant_text", "normalize_serve_type", "not_in", "parse_flag", "parse_number",
    "parse_whole", "serial_to_date",
]
