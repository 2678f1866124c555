"""Rounding and presentation expressions for report tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Readable names of the three smoothed rate series.
SERIES_LABELS = {
    "point_prob": "Earn Percentage",
    "error_perc": "Error Percentage",
    "ace_perc": "Ace Percentage",
}


# Smaller numbers are shown as 0.
MOST_DECIMALS = 9


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, digits: int) -> Column:
    """Half-to-even rounding that ignores binary noise below 1e-6 of a unit.

    The value is scaled, cleaned to six decimals, rounded half to even and
    scaled back, so ``62.5`` gives ``62`` and ``0.5115`` gives ``0.512`` no
    matter how the double happens to be stored.
    """
    scale = 10.0 ** digits
    scaled = F.round(_col(c) * F.lit(scale), 6)
    return F.bround(scaled, 0) / F.lit(scale)


def range_label(c: str | Column, half_width: int = 2) -> Column:
    """Whole-number speed range text: 63 gives ``'[61, 65]'``."""
    v = F.rint(_col(c).cast("double"))
    return F.when(v.isNotNull(), F.format_string("[%.0f, %.0f]", v - half_width, v + half_width))


def significant_text(c: str | Column, digits: int = 3) -> Column:
    """Number as text with ``digits`` significant digits, no trailing zeros.

    ``57.0732`` gives ``'57.1'``, ``63.0`` gives ``'63'``, ``99.96`` gives
    ``'100'`` and ``1234.5`` gives ``'1230'``.  Rounding works on the decimal value (binary noise below 1e-6
    of the last digit is ignored) and exact halves go to even, so ``47.15``
    gives ``'47.2'`` however the double happens to be stored.
    """
    x = _col(c)
    magnitude = F.floor(F.log10(F.abs(x)))
    decimals = F.least(F.lit(digits - 1) - magnitude, F.lit(MOST_DECIMALS)).cast("int")
    # One branch per possible number of decimals keeps it a plain expression.
    unit = F.pow(F.lit(10.0), -decimals)
    formatted = F.when(decimals < 0, F.format_string("%.0f", round_half_even(x / unit, 0) * unit))
    for d in range(MOST_DECIMALS, -1, -1):
        formatted = F.when(decimals == d,
                           F.format_string(f"%.{d}f", round_half_even(x, d))
                           ).otherwise(formatted)
    stripped = F.when(formatted.contains("."),
                      F.regexp_replace(F.regexp_replace(formatted, "0+$", ""), r"\.$", "")
                      ).otherwise(formatted)
    return F.when(x == 0, F.lit("0")).when(x.isNotNull(), stripped)


def peak_label(value: str | Column, velocity: str | Column) -> Column:
    """``'57.1% at 63 km/h'`` from a rate in [0, 1] and a speed."""
    return F.concat(significant_text(_col(value) * F.lit(100.0)), F.lit("% at "),
                    significant_text(velocity), F.lit(" km/h"))


def series_label(c: str | Column) -> Column:
    """Readable label of a rate series key; NULL for unknown keys."""
    pairs = []
    for key, label in SERIES_LABELS.items():
        pairs += [F.lit(key), F.lit(label)]
    return F.try_element_at(F.create_map(*pairs), _col(c))
