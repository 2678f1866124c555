"""Analysis presets: outcome weights, excluded rosters and bandwidths.

The same pipeline runs with two sets of constants.  ``CURRENT`` matches the
current workbook layout and the dashboard; ``LEGACY`` matches the older
season report.  Keeping them as data means every job takes a preset rather
than carrying its own copy of the numbers.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Point probability of each pass outcome code ('0' ace, '1'-'4' pass grade);
# any other outcome, including the error code 'E', scores 0.
CURRENT_WEIGHTS = {"0": 1.0, "1": 0.640, "2": 0.416, "3": 0.382, "4": 0.324}
LEGACY_WEIGHTS = {"0": 1.0, "1": 0.614, "2": 0.473, "3": 0.329, "4": 0.366}

# Roster numbers that are not team servers: 0 unknown, 99 opponent.
EXCLUDED_SERVERS = (0, 99)
# The season report also leaves out two rostered players.
REPORT_EXCLUDED_SERVERS = (0, 4, 19, 99)

# Pass outcome codes a scout may enter.
OUTCOME_CODES = ("0", "1", "2", "3", "4", "E")


@dataclass(frozen=True)
class Preset:
    weights: dict = field(default_factory=dict)
    bandwidth: float = 7.0
    excluded_servers: tuple = EXCLUDED_SERVERS


CURRENT = Preset(weights=CURRENT_WEIGHTS, bandwidth=7.0)
REPORT = Preset(weights=LEGACY_WEIGHTS, bandwidth=5.0,
                excluded_servers=REPORT_EXCLUDED_SERVERS)
# Old serves scored as the old report did, but smoothed like new ones.
OLD_LOG = Preset(weights=LEGACY_WEIGHTS, bandwidth=CURRENT.bandwidth)
