"""Thresholds, weights and labels of the monitoring rules.

The defaults are the standard rule set; change them by building a new frozen
config, never by editing module state.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Typology labels, most severe first.  They are data values (they appear in
# audit records and reports), so they must keep this exact spelling.
HIGH_VALUE_LABEL = "High-Value Anomaly / Potential Wealth Transfer"
SIGNIFICANT_LABEL = "Significant Outlier / Possible Structuring"
STANDARD_LABEL = "Standard Threshold Breach"

# Customer-key values that mean "no key" although they are not null.
MISSING_KEY_TOKENS = ("", "NA", "N/A", "NULL")

# Prefixes the drafting step writes instead of a narrative when a call fails.
PROCESS_ERROR_PREFIX = "Error:"
CONNECTION_FAILED_PREFIX = "LLM Connection Failed:"

# Prefixes a second-pass audit note starts with.
VERIFIED_PREFIX = "VERIFIED:"
DISCREPANCY_PREFIX = "DISCREPANCY:"


@dataclass(frozen=True)
class MonitorConfig:
    """Every tunable number of detection and scoring.

    threshold:          z above which a row is flagged (strict, upper tail).
    base_weight/cap:    base points are min(base_weight * |z|, base_cap).
    history_high/low:   customer spike ratios (amount / customer mean) that
                        earn history_high_points / history_low_points.
    peer_multiple:      amount above peer_multiple * population mean earns
                        peer_points.
    constant_points:    added to every raw score.
    floor_below/value:  a raw score under floor_below is replaced by
                        floor_value when apply_floor is on.
    cap:                the risk score never exceeds cap.
    high_value_z / significant_z: typology cut-offs on z (strict).
    """

    threshold: float = 2.0
    base_weight: float = 10.0
    base_cap: float = 40.0
    history_high: float = 3.0
    history_high_points: int = 30
    history_low: float = 1.5
    history_low_points: int = 15
    peer_multiple: float = 5.0
    peer_points: int = 20
    constant_points: float = 10.0
    apply_floor: bool = True
    floor_below: float = 75.0
    floor_value: float = 78.45
    cap: float = 99.92
    high_value_z: float = 5.0
    significant_z: float = 3.0

    def with_threshold(self, t: float) -> "MonitorConfig":
        return replace(self, threshold=float(t))


DEFAULT_CONFIG = MonitorConfig()
