"""Settings shared by every job: the analysis window, hour bands and score cut-offs.

The defaults are the dashboard's own constants. Jobs take a ``Config`` so an operator can
re-run the same metrics over another window or other rush hours without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Config:
    # Analysis window, both ends included.
    start: str = "2025-08-01"
    end: str = "2025-09-30"
    # Morning and evening rush hours; together they are the peak.
    am_hours: tuple[int, ...] = (8, 9, 10)
    pm_hours: tuple[int, ...] = (17, 18, 19)
    # Off-peak is the midday band only, not the complement of the peak.
    offpeak_hours: tuple[int, ...] = (11, 12, 13, 14, 15, 16)
    # Added to numerators and divisors so ratios stay finite at zero.
    smoothing: float = 1.0
    # Zone cut-offs on dir_ratio, both strict.
    residential_above: float = 1.3
    office_below: float = 0.8
    # Risk cut-offs on peakness, both strict.
    high_risk_above: float = 3.0
    medium_risk_above: float = 1.5
    # Weights of rescaled weekend peak strength and weekend demand ratio.
    wps_weight: float = 0.5
    wdr_weight: float = 0.5
    # Added to the weekend intensity score in the revenue score.
    wis_offset: float = 0.1

    @property
    def peak_hours(self) -> tuple[int, ...]:
        return self.am_hours + self.pm_hours


DEFAULT = Config()
