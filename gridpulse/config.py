"""Job parameters.

Two rule profiles share one set of operators:

* ``corrected`` (default) -- working hours are [09:00, 17:00), living hours the
  rest of the day; cells are labelled by their band totals; a cell with no vote
  is ``none``; the centre and scale use opposite ring corners; the reach test is
  a true planar distance; rows without cell or time are dropped.
* ``literal`` -- the legacy rules as first written: 09:00:00 is in
  both bands and evenings in neither, single rows are labelled against per-cell
  band statistics, ties and empty votes give ``working``, the centre uses
  adjacent corners and the reach test is the legacy (non-distance) formula.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

CORRECTED = "corrected"
LITERAL = "literal"


@dataclass(frozen=True)
class JobConfig:
    profile: str = CORRECTED
    # Working band, seconds after UTC midnight: 09:00:00 and 17:00:00.
    working_start_s: int = 9 * 3600
    working_end_s: int = 17 * 3600
    # Side of a grid cell in metres; gives metres per degree of each axis.
    cell_side_m: float = 235.0
    # Reach radius in metres of a sensor with a positive id.
    sensor_radius_m: int = 500
    # Sensor types dropped from pollution work (exact, case-sensitive match).
    excluded_sensor_types: tuple[str, ...] = ("Ozono", "Ozone")
    # Unit conversions towards grams per cubic metre, matched exactly on the
    # unit string: converted = measurement * multiplier / divisor.
    # mg/m3 is divided by 1000, g/m multiplied by 100, ppb multiplied by 0.12e-9.
    unit_factors: tuple[tuple[str, float, float], ...] = field(
        default=(("mg/m3", 1.0, 1000.0), ("g/m", 100.0, 1.0), ("ppb", 0.12, 1e9))
    )
    # Size of the top-k reports.
    top_k: int = 5

    @property
    def literal(self) -> bool:
        return self.profile == LITERAL

    def with_profile(self, profile: str) -> "JobConfig":
        if profile not in (CORRECTED, LITERAL):
            raise ValueError(f"unknown profile {profile!r}")
        return replace(self, profile=profile)


DEFAULT = JobConfig()
LITERAL_CONFIG = JobConfig(profile=LITERAL)
