"""Settings of the scoring run.

Every threshold of the scoring job is a field here, so that a backfill or an
experiment changes a value instead of code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class ScoringSettings:
    """Parameters of one scoring run.

    ``as_of`` is the run date. The activity window (window A) starts at
    ``as_of - window_days`` 00:00 and has no upper bound; the loyalty window
    (window B) covers the calendar days ``as_of - (window_days - 1)`` to
    ``as_of``, split into ``slices`` equal slices of days.
    """

    as_of: dt.date = dt.date(2024, 4, 1)
    window_days: int = 90
    slices: int = 5
    # Readings per hour of a live channel: one every ten minutes.
    samples_per_hour: int = 6
    # A channel needs more than this many hours of airtime to be scored.
    min_airtime_hours: int = 30
    # Tukey fence multiplier for per-name viewer outliers.
    fence_k: float = 3.0
    # A title needs at least this many clean samples to enter the loyalty score.
    min_title_samples: int = 19
    # Fixed standardisation of the raw loyalty score: (score - center) / scale.
    score_center: float = 3.119576806
    score_scale: float = 1.62
    # Population quantiles that split Low | Medium | High loyalty.
    tier_quantiles: tuple[float, float] = (0.2, 0.5)
    # Variety hours are whole hours (sum of viewers integer-divided by 6).
    truncate_hours: bool = True
    top_games: int = 10
    top_genres: int = 3
    # Shooter segments: lower cut of "some shooter", then 20% and 50%.
    shooter_cuts: tuple[float, float, float] = (0.0001, 0.2, 0.5)
    # Variety labels: One | Mostly One | Moderate | Very.
    variety_cuts: tuple[float, float, float] = (0.25, 0.5, 0.75)
    # Names of the configured title sets in the title_sets table.
    shooter_set: str = "shooter"
    nongaming_set: str = "non_gaming"
    # Gap that ends a live session.
    session_gap_minutes: int = 30
    # Optional zone in which the loyalty window's calendar days are taken,
    # for samples stored as UTC wall-clock times. None keeps stored times.
    loyalty_zone: str | None = None
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def min_airtime_samples(self) -> int:
        """Sample count equivalent of ``min_airtime_hours`` (exclusive)."""
        return self.min_airtime_hours * self.samples_per_hour

    @property
    def window_a_start(self) -> dt.date:
        return self.as_of - dt.timedelta(days=self.window_days)

    @property
    def window_b_first_day(self) -> dt.date:
        return self.as_of - dt.timedelta(days=self.window_days - 1)

    @property
    def window_b_end(self) -> dt.date:
        """Exclusive end of window B: midnight after ``as_of``."""
        return self.as_of + dt.timedelta(days=1)

    @property
    def slice_days(self) -> int:
        return self.window_days // self.slices

    def with_as_of(self, as_of: dt.date) -> "ScoringSettings":
        return replace(self, as_of=as_of)
