"""Configuration for the launch being measured and its as-of time."""

from dataclasses import dataclass
from datetime import date, datetime


@dataclass(frozen=True)
class Launch:
    """Settings for measuring one onboarding flow from its start date to a fixed cutoff.

    Jobs use ``as_of`` (timezone-naive UTC) instead of the system clock, so runs are reproducible.
    The baseline is the inclusive sign-up date range that the flow is compared against.
    ``time_zone`` only affects reports grouped by local date.
    """

    start: date = date(2026, 7, 20)
    as_of: datetime = datetime(2027, 1, 5, 6)
    flow: str = "new_onboarding_flow"
    user_type: str = "patient"
    test_domain: str = "@test.example"
    baseline_start: date = date(2026, 5, 1)
    baseline_end: date = date(2026, 6, 30)
    time_zone: str = "Europe/Madrid"

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is not None:
            raise ValueError("as_of must be given in UTC, without a time zone")
        if not self.test_domain:
            raise ValueError("an empty test_domain would exclude every account")

    @property
    def today(self) -> date:
        """The last date covered by daily series."""
        return self.as_of.date()


DEFAULT_LAUNCH = Launch()

# Segment name of the dashboard that covers all users.
OVERALL = "all"

# Comparison sides: the live flow ("new") and its baseline ("old").
SIDES = ("new", "old")
