"""Churn definition, classification thresholds and training data limits."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta

CUTOFF = "27/06/2019"
INACTIVE_DAYS = 90
HORIZON_DAYS = 90
RARE_LEVEL_THRESHOLD = 100
MAX_INDICATORS = 10_000
MAX_EXAMPLES = 250_000

# A customer is flagged when their probability is strictly above the threshold. Campaigns use the
# lower threshold, because missing a churner costs more than contacting a non-churner.
CAMPAIGN_THRESHOLD_PCT = 46
NEUTRAL_THRESHOLD_PCT = 50
CAMPAIGN_THRESHOLD = CAMPAIGN_THRESHOLD_PCT / 100
NEUTRAL_THRESHOLD = NEUTRAL_THRESHOLD_PCT / 100
# The model the campaign threshold was chosen for, also used for error analysis.
CAMPAIGN_MODEL = "gb"


def parse_day_first(text: str) -> date:
    """Parse a day-first date such as ``27/06/2019``. The format is never inferred."""
    return datetime.strptime(text, "%d/%m/%Y").date()


@dataclass(frozen=True)
class ChurnRules:
    """Settings for the history cutoff, the churn inactivity threshold and model size limits.

    Training uses only rows before ``cutoff``. The target period spans ``horizon_days`` from the
    cutoff, and age and tenure are measured at its end.

    Categorical levels with at most ``rare_customers`` customers are merged. Jobs that build feature vectors reject
    more than ``max_indicators`` indicator columns. Classifiers are fitted on at most ``max_examples`` labelled
    customers, sampled by a seeded hash; preprocessing, testing and scoring always use every customer.
    """

    cutoff: date
    inactive_days: int = INACTIVE_DAYS
    horizon_days: int = HORIZON_DAYS
    rare_customers: int = RARE_LEVEL_THRESHOLD
    max_indicators: int = MAX_INDICATORS
    max_examples: int = MAX_EXAMPLES

    @property
    def as_of(self) -> date:
        """The last day of the target period."""
        return self.cutoff + timedelta(days=self.horizon_days)

    def a_period_earlier(self) -> ChurnRules:
        """Return a copy of the rules whose target period ends the day before this cutoff."""
        return replace(self, cutoff=self.cutoff - timedelta(days=self.horizon_days + 1))


DEFAULT_RULES = ChurnRules(parse_day_first(CUTOFF))
