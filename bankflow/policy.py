"""Business constants of the bank, gathered in one frozen object.

Every operator takes a ``Policy`` (defaulting to ``DEFAULT_POLICY``) instead of
hard-coding thresholds, so a test or a different bank can change them in one place.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    # A transaction of at least this amount is flagged and needs a one-time code.
    large_amount: int = 150_000_000
    # A customer whose total balance reaches this amount becomes VIP.
    vip_balance: int = 900_000_000
    # Velocity rule: this many transactions of one card within the window.
    velocity_count: int = 3
    velocity_window_seconds: int = 300
    # Anomaly rule: amount above this multiple of the mean of the previous rows.
    anomaly_factor: int = 10
    anomaly_history: int = 10
    # Savings sweep: percent of a successful transfer moved to the savings card.
    sweep_percent: int = 5
    # Loans are repaid at this percent after this many calendar months.
    loan_repay_percent: int = 110
    loan_term_months: int = 1
    # Default cashback percent for campaigns.
    cashback_percent: str = "1.00"
    # The collection card that receives scheduled payments.
    collector_card_id: int = 1
    # Upcoming-payments horizon in days (both ends inclusive).
    upcoming_days: int = 7
    # Retention bands in calendar days: above high is high risk, medium..high is medium.
    retention_medium_days: int = 20
    retention_high_days: int = 60
    # Requests repeating an identical earlier one within this many seconds are retries.
    retry_window_seconds: int = 60
    # A session of card activity ends after this much silence.
    session_gap_seconds: int = 300


DEFAULT_POLICY = Policy()
