"""Thresholds and durations of the pipeline, in one frozen place."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class CleaningRules:
    """Validation applied between bronze and silver.

    An amount must lie strictly between ``low`` and ``high``; the currency,
    upper-cased but not trimmed, must equal ``currency``.  ``lateness`` is the
    watermark delay of the silver stream.
    """

    low: float = 0.0
    high: float = 10000.0
    currency: str = "CHF"
    lateness: str = "10 minutes"


@dataclass(frozen=True)
class DetectionRules:
    """Anomaly rules applied to each user's tumbling event-time window.

    A window alerts when its maximum exceeds ``mean + k * sample stddev``
    (the sigma rule) or exceeds ``limit`` (the absolute rule); both tests are
    strict.  ``window`` is the tumbling window length and ``lateness`` the
    watermark delay of the detection stream.
    """

    window: str = "5 minutes"
    k: float = 3.0
    limit: float = 2000.0
    lateness: str = "10 minutes"


DEFAULT_CLEANING = CleaningRules()
DEFAULT_DETECTION = DetectionRules()
