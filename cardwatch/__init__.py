"""cardwatch: anomaly detection for payment transactions on Spark.

Messages are parsed into a bronze table, validated and deduplicated into
silver, summarised per user in five-minute event-time windows, and windows
with an unusually large maximum become gold alerts.  Batch reports, data
quality audits, sketches and learned scores read those layers.  Every
operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so one definition serves batch and Structured Streaming.
"""

from cardwatch.config import CleaningRules, DetectionRules

__all__ = ["CleaningRules", "DetectionRules"]
__version__ = "0.1.0"
