"""On-call engineers' verdicts on individual service minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, isnotnull

from logvitals.functions.ordered import first_per_key
from logvitals.sources.schemas import GOLD_KEY

HEALTHY = "healthy"


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``verdict`` for each service minute."""
    with_verdict = reviews.where(isnotnull("verdict"))
    return first_per_key(
        with_verdict, GOLD_KEY, [desc("reviewed_at"), desc("review_id")]
    ).select(*GOLD_KEY, "verdict")
