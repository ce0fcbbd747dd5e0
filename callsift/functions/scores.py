"""Fixed-point arithmetic on sentiment scores.

Scores have four decimal places and are summed as scaled integers, so means do not depend on row
order and ties are rounded without floating-point error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_PLACES = 4
SCORE_SCALE_FACTOR = 10**SCORE_PLACES

# Minimum absolute score that counts as positive or negative; anything smaller is neutral.
POLARITY_CUTOFF = 0.25


def to_wide_decimal(value: Column) -> Column:
    """Cast an integer to ``decimal(38,0)`` to avoid 64-bit overflow in products."""
    return value.cast("decimal(38,0)")


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide two integers exactly and round half away from zero; null unless the divisor is > 0."""
    adjusted_numerator = (
        F.abs(to_wide_decimal(numerator)) * (2 * 10**places) + denominator
    )
    scaled_quotient = F.call_function(
        "div", adjusted_numerator, to_wide_decimal(denominator) * 2
    )
    return F.when(
        denominator > 0,
        scaled_quotient * F.signum(numerator).cast("bigint") / 10**places,
    )


def to_scaled_score(score_col: str = "sentiment") -> Column:
    """Convert a score to an integer scaled by ``SCORE_SCALE_FACTOR``."""
    return F.rint(F.col(score_col) * SCORE_SCALE_FACTOR).cast("bigint")


def mean_of_scaled_scores(scaled_sum: Column, count: Column, places: int = 2) -> Column:
    """Compute the mean of ``count`` scores from the sum of their :func:`to_scaled_score` values."""
    return rounded_ratio(scaled_sum, count * SCORE_SCALE_FACTOR, places)


def mean_score(score_col: str = "sentiment", places: int = 2) -> Column:
    """Return an aggregate expression for the exact mean of the non-null scores."""
    return mean_of_scaled_scores(
        F.sum(to_scaled_score(score_col)), F.count(score_col), places
    )


def round_score(score_col: str = "sentiment") -> Column:
    """Cast a score to ``decimal(3,2)``, rounding half away from zero."""
    return F.col(score_col).cast("decimal(3,2)")


def is_positive(
    score_col: str = "sentiment", cutoff: float = POLARITY_CUTOFF
) -> Column:
    return F.col(score_col) >= cutoff


def is_negative(
    score_col: str = "sentiment", cutoff: float = POLARITY_CUTOFF
) -> Column:
    return F.col(score_col) <= -cutoff


def polarity(score_col: str = "sentiment", cutoff: float = POLARITY_CUTOFF) -> Column:
    """Label a score ``Positive``, ``Negative`` or ``Neutral``. Returns null for a null score."""
    return (
        F.when(is_positive(score_col, cutoff), "Positive")
        .when(is_negative(score_col, cutoff), "Negative")
        .when(F.col(score_col).isNotNull(), "Neutral")
    )
