"""Statistics that must not fail on degenerate input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_corr(x: Column, y: Column) -> Column:
    """Pearson correlation; NULL for no points or zero variance in either.

    ``corr`` raises a division-by-zero error under ANSI mode when a column is
    constant. Merging partial means can leave a tiny variance in a constant
    column, so that is told by its least and greatest value. Call this on rows
    where both values are non-null: the population covariance and deviations
    are then taken over the same points.
    """
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(varies, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))
