"""Scoring expressions: Bayesian shrinkage, z-scores, the composite score and
its 0-100 rescaling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prior strengths: reviews worth of the global mean rating, and places worth
# of the mean cell delivery share.
RATING_PRIOR_STRENGTH = 54
SHARE_PRIOR_STRENGTH = 11

# Scored features (z-score name -> feature column) and their default weights.
FEATURES = {
    "z_br": "bayesian_avg_rating",
    "z_lv": "log_votes",
    "z_cp": "count_places",
    "z_avp": "avg_votes_place",
    "z_shd": "bayesian_share_delivery",
}
DEFAULT_WEIGHTS = {"z_br": 30.0, "z_lv": 25.0, "z_cp": 25.0, "z_avp": 10.0, "z_shd": 10.0}

# A deviation this small relative to the mean is rounding noise, not spread.
SD_EPSILON = 1e-12


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shrink(x, n, prior, strength: float) -> Column:
    """Bayesian average n/(n+m)*x + m/(n+m)*prior; NULL when x or n is NULL."""
    x, n, prior = _col(x), _col(n).cast("double"), _col(prior)
    total = F.nullif(n + F.lit(float(strength)), F.lit(0.0))
    return F.when(x.isNotNull() & n.isNotNull(),
                  n / total * x + F.lit(float(strength)) / total * prior)


def zscore(x, mean, sd) -> Column:
    """(x - mean)/sd, NULL when x is NULL or the deviation is negligible."""
    x, mean, sd = _col(x), _col(mean), _col(sd)
    usable = sd > F.lit(SD_EPSILON) * F.greatest(F.lit(1.0), F.abs(mean))
    return F.when(x.isNotNull() & usable, (x - mean) / sd)


def composite(weights: Mapping[str, float]) -> Column:
    """NULL-aware weighted sum of the z-score columns named in ``weights``.

    Over the non-NULL z-scores, S = sum(w*z) and W = sum(w).  The result is
    NULL when W = 0, S*total/W when S < 0 (only negative sums are scaled up
    for missing features) and S otherwise, where total is the sum of all
    weights.
    """
    total = float(sum(weights.values()))
    s = sum((F.coalesce(F.col(z) * F.lit(float(w)), F.lit(0.0)) for z, w in weights.items()),
            F.lit(0.0))
    wsum = sum((F.when(F.col(z).isNotNull(), F.lit(float(w))).otherwise(F.lit(0.0))
                for z, w in weights.items()), F.lit(0.0))
    return (F.when(wsum == 0, F.lit(None).cast("double"))
             .when(s < 0, s * F.lit(total) / wsum)
             .otherwise(s))


def scale_0_100(c, lo, hi) -> Column:
    """100*(c - lo)/(hi - lo), rounded to 10 decimals, then half away from zero to 2.

    When hi = lo every row gets 0 (a NULL score included); with no bounds at
    all every row is NULL.
    """
    c, lo, hi = _col(c), _col(lo), _col(hi)
    raw = F.lit(100.0) * (c - lo) / F.nullif(hi - lo, F.lit(0.0))
    rounded = F.round(raw.cast("decimal(24,10)"), 2).cast("double")
    return (F.when(lo.isNull() | hi.isNull(), F.lit(None).cast("double"))
             .when(hi == lo, F.lit(0.0))
             .otherwise(rounded))


def zone_label(index, prefix: str = "Zone_", width: int = 3) -> Column:
    """prefix + index zero-padded to ``width`` digits, wider past the width."""
    return F.format_string(f"{prefix}%0{width}d", _col(index))
