"""The zone score in plain Python, for comparison with the Spark jobs.

Reference statements call it from DuckDB as ``plain_scores(cells, weights)``,
where ``cells`` lists all KPI rows of one population.
"""

import math
from decimal import ROUND_HALF_UP, Decimal
from statistics import fmean, pstdev

KPIS = {"hex_id": "VARCHAR", "count_places": "BIGINT", "sum_user_ratings": "BIGINT", "avg_votes_place": "DOUBLE", "avg_rating": "DOUBLE",
        "bayesian_avg_rating": "DOUBLE", "iqr_rating": "DOUBLE", "share_delivery": "DOUBLE", "bayesian_share_delivery": "DOUBLE"}
SCORES = {"hex_index": "BIGINT", "zone_label": "VARCHAR", "log_votes": "DOUBLE", "z_br": "DOUBLE", "z_lv": "DOUBLE", "z_cp": "DOUBLE",
          "z_avp": "DOUBLE", "z_shd": "DOUBLE", "competitive_rating": "DOUBLE", "competitive_scaled_rating": "DOUBLE"}
FEATURES = {"z_br": "bayesian_avg_rating", "z_lv": "log_votes", "z_cp": "count_places", "z_avp": "avg_votes_place",
            "z_shd": "bayesian_share_delivery"}


def _rounded(x):
    fine = Decimal(x).quantize(Decimal("1e-10"), ROUND_HALF_UP)
    return float(fine.quantize(Decimal("0.01"), ROUND_HALF_UP))


def plain_scores(cells, weights, market=None):
    """Scores of ``cells``, measured against the KPI rows ``market`` (themselves when not given)."""
    rows = sorted(({k: cell[k] for k in KPIS} for cell in cells or []), key=lambda r: r["hex_id"])
    for i, row in enumerate(rows, 1):
        votes = row["sum_user_ratings"]
        row |= {"hex_index": i, "zone_label": f"Zone_{i:03d}", "log_votes": None if votes is None else math.log1p(votes)}
    others = rows if market is None else plain_scores(market, weights)
    for z, feature in FEATURES.items():
        known = [r[feature] for r in others if r[feature] is not None]
        mean, spread = (fmean(known), pstdev(known)) if known else (0.0, 0.0)
        for row in rows:
            usable = row[feature] is not None and spread > 1e-12 * max(1, abs(mean))
            row[z] = (row[feature] - mean) / spread if usable else None
    for row in rows:
        held = [(w, row[z]) for w, z in zip(weights, FEATURES) if row[z] is not None]
        weight, total = sum(w for w, _ in held), sum(w * x for w, x in held)
        # Only a sum below zero is made up for what is missing.
        row["competitive_rating"] = None if not weight else total * sum(weights) / weight if total < 0 else total
    raw = [r["competitive_rating"] for r in others if r["competitive_rating"] is not None]
    for row in rows:
        score = row["competitive_rating"]
        row["competitive_scaled_rating"] = (None if not raw else 0.0 if min(raw) == max(raw) else None if score is None
                                            else _rounded(100 * (score - min(raw)) / (max(raw) - min(raw))))
    return rows


def register(con):
    """Make ``plain_scores`` known to a DuckDB connection."""
    fields = lambda columns: ", ".join(f"{k} {v}" for k, v in columns.items())
    con.create_function("plain_scores", lambda cells, weights: plain_scores(cells, weights), [f"STRUCT({fields(KPIS)})[]", "DOUBLE[]"],
                        f"STRUCT({fields(KPIS | SCORES)})[]")
