"""The grid's point-to-cell and cell-to-centre formulas as DuckDB SQL text,
for reference queries that recompute cells independently of Spark."""

import math

from zonescore.functions.grid import DEFAULT_EDGE_M, DEFAULT_PARALLEL_DEG, EARTH_RADIUS_M


def cell_id_sql(lat: str, lon: str, edge_m: float = DEFAULT_EDGE_M,
                parallel_deg: float = DEFAULT_PARALLEL_DEG) -> str:
    """SQL expression of the cell id text of (lat, lon)."""
    cos0 = math.cos(math.radians(parallel_deg))
    x = f"(radians({lon}) * {EARTH_RADIUS_M * cos0!r})"
    y = f"(sin(radians({lat})) * {EARTH_RADIUS_M / cos0!r})"
    qf = f"(({x} * sqrt(3) / 3 - {y} / 3) / {edge_m!r})"
    rf = f"(({y} * 2 / 3) / {edge_m!r})"
    sf = f"(-{qf} - {rf})"
    rq, rr, rs = f"floor({qf} + 0.5)", f"floor({rf} + 0.5)", f"floor({sf} + 0.5)"
    dq, dr, ds = f"abs({rq} - {qf})", f"abs({rr} - {rf})", f"abs({rs} - {sf})"
    q = f"(CASE WHEN {dq} > {dr} AND {dq} > {ds} THEN -{rr} - {rs} ELSE {rq} END)"
    r = f"(CASE WHEN {dq} > {dr} AND {dq} > {ds} THEN {rr} WHEN {dr} > {ds} THEN -{rq} - {rs} ELSE {rr} END)"
    return (f"printf('%08x%08x', CAST({q} AS BIGINT) + 2147483648, CAST({r} AS BIGINT) + 2147483648)")


def cell_q_sql(hex_id: str) -> str:
    return f"(('0x' || substr({hex_id}, 1, 8))::BIGINT - 2147483648)"


def cell_r_sql(hex_id: str) -> str:
    return f"(('0x' || substr({hex_id}, 9, 8))::BIGINT - 2147483648)"


def center_lat_sql(hex_id: str, edge_m: float = DEFAULT_EDGE_M,
                   parallel_deg: float = DEFAULT_PARALLEL_DEG) -> str:
    cos0 = math.cos(math.radians(parallel_deg))
    y = f"({cell_r_sql(hex_id)} * {1.5 * edge_m!r})"
    return f"degrees(asin({y} * {cos0 / EARTH_RADIUS_M!r}))"


def center_lon_sql(hex_id: str, edge_m: float = DEFAULT_EDGE_M,
                   parallel_deg: float = DEFAULT_PARALLEL_DEG) -> str:
    cos0 = math.cos(math.radians(parallel_deg))
    x = f"(({cell_q_sql(hex_id)} + {cell_r_sql(hex_id)} / 2.0) * {edge_m * math.sqrt(3.0)!r})"
    return f"degrees({x} / {EARTH_RADIUS_M * cos0!r})"


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
         f" * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))")
    return f"({2 * EARTH_RADIUS_M!r} * asin(sqrt(least(1.0, {a}))))"


def corners_sql(hex_id: str, edge_m: float = DEFAULT_EDGE_M,
                parallel_deg: float = DEFAULT_PARALLEL_DEG) -> str:
    """SQL list of the six [lon, lat] corners of a cell."""
    cos0 = math.cos(math.radians(parallel_deg))
    x = f"(({cell_q_sql(hex_id)} + {cell_r_sql(hex_id)} / 2.0) * {edge_m * math.sqrt(3.0)!r})"
    y = f"({cell_r_sql(hex_id)} * {1.5 * edge_m!r})"
    pairs = []
    for i in range(6):
        a = math.radians(30.0 + 60.0 * i)
        cx = f"({x} + {edge_m * math.cos(a)!r})"
        cy = f"({y} + {edge_m * math.sin(a)!r})"
        pairs.append(f"[degrees({cx} / {EARTH_RADIUS_M * cos0!r}), degrees(asin({cy} * {cos0 / EARTH_RADIUS_M!r}))]")
    return "[" + ", ".join(pairs) + "]"


def point_in_ring_sql(lat: str, lon: str, ring: str) -> str:
    """Even-odd test of (lat, lon) against a list of {lat, lon} structs (1-based lists)."""
    nxt = f"{ring}[(i % len({ring})) + 1]"
    cur = f"{ring}[i]"
    cond = (f"(({cur}.lat > {lat}) != ({nxt}.lat > {lat})) AND "
            f"({lon} < ({nxt}.lon - {cur}.lon) * ({lat} - {cur}.lat) / ({nxt}.lat - {cur}.lat) + {cur}.lon)")
    return f"(len(list_filter(range(1, len({ring}) + 1), lambda i: {cond})) % 2 = 1)"
