"""The hexagonal grid, as native Spark column expressions.

Points are projected with a cylindrical equal-area projection around a
standard parallel phi0 (x = R*lon*cos(phi0), y = R*sin(lat)/cos(phi0), radians)
and binned into pointy-top hexagons of edge ``s`` metres in axial
coordinates (q, r).  A cell id is the lower-case hex text ``%08x%08x`` of
(q + 2^31, r + 2^31), so text order equals (q, r) order.  Equal area makes a
count of places per cell a true density.

Every function returns a Column, so binning, centres, corners and distances
run inside whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grid constants: mean Earth radius in metres, default standard parallel
# in degrees and default hexagon edge in metres (0.105 km^2 cells).
EARTH_RADIUS_M = 6371008.8
DEFAULT_PARALLEL_DEG = -12.0
DEFAULT_EDGE_M = 201.0
ID_OFFSET = 2147483648  # 2^31, keeps both axial halves non-negative

SQRT3 = math.sqrt(3.0)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project(lat, lon, parallel_deg: float = DEFAULT_PARALLEL_DEG) -> tuple[Column, Column]:
    """Equal-area (x, y) in metres of degree coordinates."""
    cos0 = math.cos(math.radians(parallel_deg))
    x = F.radians(_col(lon)) * F.lit(EARTH_RADIUS_M * cos0)
    y = F.sin(F.radians(_col(lat))) * F.lit(EARTH_RADIUS_M / cos0)
    return x, y


def _round_axial(qf: Column, rf: Column) -> Column:
    """Round fractional axial coordinates to the hexagon of the nearest centre."""
    sf = -qf - rf
    rq = F.floor(qf + 0.5)
    rr = F.floor(rf + 0.5)
    rs = F.floor(sf + 0.5)
    dq = F.abs(rq - qf)
    dr = F.abs(rr - rf)
    ds = F.abs(rs - sf)
    q = F.when((dq > dr) & (dq > ds), -rr - rs).otherwise(rq)
    r = F.when((dq > dr) & (dq > ds), rr).when(dr > ds, -rq - rs).otherwise(rr)
    return F.struct(q.cast("long").alias("q"), r.cast("long").alias("r"))


def point_to_axial(lat, lon, edge_m: float = DEFAULT_EDGE_M,
                   parallel_deg: float = DEFAULT_PARALLEL_DEG) -> Column:
    """struct(q, r) of the cell holding each point; NULL when a coordinate is NULL."""
    x, y = project(lat, lon, parallel_deg)
    qf = (x * (SQRT3 / 3.0) - y / 3.0) / edge_m
    rf = (y * (2.0 / 3.0)) / edge_m
    cell = _round_axial(qf, rf)
    return F.when(_col(lat).isNotNull() & _col(lon).isNotNull(), cell)


def axial_to_id(q, r) -> Column:
    """Cell id text of axial coordinates."""
    return F.format_string("%08x%08x", _col(q).cast("long") + ID_OFFSET,
                           _col(r).cast("long") + ID_OFFSET)


def cell_id(lat, lon, edge_m: float = DEFAULT_EDGE_M,
            parallel_deg: float = DEFAULT_PARALLEL_DEG) -> Column:
    """Cell id of each point (the grid's ``latlng_to_cell``)."""
    a = point_to_axial(lat, lon, edge_m, parallel_deg)
    return F.when(a.isNotNull(), axial_to_id(a["q"], a["r"]))


def id_to_axial(hex_id) -> Column:
    """struct(q, r) decoded from a cell id's two 8-digit hex halves."""
    h = _col(hex_id)
    q = F.conv(F.substring(h, 1, 8), 16, 10).cast("long") - ID_OFFSET
    r = F.conv(F.substring(h, 9, 8), 16, 10).cast("long") - ID_OFFSET
    return F.struct(q.alias("q"), r.alias("r"))


def unproject(x: Column, y: Column, parallel_deg: float = DEFAULT_PARALLEL_DEG) -> tuple[Column, Column]:
    """(lat, lon) in degrees of projected metres."""
    cos0 = math.cos(math.radians(parallel_deg))
    lon = F.degrees(x / F.lit(EARTH_RADIUS_M * cos0))
    lat = F.degrees(F.asin(y * F.lit(cos0 / EARTH_RADIUS_M)))
    return lat, lon


def axial_center_xy(q, r, edge_m: float = DEFAULT_EDGE_M) -> tuple[Column, Column]:
    q, r = _col(q), _col(r)
    x = (q + r / 2.0) * F.lit(edge_m * SQRT3)
    y = r * F.lit(1.5 * edge_m)
    return x, y


def axial_center(q, r, edge_m: float = DEFAULT_EDGE_M,
                 parallel_deg: float = DEFAULT_PARALLEL_DEG) -> Column:
    """struct(latitude, longitude) of a cell centre."""
    x, y = axial_center_xy(q, r, edge_m)
    lat, lon = unproject(x, y, parallel_deg)
    return F.struct(lat.alias("latitude"), lon.alias("longitude"))


def axial_corners(q, r, edge_m: float = DEFAULT_EDGE_M,
                  parallel_deg: float = DEFAULT_PARALLEL_DEG) -> Column:
    """The six corners as [longitude, latitude] pairs, at 30 + 60*i degrees.

    The first corner is not repeated at the end.
    """
    x, y = axial_center_xy(q, r, edge_m)
    pairs = []
    for i in range(6):
        ang = math.radians(30.0 + 60.0 * i)
        lat, lon = unproject(x + F.lit(edge_m * math.cos(ang)), y + F.lit(edge_m * math.sin(ang)),
                             parallel_deg)
        pairs.append(F.array(lon, lat))
    return F.array(*pairs)


def contour_json(corners) -> Column:
    """JSON text of a corner list, a bare array of [lon, lat] pairs."""
    return F.to_json(_col(corners))


def haversine_m(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in metres on the mean-radius sphere."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2.0), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2.0), 2)
    return F.lit(2.0 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def rings_for_radius(lat, radius_m, edge_m: float = DEFAULT_EDGE_M,
                     parallel_deg: float = DEFAULT_PARALLEL_DEG) -> Column:
    """How many hexagon rings around a point's cell hold every point within ``radius_m``.

    The projection stretches distances by at most max(cos phi0/cos phi,
    cos phi/cos phi0); a point and its cell centre are at most one edge apart,
    and centres k rings away are at least 1.5*s*k apart.
    """
    cos0 = math.cos(math.radians(parallel_deg))
    cosp = F.cos(F.radians(_col(lat)))
    stretch = F.greatest(F.lit(cos0) / cosp, cosp / F.lit(cos0))
    d = _col(radius_m) * stretch
    return F.floor((d + 2.0 * edge_m) / (1.5 * edge_m)).cast("int")


def axial_disk(q, r, k) -> Column:
    """Array of struct(q, r) of every cell within ``k`` rings of (q, r), itself included."""
    q, r, k = _col(q), _col(r), _col(k)
    return F.flatten(F.transform(
        F.sequence(-k, k),
        lambda dq: F.transform(
            F.sequence(F.greatest(-k, -dq - k), F.least(k, k - dq)),
            lambda dr: F.struct((q + dq).alias("q"), (r + dr).alias("r")))))


def axial_neighbours(q, r) -> Column:
    """Array of struct(q, r) of the six adjacent cells."""
    q, r = _col(q), _col(r)
    offsets = [(1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1)]
    return F.array(*[F.struct((q + dq).alias("q"), (r + dr).alias("r")) for dq, dr in offsets])
