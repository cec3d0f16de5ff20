"""Dutch national grid (EPSG 28992, RD New) <-> WGS 84 longitude/latitude.

Pure Column arithmetic, applied to every vertex with ``transform``:

* RD New is an oblique (double) stereographic projection of the Bessel 1841
  ellipsoid (EPSG method 9809, formulas of EPSG Guidance Note 7-2);
* the datum shift Amersfoort -> WGS 84 is a 7-parameter Helmert
  transformation (position-vector convention) through geocentric coordinates.

Iterative steps run inside ``aggregate`` over a fixed number of rounds, so the
expression stays linear in size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from roofline.functions import geometry as G

RD = 28992
WGS84 = 4326

# RD New projection parameters (Bessel 1841 ellipsoid, double stereographic).
BESSEL_A = 6377397.155
BESSEL_INV_F = 299.1528128
LAT0_DEG = 52.1561605555556
LON0_DEG = 5.38763888888889
K0 = 0.9999079
FALSE_EASTING = 155000.0
FALSE_NORTHING = 463000.0

# Amersfoort -> WGS 84 shift: translations (m), rotations (arc seconds,
# position-vector convention) and scale (parts per million).
SHIFT_T = (565.417, 50.3319, 465.552)
SHIFT_R_ARCSEC = (-0.398957, 0.343988, -1.8774)
SHIFT_PPM = 4.0725

WGS84_A = 6378137.0
WGS84_INV_F = 298.257223563

ROUNDS = 8


def _ellipsoid(a: float, inv_f: float) -> tuple[float, float]:
    f = 1.0 / inv_f
    e2 = 2 * f - f * f
    return e2, math.sqrt(e2)


E2_B, E_B = _ellipsoid(BESSEL_A, BESSEL_INV_F)
E2_W, _ = _ellipsoid(WGS84_A, WGS84_INV_F)

_phi0 = math.radians(LAT0_DEG)
_lam0 = math.radians(LON0_DEG)
_s0 = math.sin(_phi0)
_rho0 = BESSEL_A * (1 - E2_B) / (1 - E2_B * _s0 ** 2) ** 1.5
_nu0 = BESSEL_A / math.sqrt(1 - E2_B * _s0 ** 2)
R_CONF = math.sqrt(_rho0 * _nu0)
N_CONF = math.sqrt(1 + E2_B * math.cos(_phi0) ** 4 / (1 - E2_B))
_S1 = (1 + _s0) / (1 - _s0)
_S2 = (1 - E_B * _s0) / (1 + E_B * _s0)
_w1 = (_S1 * _S2 ** E_B) ** N_CONF
_sin_chi0 = (_w1 - 1) / (_w1 + 1)
C_CONF = (N_CONF + _s0) * (1 - _sin_chi0) / ((N_CONF - _s0) * (1 + _sin_chi0))
_w2 = C_CONF * _w1
CHI0 = math.asin((_w2 - 1) / (_w2 + 1))
G_CONST = 2 * R_CONF * K0 * math.tan(math.pi / 4 - CHI0 / 2)
H_CONST = 4 * R_CONF * K0 * math.tan(CHI0) + G_CONST

_ARCSEC = math.pi / (180.0 * 3600.0)
_RX, _RY, _RZ = (r * _ARCSEC for r in SHIFT_R_ARCSEC)
_SCALE = 1.0 + SHIFT_PPM * 1e-6


def _let(value: Column, fn) -> Column:
    """Evaluate ``value`` once and pass it to ``fn`` (a let-binding)."""
    return F.aggregate(F.array().cast("array<int>"), value, lambda acc, _: acc, fn)


def _iterate(start: Column, step) -> Column:
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda acc, _: step(acc))


def _rd_to_bessel(x: Column, y: Column) -> Column:
    """Inverse double stereographic: ``struct(lat, lon)`` in radians."""

    def from_ij(s):
        de, dn, i, j = s["de"], s["dn"], s["i"], s["j"]
        chi = CHI0 + 2 * F.atan((dn - de * F.tan(j / 2)) / (2 * R_CONF * K0))
        lam = (j + 2 * i) / N_CONF + _lam0
        return _let(F.sin(chi), lambda sc: F.struct(
            (0.5 * F.log((1 + sc) / (C_CONF * (1 - sc))) / N_CONF).alias("psi"),
            lam.alias("lam"),
        ))

    def lat_from_psi(s):
        psi = s["psi"]
        start = 2 * F.atan(F.exp(psi)) - math.pi / 2

        def step(phi):
            sp = F.sin(phi)
            psi_i = F.log(
                F.tan(phi / 2 + math.pi / 4) * F.pow((1 - E_B * sp) / (1 + E_B * sp), E_B / 2)
            )
            return phi - (psi_i - psi) * F.cos(phi) * (1 - E2_B * sp * sp) / (1 - E2_B)

        return F.struct(_iterate(start, step).alias("lat"), s["lam"].alias("lon"))

    de = x - FALSE_EASTING
    dn = y - FALSE_NORTHING
    ij = _let(
        F.struct(de.alias("de"), dn.alias("dn"), F.atan(de / (H_CONST + dn)).alias("i")),
        lambda s: F.struct(
            s["de"].alias("de"), s["dn"].alias("dn"), s["i"].alias("i"),
            (F.atan(s["de"] / (G_CONST - s["dn"])) - s["i"]).alias("j"),
        ),
    )
    return _let(_let(ij, from_ij), lat_from_psi)


def _geodetic_to_ecef(lat: Column, lon: Column, a: float, e2: float) -> Column:
    return _let(F.struct(lat.alias("lat"), lon.alias("lon")), lambda s: _let(
        a / F.sqrt(1 - e2 * F.pow(F.sin(s["lat"]), 2)),
        lambda nu: F.struct(
            (nu * F.cos(s["lat"]) * F.cos(s["lon"])).alias("X"),
            (nu * F.cos(s["lat"]) * F.sin(s["lon"])).alias("Y"),
            (nu * (1 - e2) * F.sin(s["lat"])).alias("Z"),
        ),
    ))


def _ecef_to_geodetic(p: Column, a: float, e2: float) -> Column:
    def go(s):
        X, Y, Z = s["X"], s["Y"], s["Z"]
        r = F.sqrt(X * X + Y * Y)
        start = F.atan2(Z, r * (1 - e2))

        def step(phi):
            sp = F.sin(phi)
            nu = a / F.sqrt(1 - e2 * sp * sp)
            return F.atan2(Z + e2 * nu * sp, r)

        return F.struct(_iterate(start, step).alias("lat"), F.atan2(Y, X).alias("lon"))

    return _let(p, go)


def _helmert(p: Column, inverse: bool = False) -> Column:
    """Position-vector 7-parameter shift; ``inverse`` undoes it.

    The inverse removes the translation first, then applies the opposite
    rotation and scale (exact to second order in the rotation angles).
    """
    tx, ty, tz = SHIFT_T
    if inverse:
        rx, ry, rz = -_RX, -_RY, -_RZ
        m = 1.0 / _SCALE

        def go(s):
            X, Y, Z = s["X"] - tx, s["Y"] - ty, s["Z"] - tz
            return F.struct(
                (m * (X - rz * Y + ry * Z)).alias("X"),
                (m * (rz * X + Y - rx * Z)).alias("Y"),
                (m * (-ry * X + rx * Y + Z)).alias("Z"),
            )
    else:
        rx, ry, rz = _RX, _RY, _RZ
        m = _SCALE

        def go(s):
            X, Y, Z = s["X"], s["Y"], s["Z"]
            return F.struct(
                (tx + m * (X - rz * Y + ry * Z)).alias("X"),
                (ty + m * (rz * X + Y - rx * Z)).alias("Y"),
                (tz + m * (-ry * X + rx * Y + Z)).alias("Z"),
            )

    return _let(p, go)


def rd_to_wgs84_point(x, y) -> Column:
    """``struct(x=longitude, y=latitude)`` in degrees of an RD New point."""
    b = _rd_to_bessel(G.col(x), G.col(y))
    return _let(b, lambda s: _let(
        _ecef_to_geodetic(
            _helmert(_geodetic_to_ecef(s["lat"], s["lon"], BESSEL_A, E2_B)), WGS84_A, E2_W
        ),
        lambda w: F.struct(F.degrees(w["lon"]).alias("x"), F.degrees(w["lat"]).alias("y")),
    ))


def _bessel_to_rd(lat: Column, lon: Column) -> Column:
    """Forward double stereographic of Bessel latitude/longitude (radians)."""

    def go(s):
        phi, lam = s["lat"], s["lon"]
        sp = F.sin(phi)
        big_lam = N_CONF * (lam - _lam0) + _lam0
        sa = (1 + sp) / (1 - sp)
        sb = (1 - E_B * sp) / (1 + E_B * sp)
        w = C_CONF * F.pow(sa * F.pow(sb, E_B), N_CONF)
        chi = F.asin((w - 1) / (w + 1))
        return _let(F.struct(chi.alias("chi"), (big_lam - _lam0).alias("dl")), lambda t: _let(
            1 + F.sin(t["chi"]) * math.sin(CHI0)
            + F.cos(t["chi"]) * math.cos(CHI0) * F.cos(t["dl"]),
            lambda bb: F.struct(
                (FALSE_EASTING + 2 * R_CONF * K0 * F.cos(t["chi"]) * F.sin(t["dl"]) / bb).alias("x"),
                (FALSE_NORTHING + 2 * R_CONF * K0 * (
                    F.sin(t["chi"]) * math.cos(CHI0)
                    - F.cos(t["chi"]) * math.sin(CHI0) * F.cos(t["dl"])
                ) / bb).alias("y"),
            ),
        ))

    return _let(F.struct(lat.alias("lat"), lon.alias("lon")), go)


def wgs84_to_rd_point(lon, lat) -> Column:
    """``struct(x, y)`` in RD New metres of a WGS 84 longitude/latitude point."""
    ecef = _geodetic_to_ecef(F.radians(G.col(lat)), F.radians(G.col(lon)), WGS84_A, E2_W)
    bes = _ecef_to_geodetic(_helmert(ecef, inverse=True), BESSEL_A, E2_B)
    return _let(bes, lambda s: _bessel_to_rd(s["lat"], s["lon"]))


def _map_vertices(geom, fn) -> Column:
    return F.transform(
        G.col(geom),
        lambda p: F.transform(p, lambda r: F.transform(r, lambda v: fn(v["x"], v["y"]))),
    )


def geom_rd_to_wgs84(geom) -> Column:
    return _map_vertices(geom, rd_to_wgs84_point)


def geom_wgs84_to_rd(geom) -> Column:
    return _map_vertices(geom, wgs84_to_rd_point)


def to_srid(geom, from_srid, to_srid) -> Column:
    """Convert between the supported systems (28992, 4326); NULL otherwise."""
    f = G.col(from_srid)
    t = G.col(to_srid)
    return (
        F.when(f == t, G.col(geom))
        .when((f == RD) & (t == WGS84), geom_rd_to_wgs84(geom))
        .when((f == WGS84) & (t == RD), geom_wgs84_to_rd(geom))
    )
