"""WGS84 longitude/latitude to OSGB36 British National Grid metres.

Method of the Ordnance Survey's "A Guide to Coordinate Systems in Great
Britain": geodetic WGS84 -> Cartesian -> seven-parameter Helmert shift ->
geodetic on the Airy 1830 ellipsoid -> transverse Mercator. Positions are
taken at ellipsoidal height 0. The Helmert shift is accurate to a few
metres, which is what a coverage map needs.

The projection is built as named stages of ``withColumns``: each stage
refers to the columns of earlier stages, so the expression tree stays linear
(Catalyst does not inline a non-trivial expression used more than once), and
the whole chain runs inside one whole-stage-codegen span.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# WGS84 ellipsoid semi-axes, metres.
WGS84_A = 6378137.0
WGS84_B = 6356752.314245
# Helmert shift WGS84 -> OSGB36: translation (m), scale (ppm), rotation (arcsec),
# position-vector convention.
HELMERT_T = (-446.448, 125.157, -542.060)
HELMERT_S_PPM = 20.4894
HELMERT_R_ARCSEC = (-0.1502, -0.2470, -0.8421)
# Airy 1830 ellipsoid semi-axes, metres.
AIRY_A = 6377563.396
AIRY_B = 6356256.909
# National Grid: central meridian scale, true origin (degrees), false origin (m).
NG_F0 = 0.9996012717
NG_LAT0 = 49.0
NG_LON0 = -2.0
NG_E0 = 400000.0
NG_N0 = -100000.0

LATITUDE_ITERATIONS = 4

_P = "__bng_"


def _c(name: str):
    return F.col(_P + name)


def project_to_bng(
    df: DataFrame, lon: str, lat: str, easting: str = "easting", northing: str = "northing"
) -> DataFrame:
    """Adds ``easting`` and ``northing`` for the degrees in columns ``lon`` and ``lat``."""
    e2w = (WGS84_A**2 - WGS84_B**2) / WGS84_A**2
    e2a = (AIRY_A**2 - AIRY_B**2) / AIRY_A**2
    s = HELMERT_S_PPM * 1e-6
    rx, ry, rz = (r / 3600.0 * math.pi / 180.0 for r in HELMERT_R_ARCSEC)
    tx, ty, tz = HELMERT_T
    stages: list[dict] = []

    # 1. WGS84 geodetic -> Cartesian.
    stages.append({"phi": F.radians(F.col(lat)), "lam": F.radians(F.col(lon))})
    stages.append(
        {
            "sphi": F.sin(_c("phi")),
            "cphi": F.cos(_c("phi")),
            "slam": F.sin(_c("lam")),
            "clam": F.cos(_c("lam")),
        }
    )
    stages.append({"nu_w": F.lit(WGS84_A) / F.sqrt(1 - e2w * _c("sphi") * _c("sphi"))})
    stages.append(
        {
            "x0": _c("nu_w") * _c("cphi") * _c("clam"),
            "y0": _c("nu_w") * _c("cphi") * _c("slam"),
            "z0": (1 - e2w) * _c("nu_w") * _c("sphi"),
        }
    )
    # 2. Helmert shift.
    stages.append(
        {
            "x1": tx + (1 + s) * _c("x0") - rz * _c("y0") + ry * _c("z0"),
            "y1": ty + rz * _c("x0") + (1 + s) * _c("y0") - rx * _c("z0"),
            "z1": tz - ry * _c("x0") + rx * _c("y0") + (1 + s) * _c("z0"),
        }
    )
    # 3. Cartesian -> Airy 1830 geodetic, latitude by fixed-point iteration.
    stages.append(
        {
            "p": F.sqrt(_c("x1") * _c("x1") + _c("y1") * _c("y1")),
            "lam_a": F.atan2(_c("y1"), _c("x1")),
        }
    )
    stages.append({"phi_0": F.atan2(_c("z1"), _c("p") * (1 - e2a))})
    for i in range(LATITUDE_ITERATIONS):
        prev = f"phi_{i}"
        nu = F.lit(AIRY_A) / F.sqrt(1 - e2a * F.sin(_c(prev)) * F.sin(_c(prev)))
        stages.append({f"nu_{i}": nu})
        stages.append(
            {f"phi_{i + 1}": F.atan2(_c("z1") + e2a * _c(f"nu_{i}") * F.sin(_c(prev)), _c("p"))}
        )
    phi = f"phi_{LATITUDE_ITERATIONS}"

    # 4. Transverse Mercator on the Airy ellipsoid.
    n = (AIRY_A - AIRY_B) / (AIRY_A + AIRY_B)
    phi0 = math.radians(NG_LAT0)
    lam0 = math.radians(NG_LON0)
    af0, bf0 = AIRY_A * NG_F0, AIRY_B * NG_F0
    stages.append(
        {
            "s": F.sin(_c(phi)),
            "co": F.cos(_c(phi)),
            "t2": F.pow(F.tan(_c(phi)), 2),
            "dphi": _c(phi) - phi0,
            "sphi2": _c(phi) + phi0,
            "dl": _c("lam_a") - lam0,
        }
    )
    stages.append({"w": 1 - e2a * _c("s") * _c("s")})
    stages.append(
        {
            "nu": af0 / F.sqrt(_c("w")),
            "rho": af0 * (1 - e2a) / F.pow(_c("w"), 1.5),
            "m": bf0
            * (
                (1 + n + 1.25 * n**2 + 1.25 * n**3) * _c("dphi")
                - (3 * n + 3 * n**2 + 21 / 8 * n**3) * F.sin(_c("dphi")) * F.cos(_c("sphi2"))
                + (15 / 8 * n**2 + 15 / 8 * n**3) * F.sin(2 * _c("dphi")) * F.cos(2 * _c("sphi2"))
                - 35 / 24 * n**3 * F.sin(3 * _c("dphi")) * F.cos(3 * _c("sphi2"))
            ),
        }
    )
    stages.append({"eta2": _c("nu") / _c("rho") - 1})
    co, s_, t2, nu_ = _c("co"), _c("s"), _c("t2"), _c("nu")
    stages.append(
        {
            "I": _c("m") + NG_N0,
            "II": nu_ / 2 * s_ * co,
            "III": nu_ / 24 * s_ * F.pow(co, 3) * (5 - t2 + 9 * _c("eta2")),
            "IIIA": nu_ / 720 * s_ * F.pow(co, 5) * (61 - 58 * t2 + t2 * t2),
            "IV": nu_ * co,
            "V": nu_ / 6 * F.pow(co, 3) * (nu_ / _c("rho") - t2),
            "VI": nu_
            / 120
            * F.pow(co, 5)
            * (5 - 18 * t2 + t2 * t2 + 14 * _c("eta2") - 58 * t2 * _c("eta2")),
        }
    )
    dl = _c("dl")
    out = df
    for stage in stages:
        out = out.withColumns({_P + k: v for k, v in stage.items()})
    out = out.withColumns(
        {
            northing: _c("I")
            + _c("II") * F.pow(dl, 2)
            + _c("III") * F.pow(dl, 4)
            + _c("IIIA") * F.pow(dl, 6),
            easting: NG_E0 + _c("IV") * dl + _c("V") * F.pow(dl, 3) + _c("VI") * F.pow(dl, 5),
        }
    )
    return out.drop(*[c for c in out.columns if c.startswith(_P)])
