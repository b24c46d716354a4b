"""EMIS share and its colour on a fixed blue-to-red diverging scale.

The share scale is fixed at 0 (all TPP, blue) to 1 (all EMIS, red) and cut
into 256 equal bins: ``bin = min(floor(share * 256), 255)``. A missing share
has no bin and is drawn transparent black, RGBA (0, 0, 0, 0).

The palette is the cool-to-warm diverging map of K. Moreland, "Diverging
Color Maps for Scientific Visualization" (2009): the two end colours are
interpolated through a neutral white in the Msh colour space (polar CIELAB).
It is computed once from that rule, not stored, and reaches Spark as a
256-entry literal array looked up by bin, so colouring stays a JVM
expression.
"""

from __future__ import annotations

import math
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

N_BINS = 256

# End colours of the cool-to-warm map, in 8-bit sRGB (Moreland 2009).
COOL_RGB = (59, 76, 192)
WARM_RGB = (180, 4, 38)
# Smallest Msh magnitude of the neutral midpoint (Moreland 2009, section 5).
MID_MAGNITUDE = 88.0

# CIE D65 reference white, XYZ scaled to Y = 100.
_WHITE = (95.047, 100.0, 108.883)


def _to_linear(c: float) -> float:
    return c / 12.92 if c <= 0.04045 else ((c + 0.055) / 1.055) ** 2.4


def _to_srgb(c: float) -> float:
    c = 12.92 * c if c <= 0.0031308 else 1.055 * c ** (1 / 2.4) - 0.055
    return min(max(c, 0.0), 1.0)


def _lab_f(t: float) -> float:
    return t ** (1 / 3) if t > (6 / 29) ** 3 else t / (3 * (6 / 29) ** 2) + 4 / 29


def _lab_f_inv(t: float) -> float:
    return t**3 if t > 6 / 29 else 3 * (6 / 29) ** 2 * (t - 4 / 29)


def _rgb_to_msh(rgb: tuple[float, float, float]) -> tuple[float, float, float]:
    r, g, b = (_to_linear(c / 255.0) for c in rgb)
    x = (0.4124 * r + 0.3576 * g + 0.1805 * b) * 100
    y = (0.2126 * r + 0.7152 * g + 0.0722 * b) * 100
    z = (0.0193 * r + 0.1192 * g + 0.9505 * b) * 100
    fx, fy, fz = (_lab_f(v / w) for v, w in zip((x, y, z), _WHITE))
    lum, a, bb = 116 * fy - 16, 500 * (fx - fy), 200 * (fy - fz)
    m = math.sqrt(lum * lum + a * a + bb * bb)
    return m, math.acos(lum / m), math.atan2(bb, a)


def _msh_to_rgb(m: float, s: float, h: float) -> tuple[float, float, float]:
    lum, a, bb = m * math.cos(s), m * math.sin(s) * math.cos(h), m * math.sin(s) * math.sin(h)
    fy = (lum + 16) / 116
    fx, fz = fy + a / 500, fy - bb / 200
    x, y, z = (_lab_f_inv(f) * w / 100 for f, w in zip((fx, fy, fz), _WHITE))
    r = 3.2406 * x - 1.5372 * y - 0.4986 * z
    g = -0.9689 * x + 1.8758 * y + 0.0415 * z
    b = 0.0557 * x - 0.2040 * y + 1.0570 * z
    return _to_srgb(r), _to_srgb(g), _to_srgb(b)


def _adjust_hue(m_sat: float, s_sat: float, h_sat: float, m_unsat: float) -> float:
    if m_sat >= m_unsat:
        return h_sat
    spin = s_sat * math.sqrt(m_unsat**2 - m_sat**2) / (m_sat * math.sin(s_sat))
    return h_sat + spin if h_sat > -math.pi / 3 else h_sat - spin


def _interpolate(t: float) -> tuple[float, float, float]:
    m1, s1, h1 = _rgb_to_msh(COOL_RGB)
    m2, s2, h2 = _rgb_to_msh(WARM_RGB)
    if s1 > 0.05 and s2 > 0.05 and abs(h1 - h2) > math.pi / 3:
        mid = max(m1, m2, MID_MAGNITUDE)
        if t < 0.5:
            m2, s2, h2, t = mid, 0.0, 0.0, 2 * t
        else:
            m1, s1, h1, t = mid, 0.0, 0.0, 2 * t - 1
    if s1 < 0.05 < s2:
        h1 = _adjust_hue(m2, s2, h2, m1)
    elif s2 < 0.05 < s1:
        h2 = _adjust_hue(m1, s1, h1, m2)
    return _msh_to_rgb((1 - t) * m1 + t * m2, (1 - t) * s1 + t * s2, (1 - t) * h1 + t * h2)


@lru_cache(maxsize=None)
def palette(n: int = N_BINS) -> tuple[tuple[float, float, float], ...]:
    """``n`` RGB triples in [0, 1], bin i taken at position i / (n - 1)."""
    return tuple(_interpolate(i / (n - 1)) for i in range(n))


def share(a: Column, b: Column) -> Column:
    """a / (a + b), null when the sum is 0 or either side is null."""
    return F.try_divide(a, a + b)


def colour_bin(share_col: Column, n: int = N_BINS) -> Column:
    """``min(floor(share * n), n - 1)`` as INT; null stays null (checked first)."""
    return F.when(
        share_col.isNotNull(), F.least(F.floor(share_col * n), F.lit(n - 1)).cast("int")
    )


def _palette_channel(i: int) -> Column:
    return F.array(*[F.lit(float(rgb[i])) for rgb in palette()])


def colour_columns(bin_col: Column) -> list[Column]:
    """red, green, blue, alpha for a bin; a null bin is transparent black (0, 0, 0, 0)."""
    idx = bin_col + 1

    def channel(i: int, name: str) -> Column:
        # Test the bin itself: the lookup must never see a null index.
        return F.when(bin_col.isNull(), F.lit(0.0)).otherwise(F.element_at(_palette_channel(i), idx)).alias(name)

    return [
        channel(0, "red"),
        channel(1, "green"),
        channel(2, "blue"),
        F.when(bin_col.isNull(), F.lit(0.0)).otherwise(F.lit(1.0)).alias("alpha"),
    ]
