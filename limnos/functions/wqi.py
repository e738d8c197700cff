"""Water quality index (WQI) Column builders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from limnos.constants import POLLUTION_LEVELS, SAFE_WQI, UNSAFE_WQI, WQI_PARAMETERS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sub_index(x, lo: float, hi: float) -> Column:
    """Score of one sensor value against its ideal range ``[lo, hi]``.

    Inside the range (edges included) the score falls linearly from 100 at the
    midpoint to 80 at the edges. Outside it decays exponentially with the
    relative distance from the nearer edge; below a zero lower edge the
    distance is the value itself, so negative values score above 100.
    """
    x = _col(x)
    mid = (lo + hi) / 2.0
    half = (hi - lo) / 2.0
    inside = F.lit(100.0) * (F.lit(1.0) - F.lit(0.2) * F.abs(x - F.lit(mid)) / F.lit(half))
    if lo == 0:
        below = F.lit(100.0) * F.exp(-x)
    else:
        below = F.lit(100.0) * F.exp(-(F.lit(lo) - x) / F.lit(lo))
    above = F.lit(100.0) * F.exp(-(x - F.lit(hi)) / F.lit(hi))
    return F.when(x < lo, below).when(x > hi, above).otherwise(inside)


def wqi(
    ph="ph",
    turbidity="turbidity",
    tds="tds",
    do_mg_l="do_mg_l",
    temperature="temperature",
    parameters: dict | None = None,
) -> Column:
    """Weighted index over the five sensors; NULL when any sensor is NULL."""
    params = parameters or WQI_PARAMETERS
    cols = {"ph": ph, "turbidity": turbidity, "tds": tds, "do_mg_l": do_mg_l, "temperature": temperature}
    total = None
    for name in ("ph", "turbidity", "tds", "do_mg_l", "temperature"):
        weight, lo, hi = params[name]
        term = F.lit(weight) * sub_index(cols[name], lo, hi)
        total = term if total is None else total + term
    return total


def band(score, unsafe_threshold: float = UNSAFE_WQI) -> Column:
    """'Safe' at or above 70, 'Degrading' at or above the unsafe threshold, else 'Unsafe'."""
    score = _col(score)
    return (
        F.when(score >= SAFE_WQI, F.lit(POLLUTION_LEVELS[0]))
        .when(score >= unsafe_threshold, F.lit(POLLUTION_LEVELS[1]))
        .when(score.isNotNull(), F.lit(POLLUTION_LEVELS[2]))
    )


def band_code(band_col) -> Column:
    """0 Safe, 1 Degrading, 2 Unsafe."""
    b = _col(band_col)
    return (
        F.when(b == POLLUTION_LEVELS[0], F.lit(0))
        .when(b == POLLUTION_LEVELS[1], F.lit(1))
        .when(b == POLLUTION_LEVELS[2], F.lit(2))
    )


def level_name(code) -> Column:
    """Pollution level code 0/1/2 to its name."""
    c = _col(code)
    return F.element_at(F.array(*[F.lit(n) for n in POLLUTION_LEVELS]), c + F.lit(1))


def with_wqi(df, score_col: str = "wqi", band_col: str = "band"):
    """Add the index and its band computed from the canonical sensor columns."""
    return df.withColumn(score_col, wqi()).withColumn(band_col, band(F.col(score_col)))
