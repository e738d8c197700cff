"""Disease-model inputs and outbreak labels as Column builders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from limnos.constants import (
    CHOLERA_THRESHOLD,
    DIARRHEA_THRESHOLD,
    DISEASE_NAMES,
    DISEASE_SEVERITY,
    TYPHOID_THRESHOLD,
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tds_from_contaminant(ppm) -> Column:
    """Contaminant level (ppm) to TDS: ppm x 100 + 150, clipped to [50, 2000]."""
    t = _col(ppm) * F.lit(100.0) + F.lit(150.0)
    return F.when(t < 50, F.lit(50.0)).when(t > 2000, F.lit(2000.0)).otherwise(t)


def floor_zero(x) -> Column:
    """max(0, x) that keeps NULL as NULL."""
    x = _col(x)
    return F.when(x < 0, F.lit(0.0)).otherwise(x)


def engineered(ph="ph", turbidity="turbidity", tds="tds", do_mg_l="do_mg_l", temperature="temperature") -> dict[str, Column]:
    """The five derived disease inputs; NULL whenever an input they use is NULL."""
    ph, turbidity, tds, do_mg_l, temperature = map(_col, (ph, turbidity, tds, do_mg_l, temperature))
    deviation = F.abs(ph - F.lit(7.0))
    deficit = floor_zero(F.lit(8.0) - do_mg_l)
    return {
        "ph_deviation": deviation,
        "turb_tds_interaction": turbidity * tds / F.lit(1000.0),
        "do_deficit": deficit,
        "temp_stress": floor_zero(temperature - F.lit(25.0)),
        "wq_composite": F.lit(0.2) * deviation
        + F.lit(0.3) * turbidity
        + F.lit(0.2) * tds / F.lit(1000.0)
        + F.lit(0.3) * deficit,
    }


def outbreak_label(diarrheal, cholera, typhoid) -> Column:
    """First match wins: cholera > 15 -> 2, typhoid > 30 -> 3, diarrheal > 200 -> 1, else 0."""
    return (
        F.when(_col(cholera) > CHOLERA_THRESHOLD, F.lit(2))
        .when(_col(typhoid) > TYPHOID_THRESHOLD, F.lit(3))
        .when(_col(diarrheal) > DIARRHEA_THRESHOLD, F.lit(1))
        .otherwise(F.lit(0))
    )


def disease_name(code) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in DISEASE_NAMES]), _col(code) + F.lit(1))


def disease_severity(code) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in DISEASE_SEVERITY]), _col(code) + F.lit(1))
