"""General cleaning steps for sensor tables from any source layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnos.functions.draws import normal
from limnos.functions.parsing import parse_decimal

# Canonical sensor -> column names it may arrive under, in order of preference.
DEFAULT_ALIASES = {
    "ph": ["ph", "pH", "PH", "pH Level", "pH (pH units)"],
    "turbidity": ["turbidity", "Turbidity", "Turbidity (NTU)", "turbidity (FNU)", "turbidity_ntu"],
    "tds": ["tds", "TDS"],
    "do_mg_l": ["do_mg_l", "DO", "DO (mg/L)", "D.O. (mg/l)", "Dissolved Oxygen (mg/L)", "do_concentration (mg/L)"],
    "temperature": ["temperature", "Temperature", "Temperature (°C)", "Temp", "water_temperature (deg C)", "temperature_c"],
}
OPTIONAL = {"do_mg_l", "tds"}


def canonicalize(df: DataFrame, aliases: dict[str, list[str]] | None = None, optional=OPTIONAL, as_text: bool = False) -> DataFrame:
    """Select each canonical column from the first non-NULL of its aliases present.

    An absent optional column (DO, TDS) becomes all NULL; an absent required
    column is an error. With ``as_text`` values are parsed strictly from text.
    """
    mapping = aliases or DEFAULT_ALIASES
    present = set(df.columns)
    cols = []
    for name, names in mapping.items():
        found = [n for n in names if n in present]
        if not found:
            if name not in optional:
                raise ValueError(f"no column for {name}; looked for {names}")
            cols.append(F.lit(None).cast("double").alias(name))
            continue
        vals = [parse_decimal(F.col(f"`{n}`")) if as_text else F.col(f"`{n}`").cast("double") for n in found]
        cols.append(F.coalesce(*vals).alias(name))
    keep = [F.col(f"`{c}`") for c in df.columns if c not in {n for names in mapping.values() for n in names}]
    return df.select(*keep, *cols)


def clip_sensors(df: DataFrame, bounds: dict[str, tuple[float, float]]) -> DataFrame:
    """Clamp each column to [low, high]; NULL stays NULL."""
    return df.withColumns(
        {c: F.when(F.col(c) < lo, F.lit(lo)).when(F.col(c) > hi, F.lit(hi)).otherwise(F.col(c)) for c, (lo, hi) in bounds.items()}
    )


def fill_defaults(df: DataFrame, values: dict[str, float]) -> DataFrame:
    """Replace NULLs with fixed values (missing turbidity becomes 0.5 in the series preparation)."""
    return df.fillna(values)


def encode_labels(df: DataFrame, col: str, labels: list[str], out: str | None = None) -> DataFrame:
    """String label to its 0-based position in ``labels`` (alphabetical for contamination types)."""
    arr = F.array(*[F.lit(x) for x in labels])
    code = F.array_position(arr, F.col(col)) - 1
    return df.withColumn(out or f"{col}_code", F.when(code >= 0, code.cast("int")))


def decode_labels(df: DataFrame, col: str, labels: list[str], out: str | None = None) -> DataFrame:
    """0-based code back to its label."""
    arr = F.array(*[F.lit(x) for x in labels])
    return df.withColumn(out or f"{col}_label", F.element_at(arr, F.col(col) + 1))


def add_noise(df: DataFrame, levels: dict[str, float], key, seed: int = 42) -> DataFrame:
    """x + z |x| level per column, z a seeded standard normal drawn from the row key."""
    return df.withColumns({c: F.col(c) + normal(key, f"noise-{c}", seed) * F.abs(F.col(c)) * F.lit(lvl) for c, lvl in levels.items()})
