"""Fixed values that define results: index weights and ranges, labels, bands.

Three different sets of ranges exist and must not be merged: the water
quality index ranges, the display (status board) ranges and the clip ranges
used when building the quality training table.
"""

from __future__ import annotations

# Canonical sensor columns, in the order every model and index uses them.
SENSORS = ("ph", "turbidity", "tds", "do_mg_l", "temperature")

# Water quality index: sensor -> (weight, ideal low, ideal high).
WQI_PARAMETERS = {
    "ph": (0.25, 6.5, 8.5),
    "turbidity": (0.20, 0.0, 5.0),
    "tds": (0.20, 0.0, 500.0),
    "do_mg_l": (0.25, 5.0, 14.0),
    "temperature": (0.10, 15.0, 25.0),
}

# Index bands: at or above SAFE_WQI is Safe, at or above UNSAFE_WQI Degrading.
SAFE_WQI = 70.0
UNSAFE_WQI = 50.0

# Pollution levels (class codes 0, 1, 2) and band names.
POLLUTION_LEVELS = ("Safe", "Degrading", "Unsafe")

# Display ranges of the status board: sensor -> (min, max).
STATUS_RANGES = {
    "ph": (6.5, 8.5),
    "turbidity": (0.0, 5.0),
    "tds": (50.0, 500.0),
    "do_mg_l": (6.0, 10.0),
    "temperature": (15.0, 30.0),
}

# Clip ranges of the quality training table: sensor -> (low, high).
QUALITY_CLIP = {
    "ph": (5.5, 9.0),
    "turbidity": (0.5, 20.0),
    "tds": (100.0, 1500.0),
    "do_mg_l": (2.0, 14.0),
    "temperature": (15.0, 35.0),
}

# Disease classes by code 0..3, and their severities in the same order.
DISEASE_NAMES = ("No Disease", "Diarrhea", "Cholera", "Typhoid")
DISEASE_SEVERITY = ("SAFE", "MEDIUM", "CRITICAL", "HIGH")

# Outbreak thresholds in cases per 100,000 people, checked in this order.
CHOLERA_THRESHOLD = 15.0
TYPHOID_THRESHOLD = 30.0
DIARRHEA_THRESHOLD = 200.0

# Contamination classes, coded alphabetically 0..4.
CONTAMINATION_TYPES = (
    "chemical_detergent",
    "microbial_sewage",
    "natural_sediment",
    "pipe_corrosion",
    "safe",
)

# Contamination severity per type; any other type is UNKNOWN.
CONTAMINATION_SEVERITY = {
    "safe": "None",
    "microbial_sewage": "HIGH",
    "chemical_detergent": "MEDIUM",
    "pipe_corrosion": "HIGH",
    "natural_sediment": "LOW",
}

# Disease-model input columns, in model order.
DISEASE_FEATURES = (
    "ph",
    "turbidity",
    "do_mg_l",
    "temperature",
    "tds",
    "ph_deviation",
    "turb_tds_interaction",
    "do_deficit",
    "temp_stress",
    "wq_composite",
)

# Baseline accuracy that the disease model's lift is measured against.
DISEASE_BASELINE_ACCURACY = 0.3733

# Three-hour resampling step, in seconds.
BUCKET_SECONDS = 3 * 3600

# Forecaster window: four past periods in, four future periods out.
LOOKBACK = 4
HORIZON = 4

DEFAULT_SEED = 42
