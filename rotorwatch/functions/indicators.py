"""Formulas for the five physical indicators.

Two sets are in use. The maintenance model was designed on the training formulas, while the
feature tables and the scoring jobs use the serving formulas. Only `thermal_imbalance` is the
same in both; `operators.features.measure_formula_skew` measures the training-serving skew of
the others.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from rotorwatch.schema import AMBIENT, BEARING, HUMIDITY, OIL, POWER, ROTOR, VIBRATION

SERVING = "serving"
TRAINING = "training"

# Adding an epsilon to the rotor speed avoids division by zero for a parked turbine.
FORMULAS = {
    SERVING: {
        "thermal_imbalance": f"{OIL} - {BEARING}",
        "power_efficiency": f"try_divide({POWER}, {ROTOR} + 0.00001D)",
        "thermal_stress": f"{OIL} - {AMBIENT}",
        "vibration_per_rpm": f"try_divide({VIBRATION}, {ROTOR} + 0.00001D)",
        "heat_humidity_index": f"{AMBIENT} * ({HUMIDITY} / 100)",
    },
    TRAINING: {
        "thermal_imbalance": f"{OIL} - {BEARING}",
        "power_efficiency": f"try_divide({POWER}, {ROTOR} + 0.001D)",
        "thermal_stress": f"{OIL} + {BEARING}",
        "vibration_per_rpm": f"try_divide({VIBRATION}, {ROTOR} + 0.001D)",
        "heat_humidity_index": f"{OIL} * {HUMIDITY} / 100",
    },
}


def build_indicator_columns(formulas: str = SERVING) -> dict[str, Column]:
    """Return indicator columns by name, in model order. Null inputs or zero divisors yield null."""
    if formulas not in FORMULAS:
        raise ValueError(
            f"formulas must be one of {sorted(FORMULAS)}, not {formulas!r}"
        )
    return {name: expr(formula) for name, formula in FORMULAS[formulas].items()}
