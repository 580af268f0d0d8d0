"""Physics-based features derived from the process settings of a flow reaction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwright.functions.columns import ColumnRef
from foldwright.functions.numeric import finite

# Physical constants, and the assumed activation energy divided by the gas constant (Ea / R).
ZERO_CELSIUS_K = 273.15
GAS_CONSTANT = 8.314
BOLTZMANN_EV_PER_K = 8.617e-5
ACTIVATION_TEMPERATURE_K = 5000.0
BARRIERS_EV = (0.5, 1.0, 1.5, 2.0)


def mixing_fraction(percent_b: ColumnRef) -> Column:
    """Convert the percentage of solvent B to a fraction from 0 to 1; a missing value gives 0."""
    return finite(percent_b, 0) / 100


def process_features(
    celsius: ColumnRef, minutes: ColumnRef, percent_b: ColumnRef
) -> dict[str, Column]:
    """Compute the Arrhenius, Boltzmann and mixing features of a run. Undefined or non-finite values are null."""
    kelvin = finite(celsius) + ZERO_CELSIUS_K
    time = finite(minutes)
    frac_b = mixing_fraction(percent_b)
    frac_a = 1 - frac_b
    rate = F.exp(F.try_divide(F.lit(-ACTIVATION_TEMPERATURE_K), kelvin))
    boltzmann_factors = {
        f"boltzmann_{int(10 * barrier):02d}": F.exp(
            F.try_divide(F.lit(-barrier), BOLTZMANN_EV_PER_K * kelvin)
        )
        for barrier in BARRIERS_EV
    }
    features = {
        "inv_temp": F.try_divide(F.lit(1.0), kelvin),
        "ln_time": F.ln(time + 1e-10),
        "fraction_b": frac_b,
        "rate_factor": rate,
        "extent": time * rate,
        **boltzmann_factors,
        "mixing_term": -GAS_CONSTANT
        * (frac_a * F.log1p(frac_a) + frac_b * F.log1p(frac_b)),
        "excess_mix": frac_a * frac_b * (4 * frac_a * frac_b - 1),
        "pseudo_gibbs": F.try_divide(F.lit(1000.0), kelvin) - F.log1p(time),
    }
    return {name: finite(feature) for name, feature in features.items()}
