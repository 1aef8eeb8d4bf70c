"""Volume and ratio features derived from tube dimensions and order quantity."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reference year for computing a quote's age.
AGE_BASE_YEAR = 2015

# Both volumes omit constant factors, including pi, because models only need relative values.
VOLUMES = {
    "volume": "(4 * wall * diameter - 4 * wall * wall) * length",
    "volume_full": "diameter * diameter / 4 * length",
}
RATIOS = {
    "dsq": "diameter * diameter",
    "wtqty": "try_divide(weight, quantity)",
    "length_quant": "try_divide(length, quantity)",
    "bends_quant": "try_divide(num_bends, quantity)",
    "walldia": "try_divide(wall, diameter)",
    "qty2": "double(quantity) * quantity",
    "age": f"double({AGE_BASE_YEAR} - year)",
    "inv_age": f"try_divide(1, {AGE_BASE_YEAR} - year)",
    "invdia": "try_divide(1, diameter * diameter)",
    "dsq_length": "try_divide(diameter * diameter, length)",
}


def volume_features(names: Iterable[str] = VOLUMES) -> dict[str, Column]:
    """Return features for a tube's wall volume (`volume`) and outer volume (`volume_full`)."""
    return {name: F.expr(VOLUMES[name]) for name in names}


def ratio_features(names: Iterable[str] = RATIOS) -> dict[str, Column]:
    """Return the requested ratio features. Division by zero yields null."""
    return {name: F.expr(RATIOS[name]) for name in names}
