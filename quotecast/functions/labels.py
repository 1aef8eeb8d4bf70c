"""Transforms from cost to training label, and their inverses from prediction to price."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

ROOT_DEGREE = 16


def clamp_nonnegative(value: Column) -> Column:
    """Clamp negative values to 0. Unlike `greatest`, this preserves nulls."""
    return F.when(value < 0, 0.0).otherwise(value)


@dataclass(frozen=True)
class LabelTransform:
    """A target transform for cost, defined by a forward function and its inverse."""

    forward: Callable[[Column], Column]
    inverse: Callable[[Column], Column]

    def label(self, cost: Column) -> Column:
        """Return the training label. A null or negative cost is invalid and yields null."""
        return F.when(cost >= 0, self.forward(cost))

    def price(self, prediction: Column) -> Column:
        """Inverse-transform a prediction to a price, clamping negative prices to 0."""
        return clamp_nonnegative(self.inverse(prediction))


LOG = LabelTransform(F.log1p, F.expm1)
ROOT = LabelTransform(
    lambda cost: F.pow(cost, 1 / ROOT_DEGREE), lambda root: F.pow(root, ROOT_DEGREE)
)


def per_unit_transform(quantity_col: str) -> LabelTransform:
    """Return a transform that divides cost by `quantity_col`. Zero quantity yields a null label."""
    return LabelTransform(
        lambda cost: F.try_divide(cost, quantity_col),
        lambda label: label * F.col(quantity_col),
    )
