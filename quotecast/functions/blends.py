"""Averages of ensemble member predictions, which are on the ln(1 + cost) scale.

Members are SQL expressions, such as column names or array elements. Null members are skipped, and
every average is null if all members are null. Sums are unrolled term by term: unlike Spark's
higher-order array functions, this form supports code generation and is several times faster.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotecast.functions.labels import LOG

Members = Sequence[str]


def elements(array_col: str, size: int) -> list[str]:
    """Return a SQL expression for each member in an array column."""
    return [f"{array_col}[{index}]" for index in range(size)]


def _each(template: str, members: Members) -> list[str]:
    return [template.format(member) for member in members]


def _clamp_members(members: Members) -> list[str]:
    return _each("if({0} < 0, 0d, {0})", members)


def _count(members: Members) -> str:
    return f"({' + '.join(_each('int({} IS NOT NULL)', members))})"


def _mean(members: Members, of: str = "{}") -> str:
    total = " + ".join(_each(f"coalesce({of}, 0d)", members))
    return f"try_divide({total}, {_count(members)})"


def _median(members: Members) -> str:
    # Sort descending so that nulls come last.
    ordered = f"sort_array(array({', '.join(_clamp_members(members))}), false)"
    count = _count(members)
    lower, upper = (
        f"get({ordered}, shiftright({end}, 1))" for end in (f"{count} - 1", count)
    )
    return f"({lower} + {upper}) / 2"


def _zero_if_any_zero(members: Members, average: str) -> str:
    return f"if(least(1d, {', '.join(members)}) <= 0, 0d, {average})"


_LOG_AVERAGES = {
    "median": _median,
    "mean": lambda members: _mean(members, of="greatest({}, 0d)"),
    "geometric": lambda members: _zero_if_any_zero(
        members, f"exp({_mean(members, of='ln({})')})"
    ),
    "harmonic": lambda members: _zero_if_any_zero(
        members, f"1 / {_mean(members, of='1 / {}')}"
    ),
}
BLENDS = tuple(_LOG_AVERAGES)


def member_count(members: Members) -> Column:
    """Count the non-null members."""
    return F.expr(_count(members))


def mean(members: Members) -> Column:
    """Return the arithmetic mean of the members, without clamping."""
    return F.expr(_mean(members))


def clamped_array(members: Members) -> Column:
    """Return the members as an array, with negative values clamped to 0."""
    return F.expr(f"array({', '.join(_clamp_members(members))})")


def blended_price(members: Members, blend: str) -> Column:
    """Clamp negative members to 0, blend them, and convert the result to a price.

    `blend` is `median`, `mean`, `geometric` or `harmonic`. For an even count, the median is the
    mean of the middle two values. The geometric and harmonic means are 0 if any member is 0.
    """
    return LOG.inverse(F.expr(_LOG_AVERAGES[blend](members)))


def blended_prices(members: Members) -> dict[str, Column]:
    """Return a `cost_<blend>` column for each of the four blends."""
    return {f"cost_{blend}": blended_price(members, blend) for blend in BLENDS}


def bag_in_log_space(members: Members) -> Column:
    """Clamp negative members to 0, average in log space, and convert the result to a price."""
    return blended_price(members, "mean")


def bag_in_price_space(members: Members) -> Column:
    """Convert each member to a price, then average the prices."""
    return F.expr(_mean(members, of="greatest(expm1({}), 0d)"))


def bag_then_clamp(members: Members) -> Column:
    """Average the unclamped members, convert to a price, then clamp a negative price to 0."""
    return LOG.price(mean(members))
