"""Repeating groups: lists stored as numbered columns, such as a bill of materials."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecast import sizing
from quotecast.operators.encoding import Encoder
from quotecast.operators.reshaping import cells

# Builds the SQL expression for an item's amount. Receives one SQL expression per slot, which
# evaluates to the slot's quantity if the slot contains the item and to null otherwise.
CombineFunction = Callable[[Sequence[str]], str]


@dataclass(frozen=True)
class RepeatingGroup:
    """The item columns and optional quantity columns of a repeating group.

    A slot whose item is null is empty. All slots share one vocabulary, named `kind`.
    """

    kind: str
    items: Sequence[str]
    quantities: Sequence[str] = ()

    def as_array(self) -> Column:
        """Return all slots as an array of (`slot`, `item`, `quantity`), numbered from 1."""
        slot_structs = (
            f"named_struct('slot', {slot}, 'item', {item}, 'quantity', double({quantity}))"
            for slot, (item, quantity) in enumerate(self._pairs(), 1)
        )
        return F.expr(f"array({', '.join(slot_structs)})")

    def unpivot(self, df: DataFrame, key: str) -> DataFrame:
        """Return one row (`key`, `kind`, `slot`, `item`, `quantity`) per non-empty slot."""
        long_df = df.select(
            key, F.lit(self.kind).alias("kind"), F.inline(self.as_array())
        )
        return long_df.filter(F.isnotnull("item"))

    def cells(self, df: DataFrame) -> DataFrame:
        """Unpivot all slots, including empty ones, into cells for fitting an encoder."""
        return cells(df, self.items, pool=self.kind)

    def encode(self, df: DataFrame, encoder: Encoder, key: str) -> DataFrame:
        """Encode the item columns in place with a single-field encoder fitted on their cells."""
        return encoder.apply(
            df, self.items, name="{column}", pool=self.kind, row_id=key
        )

    def total(self) -> Column:
        """Return the sum of the item columns, which must already be numerically encoded."""
        return F.expr(" + ".join(f"`{item}`" for item in self.items))

    def amounts(self, combine: CombineFunction) -> Column:
        """Return an array of (`item`, `amount`) for the row's distinct items, sorted by item.

        Slots are aggregated within the row to avoid a shuffle. A null quantity is treated as 0.
        """
        items_sql = ", ".join(item for item, _ in self._pairs())
        held = [
            f"if({item} = it, coalesce({qty}, 0), null)" for item, qty in self._pairs()
        ]
        return F.expr(
            f"transform(sort_array(array_compact(array_distinct(array({items_sql})))), "
            f"it -> named_struct('item', it, 'amount', double({combine(held)})))"
        )

    def merged(self, df: DataFrame, key: str, combine: CombineFunction) -> DataFrame:
        """Return one row (`key`, `kind`, `item`, `amount`) per input row and distinct item."""
        kind = F.lit(self.kind).alias("kind")
        return sizing.spread(df, key).select(key, kind, F.inline(self.amounts(combine)))

    def _pairs(self) -> list[tuple[str, str]]:
        """Return the (item, quantity) SQL expressions for each slot."""
        quantities = [f"`{name}`" for name in self.quantities] or ["null"] * len(
            self.items
        )
        return list(zip((f"`{name}`" for name in self.items), quantities, strict=True))


def total_quantity(held: Sequence[str]) -> str:
    """Return SQL that sums an item's quantities across slots."""
    return " + ".join(f"coalesce({quantity}, 0)" for quantity in held)


def last_quantity(held: Sequence[str]) -> str:
    """Return SQL that takes the quantity from the last slot containing an item."""
    return f"coalesce({', '.join(reversed(held))})"


def slot_count(held: Sequence[str]) -> str:
    """Return SQL that counts the slots containing an item."""
    return " + ".join(f"int({quantity} IS NOT NULL)" for quantity in held)


def presence(held: Sequence[str]) -> str:
    """Return the SQL literal 1, regardless of how many slots contain an item."""
    return "1"
