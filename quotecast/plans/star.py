"""Star schema of quotes and assemblies, transformed separately and joined last."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast import sizing
from quotecast.functions.dates import calendar_fields
from quotecast.functions.geometry import volume_features
from quotecast.operators.cleaning import fill_by_type, null_counts
from quotecast.operators.encoding import Encoder
from quotecast.operators.joins import left_join_one_to_one, join_dimensions
from quotecast.operators.matrix import Layout, prepack_columns
from quotecast.operators.numbering import add_row_numbers
from quotecast.operators.reshaping import (
    cells,
    get_numeric_columns,
    stack,
    get_string_columns,
)
from quotecast.sources.schemas import ASSEMBLY_ID
from quotecast.workspace import materialize

QUOTE_COUNT_COL = f"count_{ASSEMBLY_ID}"

# Quote columns that pass through unchanged: never filled, encoded or used as features.
PASSTHROUGH_COLUMNS = ("id", ASSEMBLY_ID, "cost", "label", "held_out", "truth")


@dataclass(frozen=True)
class Star:
    """A `quotes` fact table and an `assemblies` dimension with exactly one row per quoted assembly.

    Most features are assembly-level. Computing them per assembly is several times cheaper than
    per quote and avoids hot keys. Only `joined` is exposed to skew, and it detects hot keys from
    `counts`, the quote count per assembly, if that has been materialized.
    """

    quotes: DataFrame
    assemblies: DataFrame
    counts: DataFrame | None = None

    @classmethod
    def of(cls, quotes: DataFrame, *dimensions: DataFrame) -> "Star":
        """Build a star by counting quotes per assembly and left joining the dimensions."""
        quote_counts = quotes.groupBy(ASSEMBLY_ID).agg(
            F.count("*").alias(QUOTE_COUNT_COL)
        )
        repartitioned = sizing.repartition_by_size(
            sizing.spread(quote_counts, ASSEMBLY_ID), ASSEMBLY_ID
        )
        return cls(
            quotes, left_join_one_to_one(repartitioned, *dimensions, on=ASSEMBLY_ID)
        )

    @property
    def sides(self) -> tuple[DataFrame, DataFrame]:
        """The quote and assembly tables."""
        return self.quotes, self.assemblies

    @property
    def numbers(self) -> list[str]:
        """The numeric feature columns of both tables."""
        return [
            column
            for df in self.sides
            for column in get_numeric_columns(df, PASSTHROUGH_COLUMNS)
        ]

    @property
    def categories(self) -> list[str]:
        """The categorical (string) feature columns of both tables."""
        return [
            column
            for df in self.sides
            for column in get_string_columns(df, PASSTHROUGH_COLUMNS)
        ]

    def each(self, transform: Callable[[DataFrame, str], DataFrame]) -> "Star":
        """Apply `transform(df, key_col)` to both tables, where `key_col` is the unique key."""
        return Star(
            transform(self.quotes, "id"),
            transform(self.assemblies, ASSEMBLY_ID),
            self.counts,
        )

    def drop(self, *columns: str) -> "Star":
        """Drop the columns from whichever table has them."""
        return self.each(lambda df, _: df.drop(*columns))

    def cleaned(self, date_parts: Sequence[str], volume_names: Sequence[str]) -> "Star":
        """Replace the date with `date_parts`, fill nulls, add volume features and materialize.

        Assemblies that are already materialized are cleaned lazily on read.
        """
        quotes = self.quotes.withColumns(
            calendar_fields("quote_date", date_parts)
        ).drop("quote_date")
        assemblies = fill_by_type(self.assemblies, PASSTHROUGH_COLUMNS).withColumns(
            volume_features(volume_names)
        )
        star = Star(fill_by_type(quotes, PASSTHROUGH_COLUMNS), assemblies, self.counts)
        return star.stored() if self.counts is None else star

    def stored(self) -> "Star":
        """Materialize the assemblies, since both fitting and applying an encoder read them."""
        assemblies = materialize(self.assemblies)
        return Star(
            self.quotes, assemblies, assemblies.select(ASSEMBLY_ID, QUOTE_COUNT_COL)
        )

    def with_assembly_code(self) -> "Star":
        """Ordinal-encode the assembly id in sorted order; nearby ids often mean similar tubes."""
        encoded = add_row_numbers(
            self.assemblies, [ASSEMBLY_ID], into=f"code_{ASSEMBLY_ID}"
        )
        return replace(self, assemblies=encoded)

    def category_cells(self) -> DataFrame:
        """Unpivot all categorical features, for encoders that do not need quote counts."""
        return stack(
            cells(df, get_string_columns(df, PASSTHROUGH_COLUMNS)) for df in self.sides
        )

    def encoded(self, encoder: Encoder, name_template: str = "{column}") -> "Star":
        """Replace each categorical feature with encoded columns, named as in `Encoder.apply`."""

        def encode(df: DataFrame, key_col: str) -> DataFrame:
            encoded = encoder.apply(
                df,
                get_string_columns(df, PASSTHROUGH_COLUMNS),
                name=name_template,
                row_id=key_col,
            )
            return encoded.drop(*get_string_columns(encoded, PASSTHROUGH_COLUMNS))

        return self.each(encode)

    def gathered(self, columns: Sequence[str] | None = None) -> "Star":
        """Prepack assemblies for a dense vector of `columns` (default: all numeric features)."""
        return replace(
            self, assemblies=prepack_columns(self.assemblies, columns or self.numbers)
        )

    def gathered_for(self, layout: Layout) -> "Star":
        """Prepack assemblies already indexed by `layout` for its sparse vector."""
        return replace(self, assemblies=layout.gathered(self.assemblies))

    def null_counts(self) -> DataFrame:
        """Compute post-join null counts for every column except `id`, without running the join."""
        quote_cols = [column for column in self.quotes.columns if column != "id"]
        assembly_cols = [
            name
            for name in self.assemblies.columns
            if name not in (ASSEMBLY_ID, QUOTE_COUNT_COL)
        ]
        assembly_null_counts = null_counts(
            self.assemblies, assembly_cols, weight=QUOTE_COUNT_COL
        )
        return stack([null_counts(self.quotes, quote_cols), assembly_null_counts])

    def joined(self) -> DataFrame:
        """Return one row per quote with the columns of its assembly."""
        return join_dimensions(
            *self.sides, on=ASSEMBLY_ID, spread=True, key_counts=self.counts
        )
