"""Categorical encoders: count, ordinal and one-hot.

Every encoder is fitted on long-format `cells`, so one aggregation covers any number of columns,
and map-side partial aggregation prevents a frequent value from causing skew.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotecast import sizing
from quotecast.operators.joins import DimensionRole, join_dimension_roles
from quotecast.operators.numbering import add_row_numbers
from quotecast.operators.reshaping import NAME_COL, VALUE_COL
from quotecast.python_steps import with_computed_columns
from quotecast.sources.stores import load_table, save_table
from quotecast.workspace import materialize

# Code assigned to nulls and to values not seen during fitting.
NO_CODE = -1

# Above both thresholds, a single Arrow pass is faster than one broadcast join per column.
_JOINED_COLUMNS = 4
_JOINED_BYTES = 8 * 1024 * 1024


@dataclass(frozen=True)
class Encoder:
    """A fitted mapping from categories to encoded values.

    `levels` is a lookup table with one row per `column_name` and `value`. `unseen` maps each
    output field of that table to its default value for unseen categories.
    """

    levels: DataFrame
    unseen: Mapping[str, object]

    def apply(
        self,
        df: DataFrame,
        columns: Sequence[str],
        *,
        name: str = "{field}_{column}",
        pool: str | Mapping[str, str] | None = None,
        row_id: str = "id",
    ) -> DataFrame:
        """Add one column per output field and input column; `name="{column}"` encodes in place.

        A string `pool` looks up all columns in the levels fitted under that name; a mapping
        assigns pools to individual columns. Null is matched like any other value.
        """
        pools = pool if isinstance(pool, Mapping) else dict.fromkeys(columns, pool)
        sources = [pools.get(column) or column for column in columns]
        if (
            len(columns) > _JOINED_COLUMNS
            and not df.isStreaming
            and not sizing.is_small(df, _JOINED_BYTES)
            and sizing.is_small(self.levels, sizing.TINY_BYTES)
        ):
            return self._apply_at_once(df, columns, name, sources)
        lookups = self._tables(set(sources))
        roles = [
            DimensionRole(
                f"_level_{index}",
                _build_key_expr(f"'{source}'", column),
                lookups[source],
            )
            for index, (column, source) in enumerate(zip(columns, sources, strict=True))
        ]
        encoded_cols = {
            name.format(field=field, column=column): value
            for column, role in zip(columns, roles, strict=True)
            for field, value in self._fields(role.name).items()
        }
        joined_df = join_dimension_roles(df, roles, row_id=row_id)
        return joined_df.withColumns(encoded_cols).drop(*(role.name for role in roles))

    def apply_to_cells(self, cells: DataFrame, *, row_id: str = "id") -> DataFrame:
        """Add the output fields to long-format rows with `column_name` and `value` columns."""
        role = DimensionRole(
            "_level", _build_key_expr(NAME_COL, VALUE_COL), self._keyed(self.levels)
        )
        joined_df = join_dimension_roles(cells, [role], row_id=row_id)
        return joined_df.withColumns(self._fields(role.name)).drop(role.name)

    def with_codes(self, code_type: str = "bigint") -> "Encoder":
        """Add a `code` field: each value's zero-based rank within its column, in code point order.

        Null levels are dropped, so the returned encoder treats null as unseen.
        """
        non_null_df = self.levels.filter(F.isnotnull(VALUE_COL))
        codes_df = add_row_numbers(
            non_null_df, [VALUE_COL], into="code", within=NAME_COL
        )
        codes_df = codes_df.withColumn("code", F.col("code").cast(code_type))
        return Encoder(codes_df, {"code": NO_CODE, **self.unseen})

    def only(self, *fields: str) -> "Encoder":
        """Return an encoder that outputs only the given fields."""
        return Encoder(self.levels, {field: self.unseen[field] for field in fields})

    def sizes(self) -> dict[str, int]:
        """Return the cardinality of each column that has at least one level."""
        return dict(self.levels.groupBy(NAME_COL).count().collect())

    def save(self, path: str) -> None:
        """Save the encoder as one table, with unseen-category defaults in the schema metadata."""
        df = self.levels.select(NAME_COL, VALUE_COL, *self.unseen)
        save_table(
            df.withMetadata(VALUE_COL, {"unseen": json.dumps(dict(self.unseen))}), path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoder":
        """Load an encoder written by `save`."""
        levels_df = load_table(spark, path)
        return cls(
            levels_df, json.loads(levels_df.schema[VALUE_COL].metadata["unseen"])
        )

    def _apply_at_once(
        self, df: DataFrame, columns: Sequence[str], name: str, sources: Sequence[str]
    ) -> DataFrame:
        """Encode all columns in one Arrow pass. The levels must be small enough to broadcast.

        Whole-stage codegen fuses a chain of joins into one method too large for the JVM to compile.
        """
        fields = list(self.unseen)
        known_df = self.levels.filter(F.col(NAME_COL).isin(sources))
        known_df = known_df.select(NAME_COL, F.col(VALUE_COL).cast("string"), *fields)
        # The row with a null column name holds the defaults for unseen values.
        defaults_df = df.sparkSession.range(1).select(
            *map(F.lit, (None, None, *self.unseen.values()))
        )
        levels_df = known_df.union(defaults_df)
        table = levels_df.toArrow()
        default_row = table.filter(pc.is_null(table[NAME_COL]))
        lookups_bc = df.sparkSession.sparkContext.broadcast(
            {
                source: pa.concat_tables(
                    [table.filter(pc.field(NAME_COL) == source), default_row]
                )
                for source in sources
            }
        )
        output_names, schema = [], StructType()
        for column in columns:
            for field in fields:
                schema.add(
                    f"_encoded_{len(output_names)}", levels_df.schema[field].dataType
                )
                output_names.append(name.format(field=field, column=column))

        def encode(*values: pa.Array) -> list[pa.Array]:
            encoded_arrays = []
            for source, column in zip(sources, values, strict=True):
                _, keys, *field_arrays = (
                    col.combine_chunks() for col in lookups_bc.value[source].columns
                )
                indices = pc.index_in(column, keys[:-1]).fill_null(len(keys) - 1)
                encoded_arrays += (array.take(indices) for array in field_arrays)
            return encoded_arrays

        string_cols = [F.expr(f"string(`{column}`)") for column in columns]
        encoded_df = with_computed_columns(
            df, string_cols, encode, schema, without=output_names
        )
        outputs = {col: col for col in df.columns} | dict(
            zip(output_names, schema.names, strict=True)
        )
        return encoded_df.select(
            *(F.col(f"`{col}`").alias(alias) for alias, col in outputs.items())
        )

    def _keyed(self, levels_df: DataFrame) -> DataFrame:
        return levels_df.selectExpr(
            f"{_build_key_expr(NAME_COL, VALUE_COL)} AS key",
            f"struct({', '.join(self.unseen)}) AS level",
        )

    def _tables(self, names: set[str]) -> dict[str, DataFrame]:
        """Return a lookup table per column.

        A large table is split by column so that one high-cardinality column does not prevent
        broadcast joins for the others.
        """
        if len(names) == 1 or sizing.is_small(self.levels, sizing.TINY_BYTES):
            return dict.fromkeys(names, self._keyed(self.levels))
        return {
            name: materialize(self._keyed(self.levels.filter(F.col(NAME_COL) == name)))
            for name in names
        }

    def _fields(self, level_col: str) -> dict[str, Column]:
        return {
            field: F.nvl2(level_col, f"{level_col}.{field}", F.lit(default))
            for field, default in self.unseen.items()
        }


def _build_key_expr(name_expr: str, value: str) -> str:
    """Return SQL for a `name=value` join key. A null value yields the bare name, a distinct key."""
    return f"concat_ws('=', {name_expr}, `{value}`)"


def fit_count_encoder(cells: DataFrame, weight: str | None = None) -> Encoder:
    """Fit a count encoder: `count` is each value's frequency within its column, including null.

    If a `weight` column is given, its values are summed instead, with null weights counted as 1.
    """
    count = F.count("*") if weight is None else F.sum(F.coalesce(weight, F.lit(1)))
    levels_df = cells.groupBy(NAME_COL, VALUE_COL).agg(count.alias("count"))
    return Encoder(materialize(levels_df), {"count": 0})


def fit_codes(cells: DataFrame, code_type: str = "bigint") -> Encoder:
    """Fit an ordinal encoder: `code` is a value's zero-based rank in its column by code point."""
    return Encoder(
        materialize(cells.select(NAME_COL, VALUE_COL).distinct()), {}
    ).with_codes(code_type)


def fit_one_hot_encoder(cells: DataFrame, columns: Sequence[str]) -> Encoder:
    """Fit each value's `position` in a one-hot matrix whose blocks follow the order of `columns`.

    `position_drop_first` is the position after dropping each column's first level, and is null
    for the dropped levels.
    """
    encoder = fit_codes(cells, "int")
    cardinalities = encoder.sizes()

    def build_position(num_dropped: int) -> Column:
        widths = [
            max(cardinalities.get(column, 0) - num_dropped, 0) for column in columns
        ]
        offsets = list(accumulate(widths[:-1], initial=0))
        offset = F.map_from_arrays(F.lit(list(columns)), F.lit(offsets))[
            F.col(NAME_COL)
        ]
        return F.when(
            F.col("code") >= num_dropped, offset + F.col("code") - num_dropped
        )

    positions = {
        "position": build_position(0),
        "position_drop_first": build_position(1),
    }
    return Encoder(encoder.levels.withColumns(positions), dict.fromkeys(positions))
