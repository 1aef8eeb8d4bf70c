"""Feature matrices: DataFrames with one `features` vector per row.

Wide feature sets are packed directly into sparse vectors, never expanded into columns. Feature
names and positions are stored in a table, so cardinality is unbounded. The vector column's metadata
holds the width and the path of that table; a narrow matrix stores its names inline instead.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from quotecast import filesystem
from quotecast.operators.encoding import Encoder, fit_codes
from quotecast.operators.joins import DimensionRole, join_dimension_roles
from quotecast.operators.numbering import add_row_numbers
from quotecast.operators.reshaping import NAME_COL, VALUE_COL, cells, stack
from quotecast.operators.slots import CombineFunction, RepeatingGroup
from quotecast.sources.stores import is_saved, save_table
from quotecast.workspace import materialize, new_scratch_path, create_small_df

FEATURES_COL = "features"

# Vector column metadata keys for the inline feature names and for the path of the names table.
_NAMES_KEY = "names"
_NAMES_TABLE_KEY = "names_table"
# Array column metadata key that lists the columns prepacked into the array.
_PREPACKED_KEY = "gathered"
# SQL literals that replace null in numeric values (double) and in positions (int).
_NULL_FILL_LITERALS = {"double": "0d", "int": "-1"}

# Each feature is either a numeric column or one level of a categorical column.
_LAYOUT_DDL = f"position int, feature string, {NAME_COL} string, {VALUE_COL} string"

# Missing-value sentinel, larger than any real value. The mean of two sentinels is still finite.
_MISSING_SENTINEL = 1e300

# Dictionary encoding would hide redundancy between adjacent rows from the compressor, and statistics
# add per-value overhead. Small row groups bound task memory and let scans split evenly.
MATRIX_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
    "parquet.size.statistics.enabled": False,
    "parquet.block.size": 8 * 1024 * 1024,
}


@dataclass(frozen=True)
class PrefixSelector:
    """Selects feature names that start with `text` but not with any prefix in `excluding`."""

    text: str
    excluding: tuple[str, ...] = ()

    def matches(self, name: Column) -> Column:
        """Return a condition that is true where `name` matches this selector."""
        condition = name.startswith(self.text)
        for excluded_prefix in self.excluding:
            condition &= ~name.startswith(excluded_prefix)
        return condition


@dataclass(frozen=True)
class MultiHot:
    """Multi-hot encoding of a repeating group, with one `<prefix><item>` feature per item.

    `master_list`, a single-column DataFrame, fixes the vocabulary, including unused items.
    Without it, the vocabulary is inferred from the data. Items in `skip` are excluded.
    """

    prefix: str
    slots: RepeatingGroup
    combine: CombineFunction
    master_list: DataFrame | None = None
    skip: Sequence[str] = ()


@dataclass(frozen=True)
class Layout:
    """The fitted, ordered features of a sparse matrix, shared by all rows packed with it.

    The table at `path` lists all `width` features; `numbers` also maps the numeric features to
    their positions.
    """

    spark: SparkSession
    path: str
    width: int
    numbers: Mapping[str, int]
    numeric: Sequence[str]
    one_hot: Sequence[str]
    multi_hot: Sequence[MultiHot]
    reordered: bool = False

    @property
    def table(self) -> DataFrame:
        """One row per feature: `position`, `feature`, `column_name` and `value`."""
        return self.spark.read.schema(_LAYOUT_DDL).parquet(self.path)

    def save(self, folder: str) -> None:
        """Save the layout table and settings to a new folder."""
        self.table.write.parquet(f"{folder}/features")
        setting_names = ("width", "numbers", "numeric", "one_hot", "reordered")
        settings = json.dumps({name: getattr(self, name) for name in setting_names})
        filesystem.write_text_atomically(
            self.spark, f"{folder}/settings.json", settings
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, multi_hot: Sequence[MultiHot] = ()
    ) -> "Layout":
        """Load a saved layout. `multi_hot` must match the groups it was fitted with."""
        settings = json.loads(filesystem.first_line(spark, f"{folder}/settings.json"))
        return cls(spark, f"{folder}/features", multi_hot=multi_hot, **settings)

    def select(self, rules: Sequence[str | PrefixSelector]) -> "Layout":
        """Select features by exact name or prefix, ordered by rule and then by code point."""
        name = F.col("feature")
        conditions = (
            rule.matches(name) if isinstance(rule, PrefixSelector) else name == rule
            for rule in rules
        )
        tagged_df = self.table.withColumn(
            "rule", F.array_position(F.array(*conditions), True)
        )
        ranked_df = add_row_numbers(
            tagged_df.filter("rule > 0"), ["rule", "feature"], into="place"
        )
        selected_df = ranked_df.withColumn("position", F.col("place").cast("int")).drop(
            "rule", "place"
        )

        exact_names = {rule for rule in rules if not isinstance(rule, PrefixSelector)}
        feature_rows = selected_df.filter(
            F.isnull(VALUE_COL) | name.isin(exact_names)
        ).collect()
        if missing := exact_names - {row.feature for row in feature_rows}:
            raise ValueError(f"no feature is named {min(missing)!r}")
        numeric_positions = {
            row.feature: row.position for row in feature_rows if row[VALUE_COL] is None
        }
        return replace(
            self,
            path=_written(selected_df),
            width=selected_df.count(),
            numbers=numeric_positions,
            reordered=True,
        )

    def index(self, df: DataFrame, row_id: str = "id") -> DataFrame:
        """Replace the categorical values in `df` with their positions in the matrix.

        Index a dimension before joining it to the fact table: it has fewer rows, and positions
        are cheaper to shuffle than strings.
        """
        one_hot_cols = [column for column in self.one_hot if column in df.columns]
        blocks = [
            block for block in self.multi_hot if block.slots.items[0] in df.columns
        ]
        pools = {
            item: block.slots.kind for block in blocks for item in block.slots.items
        }
        indexed_df = self._positions.apply(
            df, [*one_hot_cols, *pools], name="{column}", pool=pools, row_id=row_id
        )
        for block in blocks:
            entries = block.slots.amounts(block.combine)
            indexed_df = indexed_df.withColumn(block.slots.kind, entries).drop(
                *block.slots.items
            )
        return indexed_df

    def gathered(self, indexed_df: DataFrame) -> DataFrame:
        """Prepack an indexed dimension ahead of a join and `pack`; see `prepack_columns`."""
        return prepack_columns(
            prepack_columns(indexed_df, list(self.numbers)), self.one_hot, "int"
        )

    def pack(self, indexed_df: DataFrame) -> DataFrame:
        """Replace the feature columns of an indexed DataFrame with one sparse `features` column.

        Positions and values are built as two parallel arrays, which is much faster than an array of
        structs. Numeric, one-hot and multi-hot positions are already ascending unless reordered.
        """
        multi_hot_cols = [block.slots.kind for block in self.multi_hot]
        positions = F.concat(
            F.expr(f"array({', '.join(map(str, self.numbers.values()))})"),
            "_ones",
            *(f"{column}.item" for column in multi_hot_cols),
        )
        values = F.concat(
            _build_feature_array(indexed_df, list(self.numbers)),
            F.expr("array_repeat(1d, size(_ones))"),
            *(f"{column}.amount" for column in multi_hot_cols),
        )
        if self.reordered:
            pairs = F.sort_array(
                F.arrays_zip(positions.alias("position"), values.alias("value"))
            )
            positions = pairs["position"]
            values = pairs["value"]
        vector = _build_sparse_struct(positions, values, self.width)
        input_cols = {
            *self.numeric,
            *self.one_hot,
            *multi_hot_cols,
            *_get_prepacked_fields(indexed_df),
        }
        passthrough_cols = [
            column for column in indexed_df.columns if column not in input_cols
        ]
        one_hot_positions = F.array_remove(
            _build_feature_array(indexed_df, self.one_hot, "int").cast("array<int>"), -1
        )
        features_col = _attach_feature_metadata(
            vector, self.width, {_NAMES_TABLE_KEY: self.path}
        )
        return indexed_df.withColumn("_ones", one_hot_positions).select(
            *passthrough_cols, features_col
        )

    @property
    def _positions(self) -> Encoder:
        return Encoder(self.table.filter(F.isnotnull(VALUE_COL)), {"position": None})


def fit_layout(
    dfs: Sequence[DataFrame],
    *,
    numeric: Sequence[str],
    one_hot: Sequence[str],
    multi_hot: Sequence[MultiHot] = (),
    drop_first: bool = False,
) -> Layout:
    """Fit a layout of numeric, one-hot (`<column>_<value>`) and multi-hot features, in that order.

    Levels are the non-null values in any of `dfs`, sorted by code point. `drop_first` drops
    the first level of each `one_hot` column.
    """
    spark = dfs[0].sparkSession
    ordinal_encoder = fit_codes(_get_category_levels(dfs, one_hot, multi_hot), "int")
    cardinalities = ordinal_encoder.sizes()
    blocks = [(column, f"{column}_", int(drop_first)) for column in one_hot]
    blocks += [(block.slots.kind, block.prefix, 0) for block in multi_hot]
    widths = (
        max(cardinalities.get(column, 0) - num_dropped, 0)
        for column, _, num_dropped in blocks
    )
    *offsets, width = accumulate(widths, initial=len(numeric))
    offsets_df = create_small_df(
        spark,
        [(*block, offset) for block, offset in zip(blocks, offsets, strict=True)],
        f"{NAME_COL} string, prefix string, dropped int, start int",
    )
    levels_df = ordinal_encoder.levels.join(F.broadcast(offsets_df), NAME_COL).filter(
        "code >= dropped"
    )
    levels_df = levels_df.selectExpr(
        "start + code - dropped", f"prefix || {VALUE_COL}", NAME_COL, VALUE_COL
    )

    numeric_positions = {column: position for position, column in enumerate(numeric)}
    numeric_df = create_small_df(
        spark,
        [(pos, col, col, None) for col, pos in numeric_positions.items()],
        _LAYOUT_DDL,
    )
    return Layout(
        spark,
        _written(numeric_df.union(levels_df)),
        width,
        numeric_positions,
        numeric,
        one_hot,
        multi_hot,
    )


def _get_category_levels(
    dfs: Sequence[DataFrame], one_hot: Sequence[str], multi_hot: Sequence[MultiHot]
) -> DataFrame:
    level_dfs = [
        create_small_df(
            dfs[0].sparkSession, [], f"{NAME_COL} string, {VALUE_COL} string"
        )
    ]
    for df in dfs:
        if one_hot_cols := [column for column in one_hot if column in df.columns]:
            level_dfs.append(cells(df, one_hot_cols))
    for block in multi_hot:
        if block.master_list is None:
            source_dfs = [df for df in dfs if block.slots.items[0] in df.columns]
            item_dfs = map(block.slots.cells, source_dfs)
        else:
            item_dfs = [
                cells(
                    block.master_list, block.master_list.columns, pool=block.slots.kind
                )
            ]
        level_dfs += (
            item_df.filter(~F.col(VALUE_COL).isin(*block.skip)) for item_df in item_dfs
        )
    return stack(level_dfs).dropna()


def _written(df: DataFrame) -> str:
    path = new_scratch_path(df.sparkSession)
    df.hint("rebalance").write.parquet(path)
    return path


def build_dense_vector(
    columns: Mapping[str, str],
    into: str = FEATURES_COL,
    routed: Sequence[str] = (),
    source: DataFrame | None = None,
) -> Column:
    """Return a dense vector, with 0 for null. `columns` maps feature names to numeric columns.

    For tree models, features in `routed` keep null and NaN distinct from real values. Each expands
    to three features: low-sentinel imputed, high-sentinel imputed and a missing indicator. At any
    threshold, a split can then send missing rows to either side or isolate them from all others.
    If `routed` is empty, arrays that `prepack_columns` added to `source` replace their columns.
    """
    if source is not None and not routed:
        vector = array_to_vector(_build_feature_array(source, list(columns.values())))
        return _attach_feature_metadata(
            vector, len(columns), {_NAMES_KEY: list(columns)}, into
        )
    feature_exprs = {
        name: f"coalesce(double(`{column}`), 0d)" for name, column in columns.items()
    }
    for name in routed:
        value_expr = f"nanvl(double(`{columns[name]}`), NULL)"
        feature_exprs[name] = f"coalesce({value_expr}, {-_MISSING_SENTINEL})"
        feature_exprs[f"{name} (missing high)"] = (
            f"coalesce({value_expr}, {_MISSING_SENTINEL})"
        )
        feature_exprs[f"{name} (is missing)"] = f"double({value_expr} IS NULL)"
    vector = array_to_vector(F.expr(f"array({', '.join(feature_exprs.values())})"))
    return _attach_feature_metadata(
        vector, len(feature_exprs), {_NAMES_KEY: list(feature_exprs)}, into
    )


def pack_dense(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    routed: Sequence[str] = (),
) -> DataFrame:
    """Replace numeric `columns` with a `build_dense_vector` column, retaining those in `keep`."""
    input_cols = {*columns, *_get_prepacked_fields(df)}
    passthrough_cols = [
        column for column in df.columns if column not in input_cols or column in keep
    ]
    vector = build_dense_vector({col: col for col in columns}, routed=routed, source=df)
    return df.select(*passthrough_cols, vector)


def prepack_columns(
    dim_df: DataFrame, columns: Sequence[str], kind: str = "double"
) -> DataFrame:
    """Add an array of the `columns` present in a dimension, as `double` values or `int` positions.

    Packing after a join copies the whole array, so the columns must not change in between. Spark
    would otherwise join and pack each column separately for every fact row, in a generated method
    that is too large for the JVM to JIT-compile.
    """
    if not (present_cols := [column for column in columns if column in dim_df.columns]):
        return dim_df
    name = f"_{_PREPACKED_KEY}_{len(_get_prepacked_fields(dim_df))}_{present_cols[0]}"
    return dim_df.select(
        "*",
        _build_array_expr(present_cols, kind).alias(
            name, metadata={_PREPACKED_KEY: present_cols}
        ),
    )


def build_sparse_vector(
    positions: Column,
    values: Column,
    names: Sequence[str],
    cardinalities: Mapping[int, int],
) -> Column:
    """Build `features` for `store_matrix` from arrays of ascending positions and their values.

    `cardinalities` maps each position that trees must treat as nominal to its category count.
    """
    nominal = [
        {"idx": position, "num_vals": count}
        for position, count in cardinalities.items()
    ]
    numeric = [
        {"idx": position}
        for position in range(len(names))
        if position not in cardinalities
    ]
    attrs_by_type = {
        kind: attrs
        for kind, attrs in (("nominal", nominal), ("numeric", numeric))
        if attrs
    }
    metadata = {
        "ml_attr": {"num_attrs": len(names), "attrs": attrs_by_type},
        _NAMES_KEY: list(names),
    }
    vector = _build_sparse_struct(positions.cast("array<int>"), values, len(names))
    return vector.alias(FEATURES_COL, metadata=metadata)


def _build_sparse_struct(positions: Column, values: Column, width: int) -> Column:
    header_fields = F.expr("0Y AS type"), F.expr(f"{width} AS size")
    return F.struct(*header_fields, positions.alias("indices"), values.alias("values"))


def _get_prepacked_fields(df: DataFrame) -> dict[str, StructField]:
    return {
        field.name: field for field in df.schema if _PREPACKED_KEY in field.metadata
    }


def _build_array_expr(columns: Sequence[str], kind: str) -> Column:
    elements_sql = ", ".join(
        f"coalesce({kind}(`{column}`), {_NULL_FILL_LITERALS[kind]})"
        for column in columns
    )
    return F.expr(f"array({elements_sql})")


def _build_feature_array(
    df: DataFrame, columns: Sequence[str], kind: str = "double"
) -> Column:
    """Return `columns` as an array with nulls filled, reusing prepacked arrays where possible."""
    segments = _split_array_segments(df, columns, kind) or [
        _build_array_expr(columns, kind)
    ]
    return F.concat(*segments) if len(segments) > 1 else segments[0]


def _split_array_segments(
    df: DataFrame, columns: Sequence[str], kind: str
) -> list[Column]:
    """Split `columns` into prepacked arrays (matched longest first) and new arrays for the gaps."""
    prepacked_fields = sorted(
        _get_prepacked_fields(df).values(),
        key=lambda field: -len(field.metadata[_PREPACKED_KEY]),
    )
    for field in prepacked_fields:
        packed_cols = field.metadata[_PREPACKED_KEY]
        if (
            field.dataType.elementType.simpleString() != kind
            or packed_cols[0] not in columns
        ):
            continue
        start = columns.index(packed_cols[0])
        if list(columns[start : (end := start + len(packed_cols))]) == packed_cols:
            default_array = F.array_repeat(
                F.expr(_NULL_FILL_LITERALS[kind]), len(packed_cols)
            )
            before, after = (
                _split_array_segments(df, cols, kind)
                for cols in (columns[:start], columns[end:])
            )
            return [*before, F.coalesce(f"`{field.name}`", default_array), *after]
    return [_build_array_expr(columns, kind)] if columns else []


def _attach_feature_metadata(
    vector: Column, width: int, names: Mapping, into: str = FEATURES_COL
) -> Column:
    """Attach width and names. Nothing is marked nominal, so trees split ordinal codes by order."""
    return vector.alias(into, metadata={"ml_attr": {"num_attrs": width}, **names})


def is_matrix(df: DataFrame) -> bool:
    """Return whether `df` has a `features` vector of known width."""
    return FEATURES_COL in df.columns and "ml_attr" in df.schema[FEATURES_COL].metadata


def get_num_features(matrix_df: DataFrame) -> int:
    """Return the number of features in a matrix."""
    return matrix_df.schema[FEATURES_COL].metadata["ml_attr"]["num_attrs"]


def get_feature_names_table(matrix_df: DataFrame) -> DataFrame:
    """Return one (`position`, `feature`) row per feature in a matrix."""
    spark = matrix_df.sparkSession
    metadata = matrix_df.schema[FEATURES_COL].metadata
    schema = "position int, feature string"
    if _NAMES_KEY in metadata:
        return create_small_df(spark, enumerate(metadata[_NAMES_KEY]), schema)
    return spark.read.schema(schema).parquet(metadata[_NAMES_TABLE_KEY])


def has_names_table(df: DataFrame) -> bool:
    """Return whether `df` is a matrix whose feature names are stored in a separate table."""
    return (
        FEATURES_COL in df.columns
        and _NAMES_TABLE_KEY in df.schema[FEATURES_COL].metadata
    )


def with_names_table(matrix_df: DataFrame, path: str) -> DataFrame:
    """Point a matrix's metadata to the copy of its feature names table saved at `path`."""
    return matrix_df.withMetadata(
        FEATURES_COL, matrix_df.schema[FEATURES_COL].metadata | {_NAMES_TABLE_KEY: path}
    )


def to_vector_schema(schema: StructType) -> StructType:
    """Return `schema` with its `features` column, if any, typed as a Spark ML vector."""
    return StructType(
        [
            (
                StructField(FEATURES_COL, VectorUDT(), metadata=field.metadata)
                if field.name == FEATURES_COL
                else field
            )
            for field in schema
        ]
    )


def store_matrix(matrix_df: DataFrame) -> DataFrame:
    """Materialize a packed matrix and return it with Spark ML vectors, for reuse across fits.

    Spark SQL cannot build a sparse vector. `Layout.pack` builds the vector's underlying struct
    instead, so reading the table back yields vectors without a Python UDF.
    The table uses Parquet because Spark reads vectors from it in batches, but from ORC one value
    at a time, and every fit scans the matrix several times.
    """
    return materialize(
        matrix_df, to_vector_schema(matrix_df.schema), **MATRIX_WRITE_OPTIONS
    )


def save_matrix(matrix_df: DataFrame, path: str) -> None:
    """Save a packed matrix to a new folder as `store_matrix` does, then save its feature names."""
    matrix_df.write.options(**MATRIX_WRITE_OPTIONS).parquet(f"{path}/rows")
    save_table(get_feature_names_table(matrix_df), f"{path}/feature_names")


def is_saved_matrix(spark: SparkSession, path: str) -> bool:
    """Return whether `save_matrix` finished writing to `path`."""
    return is_saved(spark, f"{path}/feature_names")


def load_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Load a matrix written by `save_matrix`, with Spark ML vectors."""
    schema = to_vector_schema(spark.read.parquet(f"{path}/rows").schema)
    matrix_df = spark.read.schema(schema).parquet(f"{path}/rows")
    return with_names_table(matrix_df, f"{path}/feature_names")


def to_dense(matrix_df: DataFrame) -> DataFrame:
    """Convert the vectors of a stored matrix to dense vectors."""
    dense_col = array_to_vector(vector_to_array(F.col(FEATURES_COL)))
    dense_col = dense_col.alias(
        FEATURES_COL, metadata=matrix_df.schema[FEATURES_COL].metadata
    )
    return matrix_df.select(
        *(
            dense_col if column == FEATURES_COL else column
            for column in matrix_df.columns
        )
    )


def explode_nonzero_cells(
    matrix_df: DataFrame, keep: Sequence[str] = (), vector_col: str = FEATURES_COL
) -> DataFrame:
    """Return one (`position`, `value`) row per nonzero cell, along with the `keep` columns."""
    unwrapped_df = matrix_df.select(
        *keep, _unwrap_vector(matrix_df, vector_col).alias("vector")
    )
    exploded_values = F.posexplode("vector.values").alias("at", VALUE_COL)
    nonzero_df = unwrapped_df.select(*keep, "vector.indices", exploded_values).filter(
        F.col(VALUE_COL) != 0
    )
    return nonzero_df.select(
        *keep, F.coalesce(F.get("indices", "at"), "at").alias("position"), VALUE_COL
    )


def get_vector_arrays(matrix_df: DataFrame) -> tuple[Column, Column]:
    """Return arrays of each row's ascending positions and their values, which may include zeros."""
    vector = _unwrap_vector(matrix_df, FEATURES_COL)
    positions = F.coalesce(
        vector["indices"], F.sequence(F.lit(0), F.size(vector["values"]) - 1)
    )
    return positions, vector["values"]


def get_nonzero_entries(matrix_df: DataFrame) -> Column:
    """Return an array of each row's nonzero (`position`, `value`) entries, sorted by position."""
    positions, values = get_vector_arrays(matrix_df)
    entries = F.arrays_zip(positions.alias("position"), values.alias(VALUE_COL))
    return F.filter(entries, lambda entry: entry[VALUE_COL] != 0)


def matrix_to_long(matrix_df: DataFrame, key: str = "id") -> DataFrame:
    """Return one (`key`, `position`, `feature`, `value`) row per nonzero cell."""
    names_role = DimensionRole(
        "feature", "position", get_feature_names_table(matrix_df)
    )
    long_df = join_dimension_roles(
        explode_nonzero_cells(matrix_df, [key]), [names_role], row_id=key
    )
    return long_df.select(key, "position", "feature", VALUE_COL)


def _unwrap_vector(matrix_df: DataFrame, vector_col: str) -> Column:
    is_udt = isinstance(matrix_df.schema[vector_col].dataType, VectorUDT)
    return F.unwrap_udt(vector_col) if is_udt else F.col(vector_col)
