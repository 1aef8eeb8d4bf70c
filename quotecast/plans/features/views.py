"""Feature views used for model training.

Narrow views return one numeric column per feature, which `dense_matrix` assembles into a vector.
Wide views return a sparse feature matrix directly. All views preserve `PASSTHROUGH_COLUMNS`.
With `to_pack`, a narrow view also includes each assembly's numeric features as one array, which
speeds up packing.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast import sizing
from quotecast.functions.dates import calendar_fields
from quotecast.functions.geometry import VOLUMES, ratio_features, volume_features
from quotecast.operators.cleaning import BLANK, fill_by_type, find_sparse_columns
from quotecast.operators.encoding import Encoder, fit_codes, fit_count_encoder
from quotecast.operators.joins import join_dimensions
from quotecast.operators.matrix import (
    FEATURES_COL,
    Layout,
    MultiHot,
    build_dense_vector,
    fit_layout,
    prepack_columns,
    pack_dense,
    store_matrix,
)
from quotecast.operators.reshaping import (
    NAME_COL,
    VALUE_COL,
    cells,
    get_numeric_columns,
    stack,
    get_string_columns,
)
from quotecast.operators.slots import last_quantity, presence, total_quantity
from quotecast.operators.target_encoding import fit_spreads
from quotecast.plans.components import compute_bom_weights
from quotecast.plans.quotes import (
    ASSEMBLY_TABLES,
    COMPONENT_SLOTS,
    FORMING_COLUMNS,
    SPEC_SLOTS,
    get_assembly_dimensions,
    build_quote_flags,
    build_tube_flags,
    get_tubes_with_forming,
    get_unquoted_rows,
    with_tube,
)
from quotecast.plans.star import PASSTHROUGH_COLUMNS, QUOTE_COUNT_COL, Star
from quotecast.reporting import report
from quotecast.sources.feature_tables import load_or_build_matrix
from quotecast.sources.schemas import ASSEMBLY_ID
from quotecast.sources.tables import InputTables

BASIC_FEATURES = ("quantity", "min_order_quantity", "diameter", "length", "num_bends")

MONTH_FIELDS = ("year", "month", "cum_month")
DAY_FIELDS = ("year", "month", "day", "dayofyear", "dayofweek")
DESIGN_DATE_FIELDS = (
    "year",
    "quarter",
    "month",
    "week",
    "day",
    "dayofyear",
    "dayofweek",
)
ALL_DATE_FIELDS = (
    "year",
    "quarter",
    "month",
    "cum_month",
    "week",
    "day",
    "dayofyear",
    "dayofweek",
)

LABEL_VIEW = "label_view"
COMPONENT_AMOUNTS = MultiHot("comp_", COMPONENT_SLOTS, total_quantity, skip=[BLANK])

# Dimension tables read by `build_main_star`.
_MAIN_TABLES = ("tube", "tube_end_form", "bill_of_materials", "comp_families")

# Ratio features and the features they replace.
_VIEW_RATIOS = ("dsq", "wtqty", "length_quant")
_REPLACED_BY_RATIOS = ("month", "volume_full")


def dense_matrix(view: DataFrame) -> DataFrame:
    """Assemble all numeric feature columns of a narrow view into a dense vector."""
    return pack_dense(view, get_numeric_columns(view, PASSTHROUGH_COLUMNS))


def build_main_star(quotes: DataFrame, tables: InputTables) -> Star:
    """Build the star schema for both main views: tube, bill of materials, month, volumes and weight."""
    star = Star.of(quotes, get_tubes_with_forming(tables), compute_bom_weights(tables))
    return star.cleaned(MONTH_FIELDS, VOLUMES)


def label_view(
    star: Star, *, with_ratios: bool = False, to_pack: bool = False
) -> DataFrame:
    """Return the narrow main view, with categories label-encoded in sorted order."""
    encoded = star.encoded(fit_codes(star.category_cells(), "int"))
    df = (encoded.gathered() if to_pack else encoded).joined()
    return _replace_with_ratios(df) if with_ratios else df


def build_one_hot_view(star: Star, *, with_ratios: bool = False) -> DataFrame:
    """Return the wide main view, with one-hot encoded categories and per-component quantities."""
    numeric_cols = star.numbers
    if with_ratios:
        numeric_cols = [
            name for name in numeric_cols if name not in _REPLACED_BY_RATIOS
        ] + [*_VIEW_RATIOS]
    layout = _fit_one_hot_layout(star, numeric_cols, star.sides)
    df = star.each(layout.index).gathered_for(layout).joined()
    return layout.pack(_replace_with_ratios(df) if with_ratios else df)


def _fit_one_hot_layout(
    star: Star, numeric_cols: Sequence[str], level_dfs: Sequence[DataFrame]
) -> Layout:
    return fit_layout(
        level_dfs,
        numeric=numeric_cols,
        one_hot=[
            column for column in star.categories if column not in COMPONENT_SLOTS.items
        ],
        multi_hot=[COMPONENT_AMOUNTS],
        drop_first=True,
    )


def build_label_matrix(quotes: DataFrame, tables: InputTables) -> DataFrame:
    """Return the label-encoded view as a materialized feature matrix."""
    return store_matrix(
        dense_matrix(label_view(build_main_star(quotes, tables), to_pack=True))
    )


def build_one_hot_matrix(quotes: DataFrame, tables: InputTables) -> DataFrame:
    """Return the one-hot view as a materialized feature matrix."""
    return store_matrix(build_one_hot_view(build_main_star(quotes, tables)))


@dataclass(frozen=True)
class MainViews:
    """Fitted one-hot `layout`, label encoder (`codes`) and ordered label-view feature `names`."""

    layout: Layout
    codes: Encoder
    names: Sequence[str]

    @classmethod
    def fit(cls, star: Star) -> "MainViews":
        """Fit both views on the output of `build_main_star`, scanning its categories only once."""
        encoder = fit_codes(star.category_cells(), "int")
        levels = (
            F.when(F.col(NAME_COL) == c, F.col(VALUE_COL)).alias(c)
            for c in star.categories
        )
        layout = _fit_one_hot_layout(
            star, star.numbers, [encoder.levels.select(*levels)]
        )
        features = {*star.numbers, *star.categories}
        names = [name for df in star.sides for name in df.columns if name in features]
        return cls(layout, encoder, names)

    def matrix(self, star: Star) -> DataFrame:
        """Return both views of the main star schema as one materialized feature matrix."""
        return store_matrix(self.packed(star))

    def packed(self, star: Star) -> DataFrame:
        """Return both views of the main star schema, joining quotes to assemblies only once."""

        def encode(side_df: DataFrame, key: str) -> DataFrame:
            encoded_df = self.codes.apply(
                side_df, get_string_columns(side_df, PASSTHROUGH_COLUMNS), row_id=key
            )
            return self.layout.index(encoded_df, key)

        code_cols = {name: f"code_{name}" for name in star.categories}
        feature_cols = {name: code_cols.get(name, name) for name in self.names}
        df = (
            star.each(encode)
            .gathered([*feature_cols.values()])
            .gathered_for(self.layout)
            .joined()
        )
        df = df.select("*", build_dense_vector(feature_cols, LABEL_VIEW, source=df))
        return self.layout.pack(df.drop(*code_cols.values()))


def build_main_matrix(
    quotes: DataFrame, tables: InputTables, cache_dir: str | None = None
) -> DataFrame:
    """Return a materialized one-hot feature matrix that also contains the label-encoded view.

    Use `as_label_view` to switch to the latter. If `cache_dir` is set, the matrix is saved there
    and reused by later runs on the same input rows.
    """

    def build() -> DataFrame:
        star = build_main_star(quotes, tables)
        return MainViews.fit(star).packed(star)

    if cache_dir is None:
        return store_matrix(build())
    return load_or_build_matrix(
        tables.spark,
        cache_dir,
        [quotes, *(tables[name] for name in _MAIN_TABLES)],
        build,
    )


def as_label_view(matrix: DataFrame) -> DataFrame:
    """Switch a main matrix's `features` to the label-encoded view, keeping any added columns."""
    return matrix.drop(FEATURES_COL).withColumnRenamed(LABEL_VIEW, FEATURES_COL)


def _replace_with_ratios(df: DataFrame) -> DataFrame:
    return (
        df.withColumns(ratio_features(_VIEW_RATIOS))
        .fillna(0, _VIEW_RATIOS)
        .drop(*_REPLACED_BY_RATIOS)
    )


def _add_quote_flags(quotes: DataFrame) -> DataFrame:
    derived_cols = build_quote_flags() | calendar_fields("quote_date", DAY_FIELDS)
    return quotes.withColumns(derived_cols).drop("quote_date")


def _get_tubes_with_flags(tables: InputTables) -> DataFrame:
    """Return tubes with both end forms known, converting yes/no strings to flags."""
    tubes = get_tubes_with_forming(tables, recode=True, how="inner")
    return tubes.withColumns(build_tube_flags() | volume_features(["volume"])).drop(
        *FORMING_COLUMNS
    )


def build_frequency_view(
    quotes: DataFrame, tables: InputTables, *, to_pack: bool = False
) -> DataFrame:
    """Return a narrow, count-encoded view of the quotes that match every dimension table.

    Suppliers are counted over all quotes and materials over all quotes with a tube. Components and
    specs are counted over all slots of their respective tables.
    """
    bom = tables["bill_of_materials"]
    specs = tables["specs"]
    quoted_tubes = quotes.groupBy(ASSEMBLY_ID).count().join(tables["tube"], ASSEMBLY_ID)
    category_dfs = [
        cells(quotes, ["supplier"]),
        cells(quoted_tubes, ["material_id"], keep=["count"]),
        COMPONENT_SLOTS.cells(bom),
        SPEC_SLOTS.cells(specs),
    ]
    encoder = fit_count_encoder(stack(category_dfs), weight="count")
    tubes = _get_tubes_with_flags(tables)
    dimensions = [
        encoder.apply(tubes, ["material_id"], name="{column}", row_id=ASSEMBLY_ID)
    ]
    for table, slots in ((bom, COMPONENT_SLOTS), (specs, SPEC_SLOTS)):
        encoded_df = slots.encode(table, encoder, ASSEMBLY_ID)
        dimensions.append(encoded_df.withColumn(f"{slots.kind}_sum", slots.total()))
    if to_pack:
        dimensions = [
            prepack_columns(df, get_numeric_columns(df, PASSTHROUGH_COLUMNS))
            for df in dimensions
        ]
    facts = encoder.apply(_add_quote_flags(quotes), ["supplier"], name="{column}")
    return join_dimensions(facts, *dimensions, on=ASSEMBLY_ID, how="inner", spread=True)


def build_master_list_view(quotes: DataFrame, tables: InputTables) -> DataFrame:
    """Return a wide view of the quotes that match every dimension table.

    The view has one feature per supplier, material, spec and master-list component.
    """
    facts = _add_quote_flags(quotes)
    tubes = _get_tubes_with_flags(tables)
    bom = tables["bill_of_materials"]
    specs = tables["specs"]
    component_ids = tables["components"].select("component_id")
    layout = fit_layout(
        [quotes, tables["tube"], specs],
        numeric=get_numeric_columns(facts, PASSTHROUGH_COLUMNS)
        + get_numeric_columns(tubes),
        one_hot=["supplier", "material_id"],
        multi_hot=[
            MultiHot("spec_", SPEC_SLOTS, presence),
            MultiHot(
                "comp_", COMPONENT_SLOTS, last_quantity, master_list=component_ids
            ),
        ],
    )
    dimensions = [
        layout.index(table, ASSEMBLY_ID).drop(*COMPONENT_SLOTS.quantities)
        for table in (tubes, bom, specs)
    ]
    df = join_dimensions(
        layout.index(facts), *dimensions, on=ASSEMBLY_ID, how="inner", spread=True
    )
    return layout.pack(df)


def build_basic_view(quotes: DataFrame, tables: InputTables) -> DataFrame:
    """Return the five basic features as both columns and a vector, so any learner can use them."""
    df = with_tube(quotes, tables, "diameter", "length", "num_bends")
    return pack_dense(df, BASIC_FEATURES, keep=BASIC_FEATURES)


def build_quote_only_view(quotes: DataFrame) -> DataFrame:
    """Return a narrow view of the quote columns, without joining any dimension table."""
    categorical_cols = ["supplier", "bracket_pricing"]
    encoder = fit_codes(cells(quotes, categorical_cols), "int")
    df = sizing.spread(quotes, "id").withColumns(
        calendar_fields("quote_date", DAY_FIELDS)
    )
    return encoder.apply(df.drop("quote_date"), categorical_cols, name="{column}")


def build_tube_only_view(quotes: DataFrame, tables: InputTables) -> DataFrame:
    """Return a wide view of quotes with a matching tube, excluding date, components and specs."""
    facts = quotes.withColumns(build_quote_flags()).drop("quote_date")
    tubes = tables["tube"].withColumns(volume_features(["volume"]))
    tubes = tubes.select(ASSEMBLY_ID, "material_id", *get_numeric_columns(tubes))
    layout = fit_layout(
        [quotes, tubes],
        numeric=get_numeric_columns(facts, PASSTHROUGH_COLUMNS)
        + get_numeric_columns(tubes),
        one_hot=["supplier", "material_id"],
    )
    return layout.pack(
        layout.index(
            join_dimensions(facts, tubes, on=ASSEMBLY_ID, how="inner", spread=True)
        )
    )


def build_per_slot_view(quotes: DataFrame, tables: InputTables) -> DataFrame:
    """Return a wide view that one-hot encodes each string column and slot separately."""
    star = Star.of(quotes, *(tables[name] for name in ASSEMBLY_TABLES))
    star = star.cleaned(("year", "month", "iso_week"), ()).drop(QUOTE_COUNT_COL)
    layout = fit_layout(star.sides, numeric=star.numbers, one_hot=star.categories)
    return layout.pack(star.each(layout.index).gathered_for(layout).joined())


def build_all_levels_view(quotes: DataFrame, tables: InputTables) -> DataFrame:
    """Return a design matrix whose levels also cover unquoted assemblies and unused end forms."""
    unquoted_df = fill_by_type(get_unquoted_rows(tables))
    return _build_design_matrix(
        Star.of(quotes, *get_assembly_dimensions(tables)), more_levels=[unquoted_df]
    )


def build_pruned_view(
    quotes: DataFrame, tables: InputTables, threshold: float
) -> tuple[DataFrame, list[str]]:
    """Return a design matrix and the columns dropped for a null fraction of at least `threshold`."""
    star = Star.of(quotes, *get_assembly_dimensions(tables)).stored()
    sparse_cols = find_sparse_columns(star.null_counts(), threshold, inclusive=True)
    dropped_cols = [
        column
        for column in sparse_cols
        if column not in (*PASSTHROUGH_COLUMNS, "quote_date")
    ]
    report("dropped columns", columns=dropped_cols)
    return _build_design_matrix(star, without=dropped_cols), dropped_cols


def _build_design_matrix(
    star: Star, *, without: Sequence[str] = (), more_levels: Sequence[DataFrame] = ()
) -> DataFrame:
    """Assemble an intercept, numeric features and one-hot categories with the first level dropped.

    Tube measurements excluded by `without` are treated as 0 when computing the volume.
    """
    zero_cols = {
        column: F.lit(0.0)
        for column in ("diameter", "wall", "length")
        if column in without
    }
    star = replace(star, assemblies=star.assemblies.withColumns(zero_cols))
    star = star.cleaned(DESIGN_DATE_FIELDS, ["volume"]).drop(QUOTE_COUNT_COL, *without)
    layout = fit_layout(
        [*star.sides, *more_levels],
        numeric=["intercept", *star.numbers],
        one_hot=star.categories,
        drop_first=True,
    )
    df = star.each(layout.index).gathered_for(layout).joined()
    return layout.pack(df.withColumn("intercept", F.lit(1)))


def build_target_encoded_view(
    quotes: DataFrame,
    tables: InputTables,
    fit_encoder: Callable[[DataFrame, Sequence[str], str], Encoder],
    name: str = "{field}_{column}",
    *,
    to_pack: bool = False,
) -> DataFrame:
    """Return a narrow view with all categorical columns target-encoded using cost statistics.

    `fit_encoder` fits the target encoder, and `name` is the template for its output column names.
    """
    star = Star.of(
        quotes,
        get_tubes_with_forming(tables),
        compute_bom_weights(tables),
        tables["specs"],
    )
    star = star.cleaned(ALL_DATE_FIELDS, VOLUMES)
    encoded = star.encoded(fit_encoder(star.joined(), star.categories, "cost"), name)
    return (encoded.gathered() if to_pack else encoded).joined()


def build_unimputed_view(quotes: DataFrame, tables: InputTables) -> DataFrame:
    """Return a narrow, target-encoded view without imputing numeric values.

    Null and unmatched inputs stay null, as does the standard deviation of a category with one cost.
    """
    facts = quotes.withColumns(calendar_fields("quote_date", ("year", "month"))).drop(
        "quote_date"
    )
    star = Star.of(facts, *get_assembly_dimensions(tables))
    star = star.each(
        lambda df, _: df.fillna(BLANK, get_string_columns(df, PASSTHROUGH_COLUMNS))
    ).stored()
    encoder = fit_spreads(star.joined(), star.categories, "cost")
    return star.drop(QUOTE_COUNT_COL).encoded(encoder, "{field}_{column}").joined()
