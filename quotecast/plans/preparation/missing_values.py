"""Jobs that profile columns and handle missing values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.operators.cleaning import fill_by_type as fill_nulls_by_type
from quotecast.operators.cleaning import (
    estimate_cardinality,
    null_counts,
    find_sparse_columns,
)
from quotecast.operators.joins import join_dimensions
from quotecast.operators.reshaping import NAME_COL, stack, get_string_columns
from quotecast.plans.quotes import (
    ASSEMBLY_TABLES,
    get_all_quotes,
    get_assembly_dimensions,
)
from quotecast.plans.star import QUOTE_COUNT_COL, Star
from quotecast.registry import job
from quotecast.reporting import report
from quotecast.sources.schemas import (
    ASSEMBLY_ID,
    COMPONENT_IDS,
    COMPONENT_QUANTITIES,
    SPEC_IDS,
)
from quotecast.sources.tables import InputTables

# Sentinel values for a missing material, component (one per slot), quantity and spec.
SENTINELS = {
    "material_id": "SP-Nan",
    **{column: f"C-Nan-{slot}" for slot, column in enumerate(COMPONENT_IDS)},
    **dict.fromkeys(COMPONENT_QUANTITIES, 0.0),
    **dict.fromkeys(SPEC_IDS, "Spec-Nan"),
}


@job()
def null_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the missing values in every column of the enriched quotes."""
    tables = InputTables(spark, input_dir)
    return Star.of(
        get_all_quotes(tables), *get_assembly_dimensions(tables)
    ).null_counts()


@job()
def approx_category_cardinality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the cardinality of every string column across the quotes.

    Use the result to choose between one-hot and ordinal encoding.
    """
    tables = InputTables(spark, input_dir)
    star = Star.of(get_all_quotes(tables), *(tables[name] for name in ASSEMBLY_TABLES))
    quote_cardinality = estimate_cardinality(
        star.quotes, get_string_columns(star.quotes, [ASSEMBLY_ID])
    )
    assembly_cardinality = estimate_cardinality(
        star.assemblies, get_string_columns(star.assemblies), QUOTE_COUNT_COL
    )
    return stack([quote_cardinality, assembly_cardinality])


@job()
def drop_sparse_columns(
    spark: SparkSession,
    input_dir: str,
    *,
    threshold: float = 0.75,
    inclusive: bool = False,
) -> DataFrame:
    """Drop the bill of materials and spec slot columns whose null fraction exceeds `threshold`.

    With `inclusive`, columns exactly at the threshold are dropped too. The remaining columns
    depend on the data, so both pruned tables are returned in long format, one row per cell.
    """
    tables = InputTables(spark, input_dir)
    pruned = []
    for source in ("bill_of_materials", "specs"):
        df = tables[source]
        sparse_cols = find_sparse_columns(
            null_counts(df, df.columns), threshold, inclusive=inclusive
        )
        report("dropped columns", source=source, columns=sparse_cols)
        pruned.append(_unpivot_typed_cells(df.drop(*sparse_cols), source))
    return stack(pruned)


def _unpivot_typed_cells(df: DataFrame, source: str) -> DataFrame:
    string_cols = get_string_columns(df)
    cell_exprs = [
        (
            f"struct('{name}', {name}, null)"
            if name in string_cols
            else f"struct('{name}', null, {name})"
        )
        for name in df.columns
        if name != ASSEMBLY_ID
    ]
    cell_type = f"struct<{NAME_COL}: string, text_value: string, number_value: double>"
    cell_array = F.array(*(F.expr(expr).cast(cell_type) for expr in cell_exprs)).cast(
        f"array<{cell_type}>"
    )
    return df.select(F.lit(source).alias("source"), ASSEMBLY_ID, F.inline(cell_array))


@job()
def fill_by_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join quotes to tubes and fill nulls: a space for strings, 0 for numbers except `cost`."""
    tables = InputTables(spark, input_dir)
    joined = join_dimensions(get_all_quotes(tables), tables["tube"], on=ASSEMBLY_ID)
    return fill_nulls_by_type(joined, keep=["cost"])


@job()
def fill_sentinels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fill missing materials, components and specs with sentinels that act as separate categories.

    Only assemblies with a tube, a bill of materials and specs are included.
    """
    tables = InputTables(spark, input_dir)
    materials = tables["tube"].select(ASSEMBLY_ID, "material_id")
    with_bom = materials.join(tables["bill_of_materials"], ASSEMBLY_ID)
    return with_bom.join(tables["specs"], ASSEMBLY_ID).fillna(SENTINELS)
