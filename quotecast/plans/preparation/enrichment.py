"""Jobs that union the train and test quotes and join them to their dimension tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.operators.joins import left_join_one_to_one, join_dimensions
from quotecast.operators.numbering import add_row_numbers
from quotecast.operators.reshaping import stack
from quotecast.plans.components import (
    build_component_catalogue,
    report_missing_weights,
    compute_bom_weights,
)
from quotecast.plans.quotes import (
    ASSEMBLY_TABLES,
    FORMING_COLUMNS,
    get_all_quotes,
    get_assembly_dimensions,
    split_by_id_sign,
    get_tubes_with_forming,
    get_unquoted_rows,
)
from quotecast.registry import job
from quotecast.reporting import report
from quotecast.sources.schemas import ASSEMBLY_ID, QUOTE_COLUMNS, TABLE_SCHEMAS
from quotecast.sources.tables import InputTables

ENRICHED_COLUMNS = (
    "id",
    *QUOTE_COLUMNS,
    "cost",
    *(
        column
        for table in ASSEMBLY_TABLES
        for column in TABLE_SCHEMAS[table]
        if column != ASSEMBLY_ID
    ),
    *FORMING_COLUMNS.values(),
)


@job()
def union_signed_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union the train and test quotes, assigning train quotes ids -1 to -n in arrival order.

    The sign of `id` identifies the source set; `split_train_test` reverses the union.
    """
    tables = InputTables(spark, input_dir)
    numbered = add_row_numbers(tables["train_set"], ["row_no"], into="id")
    quotes = stack([numbered.withColumn("id", -1 - F.col("id")), tables["test_set"]])
    is_train = (F.col("id") < 0).alias("is_train")
    return quotes.select("id", "row_no", is_train, *QUOTE_COLUMNS, "cost")


def split_train_test(quotes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of `union_signed_ids` back into the original train and test tables."""
    train, test = split_by_id_sign(quotes)
    return train.select(*TABLE_SCHEMAS["train_set"]), test.select(
        *TABLE_SCHEMAS["test_set"]
    )


@job()
def join_star_left(spark: SparkSession, input_dir: str) -> DataFrame:
    """Left join every quote to its tube, bill of materials, specs and end forms."""
    tables = InputTables(spark, input_dir)
    enriched = join_dimensions(
        get_all_quotes(tables),
        *get_assembly_dimensions(tables),
        on=ASSEMBLY_ID,
        spread=True,
    )
    return enriched.select(*ENRICHED_COLUMNS)


@job()
def join_star_inner(spark: SparkSession, input_dir: str) -> DataFrame:
    """Inner join the quotes to all dimensions and report how many quotes are dropped.

    The end form NONE is first recoded to 9999, its key in the end form lookup table.
    """
    tables = InputTables(spark, input_dir)
    quotes = get_all_quotes(tables)
    tubes = get_tubes_with_forming(tables, recode=True, how="inner")
    dimensions = [tubes, tables["bill_of_materials"], tables["specs"]]
    report("inner lookups", dropped=_count_unmatched_quotes(quotes, dimensions))
    matched = join_dimensions(
        quotes, *dimensions, on=ASSEMBLY_ID, how="inner", spread=True
    )
    return matched.select(*ENRICHED_COLUMNS)


def _count_unmatched_quotes(quotes: DataFrame, dimensions: list[DataFrame]) -> int:
    """Count quotes unmatched in at least one dimension, using one aggregation on the join key."""
    dimension_keys = (
        table.select(ASSEMBLY_ID, F.lit(1).alias("found")) for table in dimensions
    )
    by_assembly = stack([quotes.select(ASSEMBLY_ID, "id"), *dimension_keys]).groupBy(
        ASSEMBLY_ID
    )
    unmatched_counts = by_assembly.agg(
        F.when(F.count("found") < len(dimensions), F.count("id")).alias("quotes")
    )
    return unmatched_counts.agg(F.sum("quotes")).first()[0] or 0


@job()
def join_full_outer(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich every quote, and append unquoted assemblies and unused end forms with id 0.

    A full outer join cannot be broadcast or salted, so this unions a left join with the
    unmatched dimension rows.
    """
    unquoted = get_unquoted_rows(InputTables(spark, input_dir))
    return stack([join_star_left(spark, input_dir), unquoted])


@job()
def join_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count matched and unmatched quotes and assemblies for each quote set and join target.

    The targets are the three assembly tables and the other quote set. A single aggregation over
    all join keys replaces a semi join and an anti join for each of the eight pairs.
    """
    tables = InputTables(spark, input_dir)
    sources = ("train_set", "test_set", *ASSEMBLY_TABLES)
    join_keys = stack(
        tables[name].select(ASSEMBLY_ID, F.lit(1).alias(name)) for name in sources
    )
    rows_per_table = join_keys.groupBy(ASSEMBLY_ID).agg(
        *(F.count(name).alias(name) for name in sources)
    )

    def build_coverage_expr(set_name: str, target: str, target_table: str) -> str:
        source_table = f"{set_name}_set"
        return f"""struct(
            '{set_name}' AS set_name,
            '{target}' AS target,
            coalesce(sum({source_table}) FILTER (WHERE {target_table} > 0), 0) AS matched_quotes,
            coalesce(sum({source_table}) FILTER (WHERE {target_table} = 0), 0) AS unmatched_quotes,
            count_if({source_table} > 0 AND {target_table} > 0) AS matched_assemblies,
            count_if({source_table} > 0 AND {target_table} = 0) AS unmatched_assemblies
        )"""

    coverage_exprs = []
    for set_name, other_set in (("train", "test_set"), ("test", "train_set")):
        coverage_exprs += [
            build_coverage_expr(set_name, name, name) for name in ASSEMBLY_TABLES
        ]
        coverage_exprs.append(build_coverage_expr(set_name, "other_set", other_set))
    return rows_per_table.selectExpr(f"inline(array({', '.join(coverage_exprs)}))")


@job()
def component_catalogue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union the component families into one catalogue of types, weights and names.

    Missing weights are reported and filled with 0.
    """
    tables = InputTables(spark, input_dir)
    report_missing_weights(tables)
    return left_join_one_to_one(
        build_component_catalogue(tables).fillna({"weight": 0}),
        tables["components"],
        on="component_id",
    )


@job()
def bom_weight_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum the component weights per assembly and count the slots with no weight."""
    bom_weights = compute_bom_weights(InputTables(spark, input_dir), with_counts=True)
    return bom_weights.select(ASSEMBLY_ID, "weight", "n_slots", "n_unweighed")
