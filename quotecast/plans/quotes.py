"""Helpers that load quotes and prepare their dimension tables for joining."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecast.functions.flags import nonzero_flag, text_flag
from quotecast.functions.labels import LOG, LabelTransform
from quotecast.operators.joins import (
    DimensionRole,
    left_join_one_to_one,
    join_dimensions,
    join_dimension_roles,
)
from quotecast.operators.reshaping import stack
from quotecast.operators.slots import RepeatingGroup
from quotecast.sources.schemas import (
    ASSEMBLY_ID,
    COMPONENT_IDS,
    COMPONENT_QUANTITIES,
    QUOTE_COLUMNS,
    SHORT_END_FLAGS,
    SPEC_IDS,
)
from quotecast.sources.tables import InputTables

COMPONENT_SLOTS = RepeatingGroup("component", COMPONENT_IDS, COMPONENT_QUANTITIES)
SPEC_SLOTS = RepeatingGroup("spec", SPEC_IDS)

ASSEMBLY_TABLES = ("tube", "bill_of_materials", "specs")

# Maps each tube end to the column that indicates whether it is formed.
FORMING_COLUMNS = {"end_a": "forming_a", "end_x": "forming_x"}
# The tube table and the end form lookup table use different codes for "no end form".
END_FORM_RECODES = {"NONE": "9999"}


def train_quotes(tables: InputTables) -> DataFrame:
    """Return the train quotes, using the negated row number as `id`."""
    return tables["train_set"].select(
        F.negative("row_no").alias("id"), *QUOTE_COLUMNS, "cost"
    )


def get_all_quotes(tables: InputTables) -> DataFrame:
    """Return the union of the train and test quotes. Test quotes have a null cost."""
    return stack([train_quotes(tables), tables["test_set"]])


def get_labelled_quotes(tables: InputTables) -> DataFrame:
    """Return the train quotes whose cost is non-negative, and so usable as a label."""
    return train_quotes(tables).filter("cost >= 0")


def row_no() -> Column:
    """Recover a train quote's row number (arrival order) from its `id`."""
    return F.negative("id").alias("row_no")


def split_by_id_sign(quotes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split quotes into train (negative id) and test (positive id) rows, excluding id 0."""
    return quotes.filter("id < 0"), quotes.filter("id > 0")


def with_label(quotes: DataFrame, transform: LabelTransform = LOG) -> DataFrame:
    """Add a `label` column by applying `transform` to the cost."""
    return quotes.withColumn("label", transform.label(F.col("cost")))


def mask_holdout_costs(quotes: DataFrame, held_out: Column) -> DataFrame:
    """Flag `held_out` rows, set their cost to null and keep the log cost in `truth`."""
    cost = F.col("cost")
    return quotes.withColumns(
        {
            "held_out": held_out,
            "cost": F.when(~held_out, cost),
            "truth": F.when(held_out, LOG.label(cost)),
        }
    )


def with_tube(quotes: DataFrame, tables: InputTables, *columns: str) -> DataFrame:
    """Left join the given tube columns onto the quotes."""
    return join_dimensions(
        quotes, tables["tube"].select(ASSEMBLY_ID, *columns), on=ASSEMBLY_ID
    )


def get_tubes_with_forming(
    tables: InputTables, *, recode: bool = False, how: str = "left"
) -> DataFrame:
    """Return the tubes with a forming flag for each end.

    With `recode`, the end form NONE is first mapped to its key in the lookup table.
    """
    tubes = (
        tables["tube"].replace(END_FORM_RECODES, subset=list(FORMING_COLUMNS))
        if recode
        else tables["tube"]
    )
    roles = [
        DimensionRole(forming_col, end_col, tables["tube_end_form"])
        for end_col, forming_col in FORMING_COLUMNS.items()
    ]
    return join_dimension_roles(tubes, roles, how=how, row_id=ASSEMBLY_ID)


def get_assembly_dimensions(tables: InputTables) -> list[DataFrame]:
    """Return the tube (with forming flags), bill of materials and specs dimensions."""
    return [
        get_tubes_with_forming(tables),
        tables["bill_of_materials"],
        tables["specs"],
    ]


def get_unquoted_rows(tables: InputTables) -> DataFrame:
    """Return the unquoted assemblies and the unused end forms for each tube end, with id 0."""
    dimension_keys = [
        tables[name].select(ASSEMBLY_ID, F.lit(False).alias("quoted"))
        for name in ASSEMBLY_TABLES
    ]
    quote_keys = get_all_quotes(tables).select(ASSEMBLY_ID, F.lit(True).alias("quoted"))
    assemblies = (
        stack([*dimension_keys, quote_keys])
        .groupBy(ASSEMBLY_ID)
        .agg(F.max("quoted").alias("quoted"))
    )
    unmatched_dfs = [
        left_join_one_to_one(
            assemblies.filter("NOT quoted").drop("quoted"),
            *get_assembly_dimensions(tables),
            on=ASSEMBLY_ID
        )
    ]
    for end_col, forming_col in FORMING_COLUMNS.items():
        used_forms = tables["tube"].select(end_col).distinct()
        unmatched_dfs.append(
            tables["tube_end_form"]
            .toDF(end_col, forming_col)
            .join(used_forms, end_col, "left_anti")
        )
    return stack([get_all_quotes(tables).limit(0), *unmatched_dfs]).withColumn(
        "id", F.lit(0).cast("bigint")
    )


def build_quote_flags() -> dict[str, Column]:
    """Return the binary features derived from quote-level columns."""
    return {
        "is_annual_usage": nonzero_flag("annual_usage"),
        "is_min_order_quantity": nonzero_flag("min_order_quantity"),
        "bracket_pricing": text_flag("bracket_pricing", "yes"),
    }


def build_tube_flags() -> dict[str, Column]:
    """Return the binary features indicating which tube ends are short and which are formed."""
    short_end_flags = {column: text_flag(column, "y") for column in SHORT_END_FLAGS}
    return short_end_flags | {
        column: text_flag(column, "yes") for column in FORMING_COLUMNS.values()
    }
