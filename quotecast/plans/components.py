"""The component catalogue and bill of materials (BOM) weights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.operators.joins import DimensionRole, join_dimension_roles
from quotecast.reporting import report
from quotecast.sources.schemas import (
    ASSEMBLY_ID,
    COMPONENT_IDS,
    COMPONENT_QUANTITIES,
    TABLE_SCHEMAS,
    to_ddl,
)
from quotecast.sources.tables import InputTables
from quotecast.workspace import create_small_df

# Type assigned to components in the "other" family.
UNKNOWN_COMPONENT_TYPE = "CPT-9999"
# Placeholder catalogue row for unidentified components: (id, family, type, weight).
PLACEHOLDER_COMPONENT = ("9999", None, UNKNOWN_COMPONENT_TYPE, 0.000001)


def build_component_catalogue(tables: InputTables) -> DataFrame:
    """Return deduplicated components of all families plus the placeholder. Weights may be null."""
    components_df = (
        tables["comp_families"]
        .filter(F.col("component_id") != PLACEHOLDER_COMPONENT[0])
        .distinct()
    )
    component_type = F.when(
        F.col("family") == "other", UNKNOWN_COMPONENT_TYPE
    ).otherwise(F.col("component_type_id"))
    placeholder_df = create_small_df(
        tables.spark, [PLACEHOLDER_COMPONENT], to_ddl(TABLE_SCHEMAS["comp_families"])
    )
    return components_df.withColumn("component_type_id", component_type).unionByName(
        placeholder_df
    )


def report_missing_weights(tables: InputTables) -> None:
    """Report how many catalogue components have no weight."""
    report(
        "missing weights",
        components=build_component_catalogue(tables).filter("weight IS NULL").count(),
    )


def compute_bom_weights(tables: InputTables, *, with_counts: bool = False) -> DataFrame:
    """Return the bills of materials with `weight`, the sum of quantity times component weight.

    Missing quantities and weights contribute 0. `with_counts` also adds `n_slots`, the number of
    non-empty slots, and `n_unweighed`, the number of those with no known weight. Weights are summed
    within each row to avoid shuffling the BOM table.
    """
    bom_df = tables["bill_of_materials"]
    weights_df = build_component_catalogue(tables).select("component_id", "weight")
    roles = [
        DimensionRole(f"weight_of_{item}", item, weights_df) for item in COMPONENT_IDS
    ]
    slots = list(zip(COMPONENT_IDS, COMPONENT_QUANTITIES, strict=True))

    def sum_over_slots(template: str, alias: str) -> str:
        terms = (
            template.format(item=item, quantity=quantity) for item, quantity in slots
        )
        return f"{' + '.join(terms)} AS {alias}"

    sum_exprs = [
        sum_over_slots("coalesce({quantity} * weight_of_{item}, 0d)", "weight")
    ]
    if with_counts:
        sum_exprs += [
            sum_over_slots("int({item} IS NOT NULL)", "n_slots"),
            sum_over_slots(
                "int({item} IS NOT NULL AND weight_of_{item} IS NULL)", "n_unweighed"
            ),
        ]
    return join_dimension_roles(bom_df, roles, row_id=ASSEMBLY_ID).selectExpr(
        *bom_df.columns, *sum_exprs
    )
