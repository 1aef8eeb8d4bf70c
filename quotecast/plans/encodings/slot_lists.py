"""Encoding jobs for an assembly's component and spec slots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast import sizing
from quotecast.operators.encoding import (
    Encoder,
    fit_codes,
    fit_count_encoder,
    fit_one_hot_encoder,
)
from quotecast.operators.numbering import add_row_numbers
from quotecast.operators.reshaping import NAME_COL, VALUE_COL, cells, stack
from quotecast.operators.slots import (
    CombineFunction,
    RepeatingGroup,
    last_quantity,
    slot_count,
    total_quantity,
)
from quotecast.plans.quotes import COMPONENT_SLOTS, SPEC_SLOTS
from quotecast.registry import job
from quotecast.sources.schemas import ASSEMBLY_ID
from quotecast.sources.tables import InputTables
from quotecast.workspace import materialize

_SLOTS_BY_TABLE = {"bill_of_materials": COMPONENT_SLOTS, "specs": SPEC_SLOTS}


@job()
def unpivot_slots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unpivot the component and spec slots to long format, with one row per non-empty slot."""
    tables = InputTables(spark, input_dir)
    return stack(
        slots.unpivot(tables[name], ASSEMBLY_ID)
        for name, slots in _SLOTS_BY_TABLE.items()
    )


@job()
def slot_vocabulary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the sorted component and spec vocabularies, with slot and assembly counts per item."""
    tables = InputTables(spark, input_dir)
    slot_counts_df = stack(
        slots.merged(tables[name], ASSEMBLY_ID, slot_count)
        for name, slots in _SLOTS_BY_TABLE.items()
    )
    items_df = slot_counts_df.groupBy("kind", "item").agg(
        F.sum("amount").cast("bigint").alias("n_slots"),
        F.count("*").alias("n_assemblies"),
    )
    indexed_df = add_row_numbers(
        materialize(items_df), ["item"], into="position", within="kind"
    )
    position = F.col("position").cast("int")
    return indexed_df.select("kind", "item", position, "n_slots", "n_assemblies")


@job()
def pooled_frequency_encode(spark: SparkSession, input_dir: str) -> DataFrame:
    """Frequency-encode each component slot using counts pooled across all slots and assemblies.

    Empty slots are treated as one category. `sum_cols` is the sum of an assembly's eight counts.
    """
    bom_df = InputTables(spark, input_dir)["bill_of_materials"]
    encoded_df = COMPONENT_SLOTS.encode(
        bom_df, fit_count_encoder(COMPONENT_SLOTS.cells(bom_df)), ASSEMBLY_ID
    )
    count_columns = [
        F.col(item).alias(f"freq_{slot}")
        for slot, item in enumerate(COMPONENT_SLOTS.items, 1)
    ]
    return encoded_df.select(
        ASSEMBLY_ID, *count_columns, COMPONENT_SLOTS.total().alias("sum_cols")
    )


@job()
def one_hot_per_slot(spark: SparkSession, input_dir: str) -> DataFrame:
    """One-hot encode each slot separately, returning one row per nonzero entry."""
    tables = InputTables(spark, input_dir)
    columns = [item for slots in _SLOTS_BY_TABLE.values() for item in slots.items]
    non_null_df = stack(
        cells(tables[name], slots.items, keep=[ASSEMBLY_ID])
        for name, slots in _SLOTS_BY_TABLE.items()
    ).filter(F.isnotnull(VALUE_COL))
    encoded_df = fit_one_hot_encoder(non_null_df, columns).apply_to_cells(
        non_null_df, row_id=ASSEMBLY_ID
    )
    return encoded_df.select(
        ASSEMBLY_ID, F.concat_ws("_", NAME_COL, VALUE_COL).alias("feature"), "position"
    )


@job()
def multi_hot_weighted(spark: SparkSession, input_dir: str) -> DataFrame:
    """Multi-hot encode each assembly's components, weighted by total quantity across slots."""
    bom_df = InputTables(spark, input_dir)["bill_of_materials"]
    encoder = fit_codes(COMPONENT_SLOTS.cells(bom_df), "int")
    quantities_df = COMPONENT_SLOTS.merged(bom_df, ASSEMBLY_ID, total_quantity)
    encoded_df = encoder.apply(
        quantities_df,
        ["item"],
        name="position",
        pool=COMPONENT_SLOTS.kind,
        row_id=ASSEMBLY_ID,
    )
    return encoded_df.selectExpr(
        ASSEMBLY_ID, "item AS component_id", "position", "amount AS quantity"
    )


@job()
def multi_hot_specs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode each assembly's specs as a sparse count vector over a shared vocabulary."""
    specs_df = InputTables(spark, input_dir)["specs"]
    sparse_df = _build_sparse_rows(
        specs_df, SPEC_SLOTS, fit_codes(SPEC_SLOTS.cells(specs_df), "int"), slot_count
    )
    counts = F.col("entries.amount").cast("array<int>").alias("counts")
    return sparse_df.select(
        ASSEMBLY_ID, "width", F.col("entries.item").alias("positions"), counts
    )


@job()
def pivot_master_list(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot each bill of materials into a sparse quantity vector over the component master list.

    If a component appears in several slots, the last slot's quantity is used. Components missing
    from the master list are ignored.
    """
    tables = InputTables(spark, input_dir)
    master_list_df = cells(
        tables["components"], ["component_id"], pool=COMPONENT_SLOTS.kind
    )
    encoder = fit_codes(master_list_df, "int")
    sparse_df = _build_sparse_rows(
        tables["bill_of_materials"], COMPONENT_SLOTS, encoder, last_quantity
    )
    nonzero_df = sparse_df.withColumn(
        "entries", F.filter("entries", lambda entry: entry["amount"] != 0)
    )
    return nonzero_df.selectExpr(
        ASSEMBLY_ID,
        "width",
        "entries.item AS positions",
        "entries.amount AS quantities",
    )


def _build_sparse_rows(
    df: DataFrame, slots: RepeatingGroup, encoder: Encoder, combine: CombineFunction
) -> DataFrame:
    width = F.lit(encoder.sizes().get(slots.kind, 0)).alias("width")
    null_default_encoder = Encoder(encoder.levels, {"code": None})
    encoded_df = slots.encode(
        sizing.spread(df, ASSEMBLY_ID), null_default_encoder, ASSEMBLY_ID
    )
    return encoded_df.select(
        ASSEMBLY_ID, width, slots.amounts(combine).alias("entries")
    )
