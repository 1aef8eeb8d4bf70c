"""Input table schemas: column names and their Spark SQL types."""

from collections.abc import Mapping

ASSEMBLY_ID = "tube_assembly_id"

COMPONENT_IDS = tuple(f"component_id_{slot}" for slot in range(1, 9))
COMPONENT_QUANTITIES = tuple(f"quantity_{slot}" for slot in range(1, 9))
SPEC_IDS = tuple(f"spec{slot}" for slot in range(1, 11))
SHORT_END_FLAGS = ("end_a_1x", "end_a_2x", "end_x_1x", "end_x_2x")

BOOSTED_MEMBERS = ("onehot_1", "onehot_2", "onehot_3", "label_1", "label_2", "label_3")
FOREST_MEMBERS = ("forest_1", "forest_2", "extra_1", "extra_2")

# Matches the name of a delivered component family file and captures the family.
DELIVERED_FAMILY_PATTERN = r"\Acomp_(.+)-[0-9]+\.csv\z"

QUOTE_COLUMNS = {
    ASSEMBLY_ID: "string",
    "supplier": "string",
    "quote_date": "date",
    "annual_usage": "bigint",
    "min_order_quantity": "bigint",
    "bracket_pricing": "string",
    "quantity": "bigint",
}
_STORED_QUOTE_COLUMNS = {"row_id": "bigint", "set_name": "string"}

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "train_set": {"row_no": "bigint", **QUOTE_COLUMNS, "cost": "double"},
    "test_set": {"id": "bigint", **QUOTE_COLUMNS},
    "tube": {
        ASSEMBLY_ID: "string",
        "material_id": "string",
        "diameter": "double",
        "wall": "double",
        "length": "double",
        "num_bends": "bigint",
        "bend_radius": "double",
        **dict.fromkeys(SHORT_END_FLAGS, "string"),
        "end_a": "string",
        "end_x": "string",
        "num_boss": "bigint",
        "num_bracket": "bigint",
        "other": "bigint",
    },
    "bill_of_materials": {
        ASSEMBLY_ID: "string",
        **{
            name: dtype
            for id_col, quantity_col in zip(
                COMPONENT_IDS, COMPONENT_QUANTITIES, strict=True
            )
            for name, dtype in ((id_col, "string"), (quantity_col, "double"))
        },
    },
    "specs": {ASSEMBLY_ID: "string", **dict.fromkeys(SPEC_IDS, "string")},
    "tube_end_form": {"end_form_id": "string", "forming": "string"},
    "components": {"component_id": "string", "name": "string"},
    "comp_families": {
        "component_id": "string",
        "family": "string",
        "component_type_id": "string",
        "weight": "double",
    },
    "prediction_files": {"file_name": "string", "id": "bigint", "cost": "double"},
    "meta_boosted": {
        **_STORED_QUOTE_COLUMNS,
        **dict.fromkeys(BOOSTED_MEMBERS, "double"),
    },
    "meta_forest": {**_STORED_QUOTE_COLUMNS, **dict.fromkeys(FOREST_MEMBERS, "double")},
    "csv_inbox": {"file_name": "string", "line_no": "bigint", "line_text": "string"},
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark's readers."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {dtype}" for name, dtype in columns.items()
    )
