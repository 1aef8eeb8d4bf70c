"""Small synthetic input tables in which nearly every row is an edge case.

They cover nulls in all optional columns, empty and blank strings, strings that differ only in case
or sort differently in UTF-16 and by code point, unmatched join keys, duplicate rows, and one skewed
assembly with over a third of all quotes. The CSV lines are deliberately malformed.
"""

import random
from datetime import date

from quotecast.sources.schemas import BOOSTED_MEMBERS, FOREST_MEMBERS, SHORT_END_FLAGS
from tests.helpers import write_tables

EDGE_CASE_STRINGS = [None, "", " ", "～", "\U0001f527", "it's", 'a"b\\c', "a.b`c"]
ASSEMBLIES = [f"TA-{number:02}" for number in range(40)] + [
    "ta-00",
    "TA-00 ",
    "",
    "\U0001f527",
]
COMPONENTS = ["C-1", "c-1", "C-2", "C-3", "C-4", "007", "9999", *EDGE_CASE_STRINGS]
DATES = [
    None,
    date(2016, 1, 1),
    date(2015, 12, 31),
    date(2012, 2, 29),
    date(2008, 12, 29),
]
NUMBERS = [None, 0.0, 0.5, 1.0, 3.0, -1.0, 9999.0]
COUNTS = [None, 0, 1, 2, 25, -3, 5_000_000_000]
YES_NO_VALUES = [None, "Yes", "YES", "yes ", "No", ""]

QUOTE_HEADER = "tube_assembly_id,supplier,quote_date,quantity,cost"
CSV_FILES = {
    "train_set-1.csv": [
        QUOTE_HEADER,
        'TA-1,"S, ""one""",2015-01-31,+7,-1',
        "TA-1, S ,NA,,.5",
        '"","",2015-01-31,1,1e3',
        "",
        QUOTE_HEADER,
        "TA-1,S,2015-02-29,1,1",
        "TA-1,S,2015-2-1,many,1",
        "TA-1,S,2015-01-31 ,1,1",
        "TA-1,S,2016-02-29,9223372036854775807,1.",
        "TA-1,S,2016-02-29,9223372036854775808,1",
        "TA-1,S,2016-02-29, 1,1",
        "TA-1,S,2016-02-29,1.0,1",
        "TA-1,S,2016-02-29,1,NaN",
        "TA-1,S,2016-02-29,1,1d",
        "TA-1,S,2016-02-29,1,1,",
        " ",
        ",,,,",
        'TA-2,"' + 'long "" text, ' * 20_000 + '",2016-02-29,1,1',
    ],
    "test_set-2.csv": [
        'quantity,"id",remark,tube_assembly_id',
        "1,5,x,TA-1",
        "1,NA,x,TA-1",
    ],
    "test_set-3.csv": ["tube_assembly_id", "TA-1"],
    "test_set-4.csv": ["id,tube_assembly_id"],
    "comp_nut-1.csv": [
        "weight,component_type_id,component_id",
        "0.5,NA,007",
        "heavy,T,C-1",
        "1,T",
    ],
    "comp_other-12.csv": ["component_id,note", 'C-2,"a, b"', ",", "component_id,note"],
    "comp_nut.csv": ["component_id", "C-3"],
}


def write_edge_case_tables(data_dir):
    rng = random.Random(7)
    choice = rng.choice

    def generate_quote():
        return {
            "tube_assembly_id": (
                "TA-00" if rng.random() < 0.4 else choice(ASSEMBLIES[8:])
            ),
            "supplier": choice(
                [
                    "S-1",
                    "S-1",
                    "s-1",
                    "S-1 ",
                    f"S-{rng.randrange(60)}",
                    *EDGE_CASE_STRINGS,
                ]
            ),
            "quote_date": choice(DATES),
            "annual_usage": choice(COUNTS),
            "min_order_quantity": choice(COUNTS),
            "bracket_pricing": choice(YES_NO_VALUES),
            "quantity": choice(COUNTS),
        }

    def generate_assembly_rows(**choices):
        sampled_ids = [
            name for name in ASSEMBLIES if name == "TA-00" or rng.random() < 0.85
        ]
        return [
            {
                "tube_assembly_id": name,
                **{column: choice(values) for column, values in choices.items()},
            }
            for name in sampled_ids
        ]

    def generate_member_predictions(members):
        values = [None, 0.0, -0.2, *(rng.uniform(0.1, 4) for _ in range(30))]
        rows = [
            {
                "row_id": row_id,
                "set_name": name,
                **{member: choice(values) for member in members},
            }
            for name, count in (("train", 620), ("test", 70))
            for row_id in range(2, count)
            if rng.random() < 0.9
        ]
        return [*rows, *rows[::9], {"row_id": 1, "set_name": "train"}]

    end_forms = [None, "NONE", "none", "9999", *["EF-1", "EF-2", "EF-3"] * 3]
    costs = [None, -1.0, 0.0, 0.1, 0.1, *(rng.uniform(1, 90) for _ in range(20))]
    csv_rows = [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for name, lines in CSV_FILES.items()
        for line_no, line in enumerate(lines, 1)
    ]
    prediction_paths = [
        "results/a b.csv",
        "results/run_d.csv",
        "results/old/a.csv",
        "Results/a.csv",
    ]
    return write_tables(
        data_dir,
        train_set=[
            {"row_no": 3 * n + 1, **generate_quote(), "cost": choice(costs)}
            for n in range(203)
        ],
        test_set=[{"id": quote_id, **generate_quote()} for quote_id in range(1, 61)],
        tube=generate_assembly_rows(
            material_id=["SP-1", "SP-2", *EDGE_CASE_STRINGS],
            **dict.fromkeys(("diameter", "wall", "length", "bend_radius"), NUMBERS),
            **dict.fromkeys(("num_bends", "num_boss", "num_bracket", "other"), COUNTS),
            **dict.fromkeys(SHORT_END_FLAGS, (None, "Y", "y", "Y ", "N")),
            end_a=end_forms,
            end_x=end_forms,
        ),
        bill_of_materials=generate_assembly_rows(
            **{
                f"component_id_{slot}": COMPONENTS + [None] * slot**2
                for slot in range(1, 9)
            },
            **{f"quantity_{slot}": NUMBERS for slot in range(1, 9)},
        ),
        specs=generate_assembly_rows(
            **{
                f"spec{n}": ["SP-1", "SP-2", *EDGE_CASE_STRINGS] + [None] * 5 * n
                for n in range(1, 11)
            }
        ),
        tube_end_form=[
            {"end_form_id": end_form_id, "forming": forming}
            for end_form_id, forming in zip(
                ["EF-1", "EF-2", "9999", "EF-3", "EF-4", ""], YES_NO_VALUES, strict=True
            )
        ],
        components=[
            {"component_id": component_id, "name": choice(EDGE_CASE_STRINGS)}
            for component_id in [
                "C-1",
                "C-3",
                "007",
                "9999",
                "unused",
                " ",
                "～",
                "\U0001f527",
            ]
        ],
        comp_families=[
            {
                "component_id": component_id,
                "family": family,
                "component_type_id": type_id,
                "weight": weight,
            }
            for component_id, family, type_id, weight in [
                *[("C-1", "nut", "CPT-1", 0.25)] * 3,
                ("C-2", "other", "CPT-2", 2.0),
                ("C-3", "tee", None, None),
                ("007", "boss", "CPT-1", 0.0),
                (" ", "boss", "CPT-1", 7.0),
                ("9999", "nut", "CPT-1", 5.0),
            ]
        ],
        prediction_files=[
            *(
                {"file_name": "results/whole.csv", "id": n, "cost": 0.0}
                for n in range(1, 61)
            ),
            {"file_name": "results/.csv", "id": 999},
            *(
                {
                    "file_name": choice(prediction_paths),
                    "id": rng.randrange(1, 70),
                    "cost": choice(costs),
                }
                for _ in range(300)
            ),
        ],
        meta_boosted=generate_member_predictions(BOOSTED_MEMBERS),
        meta_forest=generate_member_predictions(FOREST_MEMBERS),
        csv_inbox=csv_rows + csv_rows[::3],
    )
