"""Fill-in-the-middle (FIM) transformation for autoregressive models (Bavarian et al., 2022).

Each text is split at two token boundaries and its middle is moved to the end, with a sentinel
before each part. Split points are looked up in the text's learned boundary index. No shuffle is
needed, and with a saved index, later epochs run without any Python UDFs.
"""

from dataclasses import astuple, dataclass
from functools import reduce
from itertools import permutations, product
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecast.llm.corpus import nest_input_columns, text_or_empty, unnest_input_columns
from quotecast.llm.rank_index import (
    build_boundary_index,
    exact_offset,
    token_count,
    validate_index,
)
from quotecast.llm.shipping import ship_library

PLAIN = "plain"
# The order of the parts in each FIM format.
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}


@dataclass(frozen=True)
class Sentinels:
    """The tokens preceding each part. None may contain or overlap another, or overlap itself."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        has_nested = any(inner in outer for inner, outer in permutations(tokens, 2))
        suffixes = (token[start:] for token in tokens for start in range(1, len(token)))
        if has_nested or any(
            token.startswith(suffix) for suffix, token in product(suffixes, tokens)
        ):
            raise ValueError(
                "sentinels that overlap could not be told from the text around them"
            )


def apply_fill_in_middle(
    docs: DataFrame,
    *,
    percent: int = 50,
    spm_percent: int = 80,
    sentinels: Sentinels = Sentinels(),
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    index_col: str | None = None,
) -> DataFrame:
    """Add `n` (token count), `form`, `prefix_chars`, `middle_chars` and the transformed `output`.

    About `percent` percent of documents are transformed: `spm_percent` of those suffix-first
    (`spm`) and the rest prefix-first (`psm`). Any of the n + 1 token boundaries can be a split
    point, and equal split points give an empty middle. The four random draws are the first four
    32-bit words of the SHA-256 of `<seed>:<id>`. Set `index_col` to a column saved from
    `build_boundary_index` to avoid refitting; a null or stale index raises an error.

    Null and empty texts, and texts containing a sentinel, stay `plain` with null lengths. Long
    texts are indexed in full. Duplicate rows get the same result, and a null id is hashed as an
    empty string. Added columns replace input columns of the same name, and empty input gives empty
    output.
    """
    ship_library(docs.sparkSession)
    text = F.col("text")
    index = F.col("index")
    form = F.col("form")
    id_str = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    input_text = text_or_empty(text_col)
    df = nest_input_columns(
        docs,
        text=input_text,
        index=(
            validate_index(F.col(index_col), input_text)
            if index_col
            else build_boundary_index(input_text)
        ),
        digest=F.sha2(F.concat(F.lit(f"{seed}:"), id_str), 256),
    )
    split_draw_a, split_draw_b, fim_draw, spm_draw = (
        F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("bigint")
        for i in range(4)
    )

    num_tokens = token_count(index)
    split_ranks = split_draw_a % (num_tokens + 1), split_draw_b % (num_tokens + 1)
    is_ineligible = reduce(or_, map(text.contains, astuple(sentinels)), num_tokens == 0)
    form_expr = F.when((fim_draw % 100 >= percent) | is_ineligible, PLAIN)
    df = df.withColumns(
        {
            "n": num_tokens,
            "form": form_expr.when(spm_draw % 100 < spm_percent, "spm").otherwise(
                "psm"
            ),
            "low": exact_offset(index, F.least(*split_ranks)),
            "high": exact_offset(index, F.greatest(*split_ranks)),
        }
    )

    middle_start = F.col("low")
    middle_end = F.col("high")
    parts = {
        "prefix": F.substr(text, F.lit(1), middle_start.cast("int")),
        "middle": F.substr(
            text,
            (middle_start + 1).cast("int"),
            (middle_end - middle_start).cast("int"),
        ),
        "suffix": F.substr(text, (middle_end + 1).cast("int")),
    }
    output = text
    for name, layout in FORMS.items():
        segments = (
            segment
            for part in layout
            for segment in (F.lit(getattr(sentinels, part)), parts[part])
        )
        output = F.when(form == name, F.concat(*segments)).otherwise(output)
    added_cols = {
        "prefix_chars": F.when(form != PLAIN, middle_start),
        "middle_chars": F.when(form != PLAIN, middle_end - middle_start),
        "output": output,
    }
    return unnest_input_columns(df.withColumns(added_cols), "n", "form", *added_cols)


def restore_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from the FIM `output` and its `form`."""
    text = output
    for name, layout in FORMS.items():
        parts, remaining = {}, output
        for part in reversed(layout):
            sentinel = getattr(sentinels, part)
            parts[part], remaining = F.substring_index(
                remaining, sentinel, -1
            ), F.substring_index(remaining, sentinel, 1)
        restored = F.concat(parts["prefix"], parts["middle"], parts["suffix"])
        text = F.when(form == name, restored).otherwise(text)
    return text
