"""PII detection and redaction using only built-in Spark functions, without a shuffle.

For each PII type, a regex finds candidate spans, a validator such as a checksum confirms them,
and context keywords adjust their score. The patterns avoid long backtracking, and no step rescans
the text for each span, so runtime is nearly linear in the text length.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecast.llm.corpus import nest_input_columns, text_or_empty, unnest_input_columns

CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.2


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once even if it is reused or used in a loop."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _digit_values(digits: Column) -> Column:
    return F.transform(F.split(digits, ""), lambda digit: F.ascii(digit) - ord("0"))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda acc, x: acc + x)


def passes_luhn(match: Column) -> Column:
    """Validate a card number's Luhn checksum, doubling every second digit from the right."""
    weighted = F.transform(
        _digit_values(F.reverse(_extract_digits(match))),
        lambda digit, i: F.when((i % 2 == 1) & (digit < 9), digit * 2 % 9).otherwise(
            digit
        ),
    )
    return _array_sum(weighted) % 10 == 0


def passes_mod_97(match: Column) -> Column:
    """Validate an IBAN's length and mod-97 checksum.

    The remainder must be 1 after moving the first four characters to the end and mapping A-Z to
    10-35.
    """
    compact = F.replace(match, F.lit(" "))
    rotated = F.concat(F.substring(compact, 5, 30), F.left(compact, F.lit(4)))
    values = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    remainder = F.aggregate(
        values,
        F.lit(0),
        lambda acc, x: (acc * F.when(x < 10, 10).otherwise(100) + x) % 97,
    )
    return F.length(compact).between(15, 34) & (remainder == 1)


def passes_routing_check(match: Column) -> Column:
    """Validate a US bank routing number's checksum, using repeating digit weights 3, 7, 1."""
    weights = F.lit([3, 7, 1])
    weighted = F.transform(
        _digit_values(match), lambda digit, i: digit * weights[i % 3]
    )
    return _array_sum(weighted) % 10 == 0


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: F.length(_extract_digits(match)).between(
        min_digits, max_digits
    )


def _card_validator(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda match: _digit_count_validator(min_digits, max_digits)(
        match
    ) & passes_luhn(match)


def _is_ipv4_address(match: Column) -> Column:
    octets = F.split(match, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int"), F.lit(256)) <= 255
    )


def _looks_like_secret(match: Column) -> Column:
    """Require a varied mix of letters and digits, to exclude words, numbers and placeholders."""
    num_distinct_chars = F.size(F.array_distinct(F.split(match, "")))
    return match.rlike("[0-9]") & match.rlike("[A-Za-z]") & (num_distinct_chars >= 8)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type.

    Leftmost non-overlapping matches of `pattern` that pass `validator` get the base `score`. A
    nearby `support` keyword adds CONTEXT_BOOST, and a `doubt` keyword subtracts CONTEXT_PENALTY.
    """

    kind: str
    pattern: str
    score: float
    validator: Callable[[Column], Column] | None = None
    support: tuple[str, ...] = ()
    doubt: tuple[str, ...] = ()


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_DIGIT_RUN = r"[0-9](?:[\x20-]?[0-9])++"
_CARD_WORDS = "card", "credit", "debit", "visa", "mastercard", "amex", "cvv", "expires"
_PHONE_WORDS = "phone", "telephone", "tel", "mobile", "call", "fax"
_PRODUCT_WORDS = "order", "serial", "tracking", "isbn", "sku"
# These also match as identifier suffixes, as in `api_key`.
_SECRET_WORDS = (
    "token",
    "secret",
    "key",
    "apikey",
    "password",
    "passwd",
    "credentials",
    "bearer",
)

# Country codes by IBAN length (ISO 13616).
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# The part after the country code and check digits. A fixed length avoids matching the next word.
_IBAN_ACCOUNT = "|".join(
    rf"(?<=(?:{countries.replace(' ', '|')})..)(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_LENGTHS.items()
)

# The first four types meet the default threshold even with the context penalty. Those with a base
# score of 0.3 are prone to false positives and need the context boost to meet it.
RECOGNIZERS = (
    Recognizer(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.85,
        support=("email", "mail", "contact", "write"),
        doubt=("noreply", "placeholder"),
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.7,
        _is_ipv4_address,
        support=("ip", "address", "host", "client", "login"),
        doubt=("version", "release", "section"),
    ),
    Recognizer(
        "card", _DIGIT_RUN, 0.8, _card_validator(16, 19), _CARD_WORDS, _PRODUCT_WORDS
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.7,
        _digit_count_validator(8, 15),
        support=_PHONE_WORDS,
        doubt=_PRODUCT_WORDS,
    ),
    Recognizer(
        "iban",
        rf"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9][0-9](?:{_IBAN_ACCOUNT})(?![A-Za-z0-9])",
        0.8,
        passes_mod_97,
        support=("iban", "account", "bank", "transfer"),
    ),
    Recognizer(
        "short_card",
        _DIGIT_RUN,
        0.3,
        _card_validator(13, 15),
        _CARD_WORDS,
        _PRODUCT_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])"
        r"[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        0.3,
        support=_PHONE_WORDS,
        doubt=_PRODUCT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![0-9-]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.3,
        lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
        support=("ssn", "social security"),
    ),
    Recognizer(
        "routing",
        r"[0-9](?<![0-9]{2})[0-9]{8}(?![0-9])",
        0.3,
        passes_routing_check,
        support=("routing", "aba"),
    ),
    Recognizer(
        "secret",
        r"""\w(?<=[=: "'].)(?<=[=:] ?["']?.|[Bb]earer .)[\w+/-]{15,}+(?:\.[\w+/-]++)*+=*+""",
        0.3,
        _looks_like_secret,
        support=tuple(rf"(?:\w+_)?{word}" for word in _SECRET_WORDS),
        doubt=("checksum", "commit", "digest", "hash"),
    ),
)


def find_pii(
    docs: DataFrame,
    *,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add `spans`: (`kind`, `start`, `end`, `score`) for each match scoring at least `threshold`.

    Spans are ordered by recognizer, then start. Offsets are zero-based code point positions, and
    `end` is exclusive. Spans of different types may overlap. Null and empty texts have no spans.
    Rows are scanned independently, so ids are ignored and duplicate rows get the same result. Long
    texts are scanned in full. An existing `spans` column is overwritten, and empty input returns
    no rows.
    """
    candidates = F.concat(
        *(_spans(text_or_empty(text_col), recognizer) for recognizer in recognizers)
    )
    return unnest_input_columns(
        nest_input_columns(
            docs, spans=F.filter(candidates, lambda span: span.score >= threshold)
        ),
        "spans",
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with `<KIND>`. Overlapping spans are merged and use the first `kind`."""

    def apply_masks(utf32: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a byte order mark so the decoder does not strip one that belongs to the text.
            part = F.substring(
                utf32, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), part), "UTF-32")

        def render_segment(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("<"), F.upper(span.kind), F.lit(">"))
            segment = F.concat(slice_text(max_ends[i], span.start), placeholder)
            return F.when(span.start >= max_ends[i], segment)

        tail = slice_text(F.element_at(max_ends, -1), F.length(utf32) / 4)
        return F.concat(
            F.array_join(F.transform(sorted_spans, render_segment), ""), tail
        )

    def redact_sorted(utf32: Column, sorted_spans: Column) -> Column:
        max_ends = _prefix_scan(F.array_prepend(sorted_spans["end"], 0), F.greatest)
        return _evaluate_once(
            max_ends, lambda ends: apply_masks(utf32, sorted_spans, ends)
        )

    spans_by_start = F.array_sort(
        spans, lambda a, b: F.sign(a.start - b.start).cast("int")
    )
    # UTF-32 uses four bytes per code point, so slicing needs no scan from the start of the text.
    return _evaluate_once(
        F.encode(text, "UTF-32"),
        lambda utf32: _evaluate_once(spans_by_start, lambda x: redact_sorted(utf32, x)),
    )


def _spans(text: Column, recognizer: Recognizer) -> Column:
    """Return a recognizer's validated spans, with offsets from cumulative match and gap lengths."""

    def score_matches(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_span(match: Column, i: Column) -> Column:
            width = F.lit(CONTEXT_CHARS)
            context = F.concat_ws(
                " ", F.right(gaps[i], width), F.left(gaps[i + 1], width)
            )
            score = (
                recognizer.score
                + CONTEXT_BOOST * _keyword_flag(context, recognizer.support)
                - CONTEXT_PENALTY * _keyword_flag(context, recognizer.doubt)
            )
            span = F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (ends[i] - F.length(match)).alias("start"),
                ends[i].alias("end"),
                F.round(F.least(score, F.lit(1.0)), 2).alias("score"),
            )
            return (
                F.when(recognizer.validator(match), span)
                if recognizer.validator
                else span
            )

        return F.array_compact(F.transform(matches, build_span))

    def locate_matches(matches: Column, gaps: Column) -> Column:
        lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        ends = _prefix_scan(lengths, lambda a, b: a + b)
        return _evaluate_once(ends, lambda bound: score_matches(matches, gaps, bound))

    def build_spans_if_matched(matches: Column) -> Column:
        spans = _evaluate_once(
            F.split(text, recognizer.pattern),
            lambda gaps: locate_matches(matches, gaps),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return _evaluate_once(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), build_spans_if_matched
    )


def _keyword_flag(context: Column, keywords: Sequence[str]) -> Column:
    """Return 1 if the context contains any of `keywords` (case-insensitive), otherwise 0."""
    return (
        context.rlike(rf"(?i)\b(?:{'|'.join(keywords)})\b").cast("int")
        if keywords
        else F.lit(0)
    )


def _prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by doubling, as appending would copy the array each time."""

    def scan_step(acc: Column, stride: Column) -> Column:
        merged = F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(merge(x, acc[i - stride])),
        )
        return F.when(stride < F.size(acc), merged).otherwise(acc)

    strides = F.expr("transform(sequence(0, 30), bit -> shiftleft(1, bit))")
    return F.aggregate(strides, values, scan_step)
