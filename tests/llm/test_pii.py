"""Tests that detected PII spans match reference regexes. All personal data here is synthetic."""

import random
import re

from pyspark.sql import functions as F

from quotecast.llm.jobs import BASE_PII_KINDS
from quotecast.llm.pii import find_pii, redact_spans
from tests.helpers import get_executed_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    collect_sorted_rows,
)


def is_card(match):
    digits = [int(char) for char in reversed(match) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 8 <= sum(map(str.isdigit, match)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def collect_pii_matches(spark, *texts):
    rows = find_pii(documents(spark, texts)).orderBy("doc_id").collect()
    return [
        [(span.kind, row.text[span.start : span.end], span.score) for span in row.spans]
        for row in rows
    ]


def test_spans_match_reference_on_random_near_matches(spark):
    rng = random.Random(0)
    fragments = [
        *"  ..--@@+_(a😀é\n1",
        "255",
        "256",
        "0001",
        "99999999999",
        "1.2.3",
        "a@b.c",
        "x.org",
    ]
    fragments += [
        "4111111111111111",
        "4111 1111-1111 1111",
        "+1 (988) 555-2485",
        "+49 30",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    rows = find_pii(documents(spark, texts)).collect()
    for row in rows:
        actual = [tuple(span[:3]) for span in row.spans if span.kind in BASE_PII_KINDS]
        assert actual == reference_spans(row.text), row.text
    assert {span.kind for row in rows for span in row.spans} >= set(BASE_PII_KINDS)


def test_regex_matches_are_validated_by_checksum(spark):
    assert collect_pii_matches(
        spark,
        "pay GB82 WEST 1234 5698 7654 32 or DE89370400440532013000",
        "pay GB83 WEST 1234 5698 7654 32 or DE89370400440532013001",
        "4111111111111112, routing 011000016",
        "routing 011000015",
    ) == [
        [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.8),
            ("iban", "DE89370400440532013000", 0.8),
        ],
        [],
        [],
        [("routing", "011000015", 0.65)],
    ]


def test_iban_span_ends_at_country_specific_length(spark):
    assert collect_pii_matches(
        spark,
        "IBAN BE68 5390 0754 7034 BIC GKCCBEBB",
        "ES91 2100 0418 4502 0005 1332 EUR 50",
    ) == [
        [("iban", "BE68 5390 0754 7034", 1.0)],
        [("iban", "ES91 2100 0418 4502 0005 1332", 0.8)],
    ]


def test_secret_requires_random_value_assigned_near_keyword(spark):
    # Dummy value for testing, not a real credential.
    key = "3fa9c1d07be24a5f8861e0cc7d4b92aa"
    secrets = (
        f'token = "{key}".',
        f"API_KEY={key}",
        f"'password': '{key}'",
        f"Bearer {key} ok",
    )
    non_secrets = (
        f"id = {key}",
        f"key {key}",
        f"key checksum: {key}",
        "token = your_token_goes_here",
    )
    assert (
        collect_pii_matches(spark, *secrets, *non_secrets)
        == [[("secret", key, 0.65)]] * 4 + [[]] * 4
    )


def test_context_words_adjust_the_score(spark):
    assert collect_pii_matches(
        spark,
        "Version 1.2.3.4",
        "1.2.3.4 is the HOST",
        "378282246310005, 123-45-6789, 555-010-4477",
        "Amex 378282246310005",
        "SSN 123-45-6789, SSN 666-45-6789",
        "call 555-010-4477 or call +1 (555) 010-4477",
        "phone" + " " * 41 + "555-010-4477",
    ) == [
        [("ip", "1.2.3.4", 0.5)],
        [("ip", "1.2.3.4", 1.0)],
        [],
        [("short_card", "378282246310005", 0.65)],
        [("ssn", "123-45-6789", 0.65)],
        [("phone", "+1 (555) 010-4477", 1.0), ("local_phone", "555-010-4477", 0.65)],
        [],
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = ["\ufeff😀 a@b.org, é 1.2.3.4!", "x1.2.3.4y@b.org z", "nothing", "", None]
    redacted_df = find_pii(documents(spark, texts)).select(
        "doc_id", redact_spans(F.col("text"), F.col("spans"))
    )
    assert [text for _, text in sorted(redacted_df.collect())] == [
        "\ufeff😀 <EMAIL>, é <IP>!",
        "<EMAIL> z",
        "nothing",
        "",
        None,
    ]


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "7" * 500_000,
        "1 " * 300_000,
        "a@b" + ".c" * 200_000,
        "é a@b.org " * 50_000,
    ]
    pii_df = find_pii(documents(spark, texts))
    size_columns = F.size("spans"), F.length(
        redact_spans(F.col("text"), F.col("spans"))
    )
    assert collect_sorted_rows(pii_df, "doc_id", *size_columns) == [
        (0, 0, 500_000),
        (1, 0, 600_000),
        (2, 1, 7),
        (3, 50_000, 500_000),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    assert collect_sorted_rows(
        find_pii(create_edge_case_documents(spark)), "spans", "row"
    ) == [([], "mine")] * len(EDGE_CASE_ROWS)
    assert find_pii(documents(spark, [])).collect() == []


def test_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        find_pii(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)
