"""Small synthetic corpora for tests."""

import random

import pyarrow as pa

LONG_DOC_WORD_COUNT = 200_000


def generate_words(seed, num_words, vocab_size=50_000):
    """Return a list of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def sentence(seed, num_words, vocab_size=50_000):
    return " ".join(generate_words(seed, num_words, vocab_size))


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame from (doc_id, text) pairs, or from texts with IDs assigned from 0."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
            "text": pa.array([text for _, text in pairs], pa.string()),
        }
    )
    return spark.createDataFrame(table).repartition(num_partitions)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, sentence("long", LONG_DOC_WORD_COUNT)),
    (5, "x" * 1_100_000),
    (6, sentence("twice", 80)),
    (6, sentence("twice", 80)),
    (7, sentence("one", 80)),
    (7, sentence("other", 80)),
    (None, sentence("nameless", 80)),
    (None, None),
    (-8, "Ünïcode 😀 text\u00a0here"),
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "score",
    "spans",
    "leaks",
    "contaminated",
    "variant",
    "kept",
    "component_id",
    "shard",
    "slot",
    "draw",
    "count",
    "size",
    "sections",
    "n_tokens",
    "_range",
    "_salt",
    "a.b",
    "content",
    "target",
    "form",
    "index",
    "output",
    "part",
    "mask",
    "words",
    "digest",
    "first",
)


def create_edge_case_documents(spark):
    """Return EDGE_CASE_ROWS with a null source and extra columns with conflicting names."""
    extra_cols = (f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return documents(spark, EDGE_CASE_ROWS).selectExpr(
        "*", "CAST(NULL AS string) AS source", *extra_cols
    )


def collect_sorted_rows(df, *columns):
    """Collect the given columns as tuples in a deterministic, null-safe order."""
    return sort_rows(tuple(row) for row in df.select(*columns).collect())


def sort_rows(rows):
    return sorted(rows, key=repr)
