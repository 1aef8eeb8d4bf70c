"""Tests for the cuckoo filter and the digest index used for exact deduplication."""

import hashlib
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from quotecast.llm import exact_dedup
from quotecast.llm.cuckoo import CuckooFilter
from quotecast.llm.digest_buckets import DigestBucket
from quotecast.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    create_edge_case_documents,
    collect_sorted_rows,
)

RESULT_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def random_keys(seed, count):
    rng = random.Random(seed)
    return [rng.getrandbits(64) for _ in range(count)]


def test_filter_has_no_false_negatives_and_few_false_positives():
    keys = random_keys(0, 7_000)
    restored = CuckooFilter(bytes(CuckooFilter.of(keys)))
    assert len(bytes(restored)) == 2 * 8192
    assert all(key in restored for key in keys)
    assert sum(key in restored for key in random_keys(1, 50_000)) < 25

    for key in keys[::2]:
        restored.remove(key)
    assert all(key in restored for key in keys[1::2])
    assert sum(key in restored for key in keys[::2]) < 5


def test_full_filter_reports_overflow():
    small_filter = CuckooFilter()
    assert not all(small_filter.add(key) for key in random_keys(0, 65))


def test_bucket_resizes_filter_and_handles_digest_collisions():
    bucket = DigestBucket()
    rows = [
        {"digest": key.to_bytes(8), "content": content, "keep_id": 1, "copies": 1}
        for key in random_keys(0, 500)
        for content in (b"one", b"other")
    ]
    for batch in (rows[:10], rows[10:] + rows[::-1]):
        bucket.insert(pa.RecordBatch.from_pylist(batch))
    bucket.delete(pa.RecordBatch.from_pylist(rows[::2] + rows[:1]))
    assert bucket.filter.nests >= 256
    remaining = [
        (entry["content"], entry["copies"]) for entry in bucket.entries.to_pylist()
    ]
    assert remaining == [(b"other", 2)] * 500
    assert all(key in bucket.filter for key in bucket.keys)


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("keep_text", [True, False])
def test_normalises_only_whitespace_runs(spark, keep_text):
    texts = ["a  b", "a\t\r\nb", "a b", " a b", "A b", "a\u00a0b", "a\vb\f", "a b "] + [
        "hot"
    ] * 500
    result = find_exact_duplicates(documents(spark, texts), keep_text=keep_text)
    keep_ids = [0, 0, 0, 3, 4, 5, 6, 6] + [8] * 500
    expected = [
        (doc_id, keep_id, keep_ids.count(keep_id), doc_id == keep_id)
        for doc_id, keep_id in enumerate(keep_ids)
    ]
    assert collect_sorted_rows(result, *RESULT_COLUMNS) == sort_rows(expected)
    assert (
        result.filter("doc_id = 1").first().text_sha256
        == hashlib.sha256(b"a b").hexdigest()
    )


def test_random_texts_match_reference_grouping(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("ab \t\n\x1c", k=rng.randrange(12))) for _ in range(20_000)
    ]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(doc_id)
    assert collect_sorted_rows(
        find_exact_duplicates(documents(spark, texts)), "*"
    ) == sort_rows(
        (
            doc_id,
            ids[0],
            len(ids),
            doc_id == ids[0],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    )


def test_saved_index_supports_inserts_and_deletes(spark, tmp_path, monkeypatch):
    initial_docs = documents(spark, [(10 + i, f"text {i}") for i in range(300)])
    DigestIndex.empty(spark).insert(initial_docs).save(str(tmp_path / "index"))
    index = DigestIndex.load(spark, str(tmp_path / "index"))
    index = index.delete(documents(spark, ["text  0", "text 1", "never seen"]))
    assert index.entries.count() == 298

    new_docs = documents(
        spark, [(900, "text 0"), (901, "text 2"), (2, "text 3"), (903, "new")]
    )
    expected = [
        (900, 900, 1, True),
        (901, 12, 2, False),
        (2, 2, 2, True),
        (903, 903, 1, True),
    ]
    assert collect_sorted_rows(
        index.insert(new_docs).verdicts(new_docs), *RESULT_COLUMNS
    ) == sort_rows(expected)
    assert collect_sorted_rows(
        index.verdicts(documents(spark, ["text 1"])), *RESULT_COLUMNS
    ) == [(0, 0, 0, True)]

    monkeypatch.setattr(exact_dedup, "_BUCKET_BYTES", 300)
    resized_index = index.insert(new_docs)
    assert resized_index.buckets > index.buckets
    assert collect_sorted_rows(
        resized_index.verdicts(new_docs), *RESULT_COLUMNS
    ) == sort_rows(expected)
    assert resized_index.entries.count() == 300


def test_incremental_update_writes_only_changed_buckets(spark, tmp_path):
    index_dir = str(tmp_path)
    texts = [f"text {i}" for i in range(2000)]
    DigestIndex.empty(spark).insert(documents(spark, texts)).save(index_dir)
    [base_version] = tmp_path.glob("version-*")
    new_docs = documents(spark, [(-1, "text 5"), (9000, "new")])
    DigestIndex.load(spark, index_dir).insert(new_docs).delete(
        documents(spark, texts[:1])
    ).save(index_dir)

    new_versions = [
        str(path) for path in tmp_path.glob("version-*") if path != base_version
    ]
    assert (
        len(new_versions) == 2
        and spark.read.parquet(*new_versions).select("bucket").distinct().count() <= 3
    )
    entries = DigestIndex.load(spark, index_dir).entries
    expected = [
        (-1, 2),
        *((doc_id, 1) for doc_id in range(1, 2000) if doc_id != 5),
        (9000, 1),
    ]
    assert sorted(entries.drop("digest").collect()) == expected


def test_indexes_only_duplicate_candidates(spark, monkeypatch):
    inserted_ids = []
    original_insert = DigestIndex.insert

    def spy_insert(index, docs, **columns):
        inserted_ids.append(sorted(row.doc_id for row in docs.collect()))
        return original_insert(index, docs, **columns)

    monkeypatch.setattr(DigestIndex, "insert", spy_insert)
    docs = documents(spark, [*(f"text {i}" for i in range(500)), "text  7"])
    assert find_exact_duplicates(docs).filter("kept").count() == 500
    assert drop_exact_duplicates(docs).count() == 500 and inserted_ids == [[7, 500]] * 2


def test_edge_case_rows(spark):
    expected = [
        (1, 1, 3, True),
        (2, 1, 3, False),
        (None, 1, 3, False),
        *[(6, 6, 2, True)] * 2,
    ]
    expected += [(doc_id, doc_id, 1, True) for doc_id in (3, 4, 5, 7, 7, None, -8)]
    assert collect_sorted_rows(
        find_exact_duplicates(create_edge_case_documents(spark)), *RESULT_COLUMNS
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("keep_text", "few"), [(True, 10**6), (True, 0), (False, 10**6)]
)
def test_drop_duplicates_keeps_one_row_per_text_and_all_columns(
    spark, monkeypatch, keep_text, few
):
    monkeypatch.setattr(exact_dedup, "_BROADCAST_KEYS", few)
    docs = create_edge_case_documents(spark)
    deduplicated = drop_exact_duplicates(docs, keep_text=keep_text)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == sort_rows(
        set(EDGE_CASE_ROWS) - {(2, ""), (None, None)}
    )


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
