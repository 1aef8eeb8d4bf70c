"""Check Chosen Path similarity join clusters against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest

from quotecast.llm import near_dedup
from quotecast.llm.components import connected_components
from quotecast.llm.near_dedup import (
    ForestConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from quotecast.llm.shingles import NUM_MINHASHES, JaccardSimilarity
from tests.llm.corpora import (
    LONG_DOC_WORD_COUNT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    create_edge_case_documents,
    generate_words,
    collect_sorted_rows,
)


def find_connected_components(ids, edges):
    parent = {node: node for node in ids}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in ids}


def brute_force_near_dedup(texts, size, percent=80):
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
        starts = range(max(len(words) - size + 1, 1) if words else 0)
        shingle_sets.append(
            {hash(tuple(words[start : start + size])) for start in starts}
        )

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap)

    ids = range(len(texts))
    edges = (
        (i, j)
        for i, j in combinations(ids, 2)
        if is_similar(shingle_sets[i], shingle_sets[j])
    )
    roots = find_connected_components(ids, edges)
    return sort_rows(
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], doc_id == roots[doc_id])
        for doc_id in ids
    )


def assert_matches_brute_force(spark, texts, size=5, percent=80, **settings):
    docs = documents(spark, texts)
    result = find_near_duplicates(
        docs, shingle_words=size, threshold=percent / 100, **settings
    )
    assert collect_sorted_rows(result, "*") == brute_force_near_dedup(
        texts, size, percent
    )


def apply_random_edits(words, seed, num_edits):
    rng, words = random.Random(seed), list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_links_pairs_at_threshold_but_not_below(spark):
    texts = []
    for pair in range(400):
        words = generate_words(pair, 103)
        texts += [" ".join(words), " ".join(words[: 83 if pair % 2 else 82])]
    assert_matches_brute_force(spark, texts, size=4)


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_transitive_matches_case_folding_and_short_texts(spark, percent):
    book = generate_words("book", 500)
    texts = [" ".join(book[start : start + 100]) for start in range(0, 400, 8)]
    random.Random(0).shuffle(texts)
    texts += ["Hello World", "hello\n\nworld", "hello", "É a b", "é a b"]
    texts += ["", " ", "a " * 9, "a " * 5]
    assert_matches_brute_force(spark, texts, percent=percent)


@pytest.mark.usefixtures("either_plan")
def test_large_duplicate_clusters_near_misses_and_shared_boilerplate(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "_BLOCK_SHINGLES", 30_000)
    monkeypatch.setattr(near_dedup, "_TILE_ROWS", 16)
    base = generate_words("base", 120)
    boilerplate = generate_words("notice", 70)
    texts = [apply_random_edits(base, seed, 1 + seed % 4) for seed in range(400)]
    texts += [" ".join(generate_words("same", 30))] * 200
    texts += [
        " ".join(boilerplate + generate_words(i // 2, 20 + i % 2)) for i in range(200)
    ]
    random.Random(0).shuffle(texts)
    assert_matches_brute_force(spark, texts, forest=ForestConfig(leaf_size=8))


def test_templated_pages_scale_linearly_with_full_recall(spark, monkeypatch):
    work_counts = []
    confirm = near_dedup._SimilarityJoin._confirm
    leaf_cells = near_dedup._SimilarityJoin._leaf_cells

    def count_texts(join, cells):
        work_counts[-1][0] += cells.count()
        return confirm(join, cells)

    def count_comparisons(join, members):
        work_counts[-1][1] += members.groupBy().sum("strays").first()[0]
        return leaf_cells(join, members)

    monkeypatch.setattr(near_dedup._SimilarityJoin, "_confirm", count_texts)
    monkeypatch.setattr(near_dedup._SimilarityJoin, "_leaf_cells", count_comparisons)
    for count in (4_000, 16_000):
        pages = [
            generate_words("template", 100) + generate_words(seed, 20)
            for seed in range(count)
        ]
        # Changing 13 words gives a Jaccard similarity of 104/130, exactly 0.8; 14 falls below it.
        pages += [
            pages[i][: 107 - i % 2] + generate_words(f"end {i}", 13 + i % 2)
            for i in range(200)
        ]
        work_counts.append([0, 0])
        result = find_near_duplicates(
            documents(spark, map(" ".join, pages)), shingle_words=4
        )
        duplicates = collect_sorted_rows(
            result.filter("NOT kept"), "doc_id", "component_id"
        )
        assert duplicates == sort_rows((count + i, i) for i in range(0, 200, 2))
        assert work_counts[-1][0] < 3 * count
    assert (
        work_counts[1][0] <= 4.4 * work_counts[0][0]
        and work_counts[1][1] <= 4.4 * work_counts[0][1]
    )


def test_pages_similar_only_to_base_template(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_BLOCK_SHINGLES", 30_000)
    template = generate_words("template", 100)
    texts = [
        " ".join(template + generate_words(seed, 14 + seed % 15)) for seed in range(500)
    ]
    assert_matches_brute_force(
        spark, [*texts, " ".join(template)], forest=ForestConfig(leaf_size=8, strides=1)
    )


def test_screen_emits_one_candidate_pair_per_block_of_large_group():
    members = [{"stray": True, "group": 1, "block": 1, "party": 10}]
    for block in (2, 3):
        members += [
            {"stray": False, "group": 2, "block": block, "party": 10 * block}
        ] * 100
    shared_fields = {"tile": 0, "n_shingles": 50, "sketch": bytes(NUM_MINHASHES)}
    tile = pa.RecordBatch.from_pylist([member | shared_fields for member in members])
    candidates = pa.Table.from_batches(JaccardSimilarity(5, 0.8).screen(iter([tile])))
    cells = (
        candidates.group_by("cell")
        .aggregate([("party", "list")])["party_list"]
        .to_pylist()
    )
    assert sorted(map(sorted, cells)) == [[10, 20], [10, 30]]


def test_higher_recall_requires_more_trees():
    assert (
        ForestConfig(recall=0.9).trees(0.8)
        < ForestConfig().trees(0.8)
        < ForestConfig(recall=0.9999).trees(0.8)
    )
    assert ForestConfig().trees(1.0) == 1


def test_edge_case_rows(spark):
    shingle_counts = {
        1: 0,
        2: 0,
        3: 0,
        4: LONG_DOC_WORD_COUNT - 4,
        5: 1,
        6: 76,
        7: 76,
        -8: 1,
    }
    expected = [(doc_id, size, doc_id, True) for doc_id, size in shingle_counts.items()]
    expected += [(None, 76, None, True), (None, 0, None, True)]
    assert collect_sorted_rows(
        find_near_duplicates(create_edge_case_documents(spark)), "*"
    ) == sort_rows(expected)


def test_drop_duplicates_keeps_lowest_id_per_cluster_and_all_columns(spark):
    docs = create_edge_case_documents(spark)
    duplicates = docs.filter("doc_id = 6").withColumn("doc_id", docs.doc_id + 10)
    deduplicated = drop_near_duplicates(docs.union(duplicates))
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == sort_rows(
        EDGE_CASE_ROWS
    )


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((599, leaf) for leaf in range(300, 600))]
    edges += [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(200)]
    result = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    roots = find_connected_components(range(900), edges)
    assert collect_sorted_rows(result, "*") == sort_rows(
        item for item in roots.items() if item[0] != item[1]
    )
