import random
from itertools import combinations

import pytest

from quayside.llm.components import connected_components
from quayside.llm.minhash import MinHash
from quayside.llm.near_duplicates import find_near_duplicates
from tests.llm.support import documents, apply_random_edits, sort_rows, generate_text


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for left, right in edges:
        edge_roots = {roots[left], roots[right]}
        if len(edge_roots) > 1:
            roots = {
                node: min(edge_roots) if root in edge_roots else root
                for node, root in roots.items()
            }
    return roots


def compute_expected_duplicate_groups(rows):
    shingled_docs = [(doc_id, shingles(text)) for doc_id, text in rows]
    eligible_docs = [doc for doc in shingled_docs if doc[0] is not None and doc[1]]
    pairs = (
        (a, b, len(x & y), len(x) + len(y))
        for (a, x), (b, y) in combinations(eligible_docs, 2)
    )
    roots = find_connected_components(
        dict(shingled_docs),
        [
            (a, b)
            for a, b, overlap, total_size in pairs
            if 100 * overlap >= 75 * (total_size - overlap)
        ],
    )
    return sort_rows(
        (doc_id, len(doc_shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, doc_shingles in shingled_docs
    )


def test_edge_case_rows_match_brute_force(spark):
    base_text = generate_text(1, 44)
    long_text = generate_text(2, 150_000)
    rows = [
        *[
            (1, None),
            (2, None),
            (3, ""),
            (4, " \t\n"),
            (5, "one two"),
            (6, "ONE\vtwo "),
            (7, "É a"),
            (8, "é a"),
        ],
        *[(10, base_text), (10, base_text), (None, base_text), (-3, base_text.upper())],
        (11, " ".join(base_text.split()[:34])),
        (12, " ".join(base_text.split()[11:])),
        *[
            (20, long_text),
            (21, apply_random_edits(long_text, 50, 0)),
            (22, long_text[: len(long_text) // 2]),
        ],
        *[
            (30, generate_text(3, 40)),
            (30, generate_text(4, 40)),
            (31, generate_text(4, 41)),
        ],
    ]
    result = find_near_duplicates(documents(spark, rows)).collect()
    assert sort_rows(result) == compute_expected_duplicate_groups(rows)
    components = {row.doc_id: row.component_id for row in result}
    assert (components[11], components[12]) == (
        -3,
        12,
    ), "30 of 40 shingles link, and 29 do not"


@pytest.mark.parametrize("block_weight", [500_000, 20_000])
def test_large_clusters_match_brute_force_across_block_weights(
    spark, no_broadcasts, block_weight
):
    base_text = generate_text(5, 100)
    passage = generate_text(6, 60)
    texts = [apply_random_edits(base_text, 2 + seed % 4, seed) for seed in range(200)]
    texts += [
        f"{passage} {generate_text(seed, 4 + seed % 30)}" for seed in range(150)
    ] + [generate_text(7, 30)] * 100
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    result = find_near_duplicates(documents(spark, rows), block_weight=block_weight)
    assert sort_rows(result.collect()) == compute_expected_duplicate_groups(rows)


def test_empty_table(spark):
    result = find_near_duplicates(documents(spark, []))
    assert (
        result.columns == ["doc_id", "n_shingles", "component_id", "kept"]
        and result.isEmpty()
    )


def test_minhash_rejects_invalid_threshold():
    with pytest.raises(ValueError):
        MinHash(percent=0)


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *[(150, leaf) for leaf in range(100, 200)],
        (300, 300),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result = connected_components(
        spark.createDataFrame([*edges, (5, None), edges[0]], "a long, b long")
    )
    assert sort_rows(result.collect()) == sort_rows(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
