"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from formtally.llm import near_duplicates as module
from formtally.llm.components import find_connected_components
from formtally.llm.minhash import MinHashSimilarity
from formtally.llm.near_duplicates import near_duplicates
from tests.llm.support import (
    make_documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    table,
    with_conflicting_columns,
)


def reference_connected_components(ids, edges) -> dict[int, int]:
    components = {n: {n} for n in ids}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {n: min(component) for n, component in components.items()}


def brute_force_near_duplicates(texts: list[str], shingle_size: int) -> list[tuple]:
    word_lists = [text.encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in word_lists
    ]
    pairs = combinations(enumerate(shingles), 2)
    edges = [
        (m, n)
        for (m, left), (n, right) in pairs
        if left and 100 * len(left & right) >= 80 * len(left | right)
    ]
    return [
        (n, len(shingles[n]), min_id, n == min_id)
        for n, min_id in reference_connected_components(
            range(len(shingles)), edges
        ).items()
    ]


def mutate_text(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


def test_similarity_threshold_transitive_matches_and_short_texts(spark):
    words = prose(1, 13).split()
    chain_words = prose(2, 400).split()
    texts = [
        " ".join(words),
        " ".join(words[:11]),
        prose(3, 12),
        " ".join(prose(3, 12).split()[:10]),
    ]
    texts += [
        "One two",
        "one\tTWO\n",
        "one two three",
        "É",
        "é",
        "",
        "",
        "a a a a a a",
        "a a a a",
    ]
    texts += [
        " ".join(chain_words[start : start + 100]) for start in range(290, -1, -10)
    ]
    expected = brute_force_near_duplicates(texts, 4)
    assert [row[2] for row in expected[:13]] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        10,
        11,
        11,
    ] and expected[-1][2] == 13
    assert (
        sorted(
            map(
                tuple,
                near_duplicates(
                    make_documents(spark, texts), MinHashSimilarity(4)
                ).collect(),
            )
        )
        == expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_skewed_buckets_preserve_matches_and_bound_tile_size(spark, monkeypatch):
    rng, base = random.Random(7), prose(1, 120)
    texts = [mutate_text(rng, base, rng.choice([1, 2, 3, 4, 7])) for _ in range(150)]
    texts += [mutate_text(rng, text, 1) for text in texts[::5]] + [base] * 60
    original_tile_links = module._tile_links
    max_tile_sizes = []

    def spy_tile_links(tiles, *args):
        max_tile_sizes.append(
            tiles.groupBy("tile").count().agg({"count": "max"}).first()[0]
        )
        return original_tile_links(tiles, *args)

    monkeypatch.setattr(module, "_tile_links", spy_tile_links)
    results = near_duplicates(make_documents(spark, texts), block_documents=3).collect()
    assert sorted(map(tuple, results)) == brute_force_near_duplicates(texts, 5)
    assert len(max_tile_sizes) == 2 and max(max_tile_sizes) < 25


def test_edge_case_rows(spark):
    rows = make_edge_case_rows() + [(8, prose(4, 20), "web"), (9, prose(1, 90), "web")]
    assert sort_rows(
        near_duplicates(with_conflicting_columns(make_documents(spark, rows))).collect()
    ) == sort_rows(
        [
            (1, 0, 1, True),
            (2, 0, 2, True),
            (3, 0, 3, True),
            (None, 0, None, True),
            (None, 86, None, True),
            (4, 86, 4, True),
            (4, 86, 4, True),
            (5, 16, 5, True),
            (5, 16, 5, True),
            (-6, 39_996, -6, True),
            (7, 1, 7, True),
            (8, 16, 5, False),
            (9, 86, 9, True),
        ]
    )


def test_empty_input(spark):
    assert near_duplicates(make_documents(spark, [])).collect() == []


def test_connected_components_of_random_graph(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    expected = {
        n: min_id
        for n, min_id in reference_connected_components(range(300), edges).items()
        if n != min_id
    }
    assert (
        dict(
            find_connected_components(
                table(spark, edges, "a bigint, b bigint")
            ).collect()
        )
        == expected
    )
