import random
from collections import Counter

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    assert_rows_equal,
    replace_random_words,
    random_text,
    table,
)
from tests.support import to_records
from tillquant.llm import jaccard_join
from tillquant.llm.components import connected_components
from tillquant.llm.jaccard_join import drop_near_duplicates, similarity_classes
from tillquant.llm.voronoi import MetricSpace, Region, merge_components


@pytest.fixture(scope="module")
def docs():
    """Build dense and borderline near-duplicates, a transitive chain, templates, exact duplicates and edge cases."""
    rng = random.Random(10)
    base = random_text(rng, 120)
    boilerplate = random_text(rng, 60)
    long_text = random_text(rng, 60_000)
    chain_words = random_text(rng, 330).split()
    boundary_words = random_text(rng, 24).split()
    dense_base = random_text(rng, 300)
    template = random_text(rng, 60)
    shared_prefix = random_text(rng, 60)
    texts = [
        *(replace_random_words(rng, dense_base, rng.randint(1, 4)) for _ in range(60)),
        *(f"{template} {random_text(rng, 9)}" for _ in range(5)),
        *(
            f"{shared_prefix} {random_text(rng, n_words)}"
            for n_words in (1, 1, 1, 9, 9, 9, 14, 14)
        ),
        *(replace_random_words(rng, base, rng.randint(0, 4)) for _ in range(70)),
        *(" ".join(chain_words[start : start + 80]) for start in range(0, 240, 4)),
        *(f"{boilerplate} {random_text(rng, rng.randint(1, 30))}" for _ in range(30)),
        *(random_text(rng, rng.randint(1, 50)) for _ in range(30)),
        *(" ".join(boundary_words[:n_words]) for n_words in (15, 20, 24)),
        *(long_text, replace_random_words(rng, long_text, 100)),
        *(
            None,
            "",
            " \t",
            "Two  Words",
            "two\nwords",
            "two words three",
            "É",
            "é",
            "a a a a a a",
            "a a a a a a a",
        ),
    ]
    rows = list(zip(rng.sample(range(-50, 1_000), len(texts)), texts))
    return [
        *rows,
        (None, base),
        (None, "no id"),
        (None, None),
        (-99, "twice"),
        (-99, "twice"),
        (-99, "once"),
    ]


@pytest.mark.parametrize("task_load", [jaccard_join.TASK_LOAD, 12_000])
def test_similarity_classes_match_brute_force_with_single_and_multiple_tasks(
    spark, docs, monkeypatch, task_load
):
    monkeypatch.setattr(jaccard_join, "TASK_LOAD", task_load)
    assert_rows_equal(
        similarity_classes(table(spark, docs)),
        brute_force.similarity_classes(docs, 5, "0.8"),
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark, docs, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TASK_LOAD", 20_000)
    classes = brute_force.similarity_classes(docs, 5, "0.8")
    representatives = {
        row for row, result in zip(docs, classes) if result["component_id"] == row[0]
    }
    input_df = table(spark, docs)
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert Counter(
        (row["doc_id"], row["text"]) for row in to_records(deduped_df)
    ) == Counter(representatives)


def test_empty_input_returns_no_rows(spark):
    assert to_records(similarity_classes(table(spark, []))) == []


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(11).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7, 7),
        (900, 900),
    ]
    roots = {
        row["node"]: row["root"]
        for row in to_records(
            connected_components(table(spark, edges, "a bigint, b bigint"))
        )
    }
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )


def assert_join_matches_brute_force(
    monkeypatch, sets: list[np.ndarray], every_link: bool
) -> int:
    """Check the similarity join against an all-pairs comparison and return the number of distances it computed."""
    indices = np.arange(len(sets))
    sizes = np.array([len(elements) for elements in sets])
    incidence = np.array(
        [np.bincount(elements, minlength=500) for elements in sets], np.float32
    )
    overlaps = (incidence @ incidence.T).astype(int)
    adjacency = 100 * overlaps >= 85 * (np.add.outer(sizes, sizes) - overlaps)
    expected_roots = indices.copy()
    merge_components(expected_roots, np.stack(np.nonzero(adjacency)))

    space = MetricSpace(
        sizes, sets, np.ones_like(sizes), [indices[:0]] * len(sets), 0.15, every_link
    )
    pair_counts = []
    original_distances = space.distances
    monkeypatch.setattr(
        space,
        "distances",
        lambda a, b: pair_counts.append(len(a) * len(b)) or original_distances(a, b),
    )
    roots, link_counts = space.join(Region(indices, indices))
    assert roots.tolist() == expected_roots.tolist()
    assert ((link_counts > 0) == (adjacency.sum(axis=1) > 1)).all()
    assert not every_link or (link_counts == adjacency.sum(axis=1) - 1).all()
    return sum(pair_counts)


@pytest.mark.parametrize("every_link", [True, False])
def test_pivots_prune_most_pairs_without_false_negatives(monkeypatch, every_link):
    rng = np.random.default_rng(12)
    starts = rng.integers(0, 5, 900) * 90 + rng.integers(0, 25, 900)
    sets = [start + np.flatnonzero(rng.random(100) < 0.97) for start in starts]
    assert (
        assert_join_matches_brute_force(monkeypatch, sets, every_link)
        < len(sets) ** 2 / 3
    )


@pytest.mark.parametrize("every_link", [True, False])
def test_dense_cluster_needs_few_distance_computations_per_member(
    monkeypatch, every_link
):
    rng = np.random.default_rng(25)
    sets = [
        np.setxor1d(np.arange(200), rng.choice(400, 12, replace=False))
        for _ in range(1_000)
    ]
    assert assert_join_matches_brute_force(
        monkeypatch, [*sets, np.arange(30, 200)], every_link
    ) < 10 * len(sets)


@pytest.mark.parametrize("seed", range(8))
def test_tile_link_counts_include_duplicates_and_skip_already_compared_pairs(seed):
    rng, n_sets = np.random.default_rng(seed), 240
    bases = [np.arange(100) + start for start in rng.choice([0, 6, 30, 200], n_sets)]
    sets = [
        np.setxor1d(base, rng.choice(320, rng.integers(14), replace=False))
        for base in bases
    ]
    earlier_groups = [np.flatnonzero(rng.random(3) < seed / 10) for _ in sets]
    copies = rng.integers(1, 4, n_sets)
    region = Region(*map(np.flatnonzero, rng.random((2, n_sets)) < 0.8))

    def is_new_link(a: int, b: int) -> bool:
        left = set(sets[a].tolist())
        right = set(sets[b].tolist())
        return (
            a != b
            and 100 * len(left & right) >= 85 * len(left | right)
            and not set(earlier_groups[a]) & set(earlier_groups[b])
        )

    residuals = [np.setxor1d(elements, sets[0]) for elements in sets]
    space = MetricSpace(
        np.array([len(elements) for elements in sets]),
        residuals,
        copies,
        earlier_groups,
        0.15,
        every_link=True,
    )
    expected = [
        sum(copies[b] for b in region.residents if is_new_link(a, b))
        for a in region.visitors
    ]
    assert space.join(region)[1][region.visitors].tolist() == expected
