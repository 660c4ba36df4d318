import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from oddsmith.frames import create_df_from_rows
from oddsmith.llm import jaccard_join as join
from oddsmith.llm import cells, crowds, jobs, shingles
from oddsmith.llm.arrays import RaggedArray
from oddsmith.llm.components import connected_components
from oddsmith.llm.set_skipping import BlockIndex
from oddsmith.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    mutate_text,
    generate_text,
    split_words,
    with_conflicting_columns,
)


def shingle_set(text: str | None) -> set:
    words = split_words(ascii_lower(text))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_clusters(ids: list, texts: list, percent: int = 75) -> list[tuple]:
    sets = [shingle_set(text) for text in texts]
    clusters, link_counts = list(range(len(sets))), [0] * len(sets)
    for a, b in combinations(range(len(sets)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= percent * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            clusters = [
                clusters[a] if cluster == clusters[b] else cluster
                for cluster in clusters
            ]
    cluster_id_pairs = [
        (cluster, doc_id)
        for cluster, doc_id in zip(clusters, ids)
        if doc_id is not None
    ]
    min_id_by_cluster = dict(sorted(cluster_id_pairs, reverse=True))
    return sorted(
        zip(ids, map(len, sets), map(min_id_by_cluster.get, clusters), link_counts),
        key=str,
    )


def numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{i}" for i in range(start, end))


@pytest.mark.parametrize(
    "threshold", [Fraction(percent, 100) for percent in (20, 50, 75, 90, 100)]
)
def test_block_index_finds_all_matches(threshold):
    rng = random.Random(1)
    sets = []
    for _ in range(25):
        base_set = set(rng.sample(range(60), rng.randint(1, 40)))
        sets += [
            base_set ^ set(rng.sample(range(60), rng.randint(0, 8))) or {0}
            for _ in range(10)
        ]
    ragged_sets = RaggedArray.of_lists(pa.array(map(sorted, sets)))
    sizes = ragged_sets.lengths + np.array([rng.choice([0, 0, 2]) for _ in sets])
    matches = list(
        BlockIndex(ragged_sets, sizes, threshold).partners(ragged_sets, sizes)
    )
    for i, query_set in enumerate(sets):
        overlaps = np.array([len(query_set & other) for other in sets])
        expected = np.flatnonzero(overlaps >= threshold * (sizes[i] + sizes - overlaps))
        assert matches[i].tolist() == expected.tolist()


def test_similar_sets_reuse_one_index_search(monkeypatch):
    sets = RaggedArray.of_lists(
        pa.array([sorted(set(range(50)) - {omitted}) for omitted in range(50)])
    )
    index = BlockIndex(sets, sets.lengths, Fraction(3, 4))
    search_calls = []
    original_search = index._search
    monkeypatch.setattr(
        index,
        "_search",
        lambda *args: search_calls.append(args) or original_search(*args),
    )
    assert [len(matches) for matches in index.partners(sets, sets.lengths)] == [50] * 50
    assert len(search_calls) == 1


@pytest.mark.parametrize(
    "heavy", [1500, crowds.HEAVY_TOKENS], ids=["cliques", "searches"]
)
def test_join_matches_brute_force_when_groups_are_split(unmerged, monkeypatch, heavy):
    monkeypatch.setattr(cells, "MAX_CELL_TOKENS", 1500)
    monkeypatch.setattr(crowds, "HEAVY_TOKENS", heavy)
    monkeypatch.setattr(shingles, "LOTTERY_ODDS", 8)
    original = generate_text(3, 150)
    shared_prefix = generate_text(4, 80)
    texts = [
        *EDGE_CASE_TEXTS,
        mutate_text(EDGE_CASE_TEXTS[-1], 100, 0),
        *(mutate_text(original, seed % 7, seed) for seed in range(120)),
        *[original.upper(), original.replace(" ", "\n\t")] * 15,
        *(
            f"{shared_prefix} {generate_text(100 + suffix_len, suffix_len)}"
            for suffix_len in range(1, 40)
        ),
        *(numbered_words(start, start + 60) for start in range(0, 60, 6)),
        # The first pair shares 3 of 4 shingles (at the threshold), the second 3 of 5 (below it).
        *(numbered_words(500, end) for end in (507, 508)),
        *(numbered_words(600, end) for end in (607, 609)),
        *(
            "ONE",
            "one two",
            "one  two",
            "two one",
            "É",
            "é",
            None,
            "no id",
            "twice",
            "twice",
        ),
    ]
    ids = [*random.Random(0).sample(range(-500, 500), len(texts) - 3), None, 900, 900]
    docs = with_conflicting_columns(documents(unmerged, texts, ids))
    actual = sorted(map(tuple, join.jaccard_join(docs).collect()), key=str)
    assert actual == brute_force_clusters(ids, texts)


@pytest.mark.parametrize("percent", [10, 75, 100])
def test_prefilter_drops_unique_texts_without_losing_links(spark, monkeypatch, percent):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    candidate_counts = []

    def lookup_spy(df, lookup_df, keys, count, like):
        candidate_counts.append(count)
        return joins.lookup(df, lookup_df, keys, count, like)

    monkeypatch.setattr(shingles, "lookup", lookup_spy)
    # Each pair shares 3 of 4 shingles, so it has the most unshared shingles that a link allows.
    borderline_texts = [
        numbered_words(start, start + length)
        for start in range(0, 400, 10)
        for length in (7, 8)
    ]
    texts = [
        *borderline_texts,
        borderline_texts[0],
        *(generate_text(seed, 200) for seed in range(100, 300)),
    ]
    ids = list(range(len(texts)))
    rows = join.jaccard_join(documents(spark, texts), percent / 100).collect()
    assert sorted(map(tuple, rows), key=str) == brute_force_clusters(
        ids, texts, percent
    )
    assert candidate_counts[0] <= len(borderline_texts)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark, monkeypatch):
    monkeypatch.setattr(cells, "MAX_CELL_TOKENS", 1000)
    monkeypatch.setattr(crowds, "HEAVY_TOKENS", 1500)
    # Of these three near-duplicate groups, only the first two are similar enough to be linked.
    base_texts = [numbered_words(start, start + 200) for start in (0, 27, 60)]
    unrelated = generate_text(6, 60)
    near_duplicates = [
        mutate_text(base_texts[seed % 3], seed % 8, seed) for seed in range(150)
    ]
    texts = [*near_duplicates, unrelated, unrelated, unrelated, "", None, "alone"]
    ids = [*range(150, 0, -1), None, 170, 170, 171, 172, None]
    docs = with_conflicting_columns(documents(spark, texts, ids))
    deduped_df = join.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = {component for _, _, component, _ in brute_force_clusters(ids, texts)}
    assert sorted((row.doc_id for row in deduped_df.collect()), key=str) == sorted(
        expected, key=str
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_large_near_duplicate_cluster_has_linear_shuffle_volume(
    spark, monkeypatch, count_links
):
    monkeypatch.setattr(cells, "MAX_CELL_TOKENS", 4000)
    monkeypatch.setattr(crowds, "HEAVY_TOKENS", 4000)
    original_meet = cells.SetPartitioning._meet
    shuffle_volumes = []

    def meet_spy(partitioning, assignments_df):
        shuffle_volumes.append(sum(row.load for row in assignments_df.collect()))
        return original_meet(partitioning, assignments_df)

    monkeypatch.setattr(cells.SetPartitioning, "_meet", meet_spy)
    # Every word is replaced in some copies, so no shingle is common to the whole cluster.
    texts = [
        f"{numbered_words(0, i % 104)} own{i} {numbered_words(i % 104 + 1, 104)}"
        for i in range(3000)
    ]
    docs = documents(spark, texts + texts[:10])
    rows = join.jaccard_join(docs, count_links=count_links).collect()
    assert {row.component_id for row in rows} == {0}
    assert not count_links or {row.n_links for row in rows} == {3009}
    assert sum(shuffle_volumes) < 2 * 3000 * 100


def test_chain_forms_one_connected_component(spark):
    nodes = random.Random(2).sample(range(10**9), 24)
    edges = [*pairwise(nodes[:20]), *pairwise(nodes[20:])]
    labels_df, node_count = connected_components(
        create_df_from_rows(spark, edges, "a bigint, b bigint")
    )
    label_by_node = dict(labels_df.collect())
    assert node_count == 24
    assert [label_by_node[node] == label_by_node[nodes[0]] for node in nodes] == [
        True
    ] * 20 + [False] * 4
    assert len(set(label_by_node.values())) == 2


def test_handles_empty_input(spark):
    assert join.jaccard_join(documents(spark, [])).collect() == []


def test_near_duplicate_groups_job_matches_brute_force(spark, small_dir, small_texts):
    actual = sorted(
        map(tuple, jobs.near_duplicate_groups(spark, small_dir).collect()), key=str
    )
    assert actual == brute_force_clusters(list(small_texts), list(small_texts.values()))
