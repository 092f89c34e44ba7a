from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.test_components import flood_fill_components
from tiescape.llm import set_join
from tiescape.llm.cliques import near_centre, reaching_anchor
from tiescape.llm.ngram_join import drop_near_duplicates, ngram_classes


def make_edited_text(seed, n_edits, prefix="w"):
    """Return a 200-word text with ``n_edits`` randomly chosen words replaced."""
    words = [f"{prefix}{position}" for position in range(200)]
    for position in np.random.default_rng(seed).choice(200, n_edits, replace=False):
        words[position] = f"edit{seed}"
    return " ".join(words)


@pytest.fixture
def tile_rows(monkeypatch):
    """Record how many rows each join sends to the pairwise comparison tiles."""
    row_counts, original_tiles = [], set_join._tiles

    def tiles_spy(*args):
        tiles_df = original_tiles(*args)
        row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(set_join, "_tiles", tiles_spy)
    return row_counts


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 30), max_size=6), min_size=1), st.integers(5, 10)
)
def test_sets_near_centre_form_a_clique(changes, threshold_tenths):
    sets = [set(range(20)) ^ change for change in changes]
    threshold = Fraction(threshold_tenths, 10)
    arrays = [np.array(sorted(elements), np.uint64) for elements in sets]
    is_near = near_centre(arrays, np.arange(len(sets)) < 3, threshold)
    for left, right in combinations([sets[i] for i in np.flatnonzero(is_near)], 2):
        assert Fraction(len(left & right), len(left | right)) >= threshold


def test_counts_clique_links_without_pairwise_comparison(frame, tile_rows):
    docs = frame([(i, make_edited_text(i, 1 + i % 2)) for i in range(3000)])
    rows = ngram_classes(docs, tile_docs=16).collect()
    assert len(rows) == 3000 and {(row.component_id, row.n_links) for row in rows} == {
        (0, 2999)
    }
    assert tile_rows == [0]


def test_counts_clique_and_non_clique_links_exactly_once(frame, tile_rows):
    edit_counts = [1, 1, 1, 1, 2, 2, 2, 3, 4, 9]
    texts = [make_edited_text(i, edit_counts[i % 10], "vww"[i % 3]) for i in range(300)]
    texts = texts[::-1] + texts[:40]
    sets = [set(zip(*(text.split()[offset:] for offset in range(5)))) for text in texts]
    links = [
        (left, right)
        for left, right in combinations(range(len(texts)), 2)
        if 5 * len(sets[left] & sets[right]) >= 4 * len(sets[left] | sets[right])
    ]
    components = flood_fill_components(links)
    n_links = np.bincount(np.ravel(links), minlength=len(texts))
    result_df = ngram_classes(frame(list(enumerate(texts))), tile_docs=8)
    assert sorted(result_df.select("doc_id", "component_id", "n_links").collect()) == [
        (doc_id, min(components.get(doc_id, [doc_id])), n_links[doc_id])
        for doc_id in range(len(texts))
    ]
    assert tile_rows[0] > 0


def test_anchor_reachability_is_transitive_and_excludes_disconnected_witnesses():
    sets = [
        np.arange(start, start + 9, dtype=np.uint64)
        for start in (50, 0, 0, 1, 2, 4, 51)
    ]
    is_reachable = reaching_anchor(sets, np.arange(len(sets)) < 3, Fraction(4, 5))
    assert np.flatnonzero(is_reachable).tolist() == [1, 2, 3, 4]


def test_deduplicates_non_clique_component_without_pairwise_comparison(
    frame, tile_rows
):
    # Texts with four edits are similar to the lightly edited texts, but not to each other.
    texts = [make_edited_text(i, 4 * (i % 2)) + f" end{i}" for i in range(1500)]
    assert not brute_force.is_similar(
        *(brute_force.shingles(texts[i], 5) for i in (1, 3)), 0.8
    )
    deduplicated_df = drop_near_duplicates(frame(list(enumerate(texts))), tile_docs=32)
    assert [row.doc_id for row in deduplicated_df.collect()] == [0] and tile_rows == [0]


def test_deduplication_keeps_one_document_per_component(frame):
    edit_counts = [1, 2, 3, 3, 4, 4, 5, 5, 6, 9]
    texts = [make_edited_text(i, edit_counts[i % 10], "vww"[i % 3]) for i in range(300)]
    rows = list(enumerate(texts[::-1] + texts[:40]))
    classes = brute_force.find_similarity_classes(
        {doc_id: brute_force.shingles(text, 5) for doc_id, text in rows}, 0.8
    )
    kept_ids = sorted(
        row.doc_id for row in drop_near_duplicates(frame(rows), tile_docs=8).collect()
    )
    assert (
        kept_ids == sorted({component for _, _, component, _ in classes})
        and len(kept_ids) > 2
    )
