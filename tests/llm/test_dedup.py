"""Tests for exact, near-duplicate and substring deduplication and decontamination against brute-force references."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from spintally.llm import jaccard
from spintally.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    find_leaks,
)
from spintally.llm.exact import drop_exact_duplicates, find_exact_duplicates
from spintally.llm.jaccard import drop_near_duplicates, find_jaccard_components
from spintally.llm.set_relations import Bundle, generate_candidate_pairs
from spintally.llm.substrings import remove_repeated_passages
from spintally.operators.joins import MAX_BROADCAST_ROWS
from spintally.session import configured
from tests.llm import plain
from tests.llm.plain import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_near_duplicates,
    to_multiset,
    split_words,
)
from tests.support import rows_moved, values


@pytest.fixture(params=["broadcast", "sieved", "shuffled"])
def any_plan(request, spark):
    """Run with each join strategy: broadcast the lookup tables, broadcast only their Bloom filters, or shuffle."""
    if request.param != "broadcast":
        request.getfixturevalue("as_if_large")
    with configured(
        spark, {MAX_BROADCAST_ROWS: "25"} if request.param == "sieved" else {}
    ):
        yield


def test_exact_dedup_keeps_one_row_per_group(spark, any_plan):
    same_prefix_rows = list(
        enumerate(
            ("p" * 300 + suffix for suffix in ["ab", "a b", "ba", "a\u00a0", "a\tb"]),
            start=6000,
        )
    )
    rows = generate_near_duplicates(1) + same_prefix_rows + EDGE_CASE_DOCUMENTS
    groups = {}
    for row in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups.setdefault("".join(split_words(row[1])), []).append(row)
    expected = Counter(
        (doc_id, group[0][0], len(group), rank == 0, "extra")
        for group in groups.values()
        for rank, (doc_id, _) in enumerate(group)
    )
    docs_df = make_documents_df(spark, rows)
    duplicates_df = find_exact_duplicates(docs_df.selectExpr("*", "'clash' AS kept"))
    assert (
        to_multiset(duplicates_df, "doc_id", "keep_id", "group_size", "kept", "digest")
        == expected
    )
    assert to_multiset(drop_exact_duplicates(docs_df), "*") == to_multiset(
        make_documents_df(spark, [group[0] for group in groups.values()]), "*"
    )


def test_block_skipping_candidate_pairs_match_brute_force():
    rng = random.Random(1)
    sizes = rng.choices(range(1, 12), k=300)
    entries = [
        (rng.randrange(6), size, max(size + rng.randrange(-3, 5), 0)) for size in sizes
    ]
    entries.sort(key=lambda entry: (entry[0], entry[1], -entry[2]))
    expected = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(entries), 2)
        if left[0] == right[0] and right[1] <= left[2] and left[1] <= right[2]
    ]
    assert (
        sorted(
            pair
            for batch in generate_candidate_pairs(*np.array(entries).T)
            for pair in zip(*batch)
        )
        == expected
    )


def test_pivot_based_links_match_brute_force():
    rng = random.Random(1)
    sets = [
        {element for element in range(40) if rng.random() < 1.1 - element / 40}
        for _ in range(60)
    ]
    left, right = (
        Bundle.from_bytes(
            Bundle.of(
                [bytes(16)] * 30,
                [1] * 30,
                [np.array(sorted(elements)) for elements in half],
            ).to_bytes()
        )
        for half in (sets[:30], sets[30:])
    )
    expected_links = np.array(
        [[5 * len(a & b) >= 3 * len(a | b) for b in sets] for a in sets[:30]]
    )
    assert 0.1 < expected_links.mean() < 0.9
    assert np.array_equal(left.links(right, Fraction(3, 5)), expected_links[:, 30:])
    assert np.array_equal(
        left.links(left, Fraction(3, 5)), np.triu(expected_links[:, :30], 1)
    )


@pytest.mark.parametrize(
    ("any_plan", "width", "threshold", "vocabulary"),
    [
        ("broadcast", 4, 0.85, 300),
        ("sieved", 4, 0.85, 300),
        ("sieved", 3, 0.4, 300),
        ("shuffled", 5, 0.8, 300),
        ("broadcast", 2, 0.5, 6),
        ("broadcast", 1, 1.0, 4),
    ],
    indirect=["any_plan"],
)
def test_components_and_links_match_brute_force(
    spark, monkeypatch, any_plan, width, threshold, vocabulary
):
    monkeypatch.setattr(jaccard, "_BUNDLE_SETS", 3)
    rows = (
        generate_near_duplicates(width, copies=25, vocabulary=vocabulary)
        + EDGE_CASE_DOCUMENTS
    )
    rows += rows[:40]
    components_df = find_jaccard_components(
        make_documents_df(spark, rows), width, threshold
    )
    assert to_multiset(components_df, "*") == plain.jaccard_components(
        rows, width, threshold
    )


def test_near_dedup_keeps_min_id_of_transitive_matches_at_threshold(spark):
    rows = [
        (-size, " ".join(f"w{i}" for i in range(size)))
        for size in (51, 64, 80, 100, 125, 157)
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, rows + EDGE_CASE_DOCUMENTS),
        shingle_words=1,
        threshold=0.8,
    )
    dropped_ids = (-64, -80, -100, 9005, 9009, 9012, 2**63 - 1)
    expected = [
        row
        for row in dict.fromkeys(rows + EDGE_CASE_DOCUMENTS)
        if row[0] not in dropped_ids
    ]
    assert to_multiset(deduplicated_df, "*") == to_multiset(
        make_documents_df(spark, expected), "*"
    )


def test_counts_links_in_large_cluster_without_materializing_pairs(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id", f"concat('{passage} ', least(id, 4000)) AS text"
    )
    with rows_moved(spark) as records_written:
        components_df = find_jaccard_components(docs_df)
    assert to_multiset(components_df, "component_id", "n_links") == {(0, 5999): 6000}
    assert records_written[0] < 100 * 6000


@pytest.mark.parametrize(
    ("any_plan", "window", "vocabulary"),
    [
        ("broadcast", 50, 300),
        ("sieved", 50, 300),
        ("shuffled", 50, 2),
        ("broadcast", 7, 4),
        ("broadcast", 1, 3000),
    ],
    indirect=["any_plan"],
)
def test_removed_passages_match_brute_force(spark, any_plan, window, vocabulary):
    periodic_rows = [
        (7000 + repeats, "tick tock tack " * repeats) for repeats in (16, 17, 40, 900)
    ]
    rows = (
        generate_near_duplicates(window, vocabulary=vocabulary)
        + periodic_rows
        + EDGE_CASE_DOCUMENTS
    )
    cleaned_rows = remove_repeated_passages(
        make_documents_df(spark, rows), window
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in cleaned_rows
    )
    assert actual == plain.remove_repeated_spans(rows, window)


def test_passage_removal_preserves_whitespace_in_remaining_text(spark):
    cleaned_df = remove_repeated_passages(
        make_documents_df(spark, [(1, "a b c"), (2, " é\n\na  b\tc\nx,  y a b c ")]),
        window=3,
    )
    assert values(cleaned_df, "doc_id", "text", "removed") == [
        (1, "a b c", []),
        (2, " é\n\nx,  y ", [(1, 4), (6, 9)]),
    ]


@pytest.mark.parametrize(
    ("threshold", "index_bytes"),
    [(0.8, 1 << 20), (0.3, 9000)],
    ids=["one pass", "several"],
)
def test_leaks_match_brute_force(spark, threshold, index_bytes):
    rows = generate_near_duplicates(1) + EDGE_CASE_DOCUMENTS
    excerpts = [
        " ".join(split_words(text)[: 2 + i % 90]).upper()
        for i, (_, text) in enumerate(rows[:90])
    ]
    items = [
        *enumerate(excerpts),
        (0, excerpts[0]),
        (500, None),
        (501, " ?! "),
        (None, "«Ünï», ÜNÏ…数字"),
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, rows),
        spark.createDataFrame(items, "item_id long, text string"),
        5,
        threshold,
        index_bytes,
    )
    assert to_multiset(
        leaks_df, "document.doc_id", "item_id", "containment"
    ) == plain.leaks(rows, items, 5, threshold)


def test_short_item_in_long_document_drops_only_contaminated_rows(spark, any_plan):
    # The benchmark question is synthetic.
    items_df = spark.createDataFrame(
        [(1, "Which of the seven moons rises first?")], "item_id long, text string"
    )
    contaminated_text = (
        "filler words " * 50_000 + "**which of the SEVEN\nmoons rises first**"
    )
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_DOCUMENTS,
            (9010, contaminated_text),
            (None, contaminated_text),
            (None, contaminated_text),
        ],
    )
    leaks_df = find_leaks(docs_df, items_df)
    report = to_multiset(
        build_contamination_report(docs_df, leaks_df),
        "contaminated",
        "n_items",
        "containment",
    )
    assert report == {(True, 1, 1.0): 3, (False, 0, 0.0): len(EDGE_CASE_DOCUMENTS)}
    assert to_multiset(drop_contaminated(docs_df, leaks_df), "*") == to_multiset(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), "*"
    )
    assert find_leaks(docs_df, items_df.limit(0)).isEmpty()
