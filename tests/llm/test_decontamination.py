"""Tests for index-based decontamination, using a brute-force sliding-window search as the reference."""

import random

from cohortmill.llm import phrase_index
from cohortmill.llm.decontamination import (
    measure_contamination,
    drop_contaminated,
    build_temporary_index,
)
from cohortmill.sources.storage import create_small_df
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    make_text,
    add_conflicting_columns,
    words,
)

BENCHMARK_ITEMS = [
    (1, ", ".join(words(2, 25)).upper()),
    (2, " ".join(words(3, 30_000)[-14:])),
    (10, "TWO... words!"),
    (10, "TWO... words!"),
    (9, "two words"),
    (11, "Émile"),
    (12, "xyz " * 12),
    (13, " ".join([*words(1, 9), "unseen"])),
    (None, make_text(6, 10)),
    (14, None),
    (15, "?!"),
]


def benchmark(spark, items):
    return create_small_df(spark, items, "item_id bigint, text string").coalesce(1)


def test_matches_brute_force_on_edge_cases(spark, odd_docs):
    index = build_temporary_index(odd_docs)
    for items in (BENCHMARK_ITEMS, []):
        result = measure_contamination(index, benchmark(spark, items))
        assert_same_rows(
            result.collect(),
            brute_force.compute_contamination(EDGE_CASE_ROWS, items, 10),
        )


def test_exact_and_proximity_matches_do_not_span_documents(
    spark, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(phrase_index, "SEGMENT_BYTES", 200)
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(rng.choices("abcdefg", k=rng.randrange(12))))
        for doc_id in range(150)
    ]
    items = [
        (item_id, " ".join(rng.choices("abcdefg", k=rng.randint(2, 4))))
        for item_id in range(30)
    ]
    rows, items = [*rows, (150, "rare a"), (151, "b lone")], [
        *items,
        (30, "rare lone"),
        (31, "a rare"),
    ]
    index = build_temporary_index(documents(spark, rows))
    exact_matches = measure_contamination(index, benchmark(spark, items), window=3)
    assert_same_rows(
        exact_matches.collect(), brute_force.compute_contamination(rows, items, 3)
    )

    proximity_matches = measure_contamination(
        index, benchmark(spark, items), window=4, slop=2
    ).select("doc_id", "item_ids")
    expected = [
        (
            doc_id,
            [
                item_id
                for item_id, phrase in items
                if brute_force.occurs_nearby(phrase.split(), text.split(), 2)
            ],
        )
        for doc_id, text in rows
    ]
    assert_same_rows(proximity_matches.collect(), expected)


def test_drop_contaminated_keeps_clean_rows_unchanged(spark, odd_docs):
    contamination = brute_force.compute_contamination(
        EDGE_CASE_ROWS, BENCHMARK_ITEMS, 10
    )
    clean_rows = [
        row
        for row, (*_, contaminated) in zip(EDGE_CASE_ROWS, contamination)
        if not contaminated
    ]
    result = drop_contaminated(odd_docs, benchmark(spark, BENCHMARK_ITEMS))
    assert result.columns == odd_docs.columns and len(clean_rows) < len(EDGE_CASE_ROWS)
    assert_same_rows(result.collect(), add_conflicting_columns(clean_rows))


def test_empty_input(spark, no_docs):
    assert measure_contamination(
        build_temporary_index(no_docs), benchmark(spark, BENCHMARK_ITEMS)
    ).isEmpty()
