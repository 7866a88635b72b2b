"""Tests for license scanning on synthetic documents, checked against a set-based Dice coefficient."""

import random
import textwrap
from itertools import pairwise

import pytest

from cohortmill.llm.license_templates import COMMON_LICENSES, Template, read_templates
from cohortmill.llm.licenses import scan_licenses
from tests.comparing import assert_same_rows
from tests.llm.made_up import EDGE_CASE_ROWS, documents, apply_random_edits, make_text


def scan_texts(spark, texts, **options):
    rows = scan_licenses(documents(spark, list(enumerate(texts))), **options).collect()
    return [row.matches for row in sorted(rows)]


def test_identifies_each_template_inside_a_comment_block(spark):
    wrapped = [
        textwrap.indent(textwrap.fill(template.text, 60), " * ")
        for template in COMMON_LICENSES
    ]
    actual = scan_texts(
        spark, [f"{make_text(1, 50)} {text} {make_text(2, 50)}" for text in wrapped]
    )
    assert [[match[:2] for match in matches] for matches in actual] == [
        [(name, 1.0)] for name, _ in COMMON_LICENSES
    ]


def test_matches_edited_notices_spelling_variants_and_adjacent_notices(spark):
    apache = next(
        template.text
        for template in COMMON_LICENSES
        if template.license == "Apache-2.0"
    )
    two_notices = "Café.\nRELEASED under the MIT licence!\nAll rights reserved."
    edited, adjacent, unrelated = scan_texts(
        spark,
        [apply_random_edits(apache, 0, 3), two_notices, "My license is under the bed."],
    )
    assert [(match.license, 0.8 <= match.dice < 1) for match in edited] == [
        ("Apache-2.0", True)
    ]
    assert [
        (match.license, two_notices.encode()[match.start : match.end])
        for match in adjacent
    ] == [
        ("MIT", b"RELEASED under the MIT licence"),
        ("LicenseRef-All-Rights-Reserved", b"All rights reserved"),
    ]
    assert unrelated == []


def test_distinguishes_early_license_versions_from_later_ones(spark):
    notice = (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public "
        "License as published by the Free Software Foundation; either version {}, or (at your option) any later version"
    )
    actual = scan_texts(
        spark, [notice.format("General", 1), notice.format("Library General", 2)]
    )
    assert [[match.license for match in matches] for matches in actual] == [
        ["GPL-1.0"],
        ["LGPL-2.0"],
    ]


def test_size_pruning_has_no_false_negatives(spark):
    rng = random.Random(0)
    phrases = [" ".join(rng.choices("abcde", k=rng.randint(2, 25))) for _ in range(240)]
    templates = [Template(str(index), text) for index, text in enumerate(phrases[:40])]
    texts = phrases[40:]

    def find_best_match(text):
        bigrams = set(pairwise(text.split()))
        template_bigrams = [
            set(pairwise(template.text.split())) for template in templates
        ]
        scored = [
            (
                len(bigrams ^ other) - len(bigrams & other),
                index,
                2 * len(bigrams & other) / (len(bigrams) + len(other)),
            )
            for index, other in enumerate(template_bigrams)
        ]
        return [(str(index), dice) for _, index, dice in sorted(scored) if dice >= 0.6][
            :1
        ]

    actual = scan_texts(spark, texts, templates=templates, threshold=0.6)
    assert [[match[:2] for match in matches] for matches in actual] == [
        find_best_match(text) for text in texts
    ]
    assert 20 < sum(map(bool, actual)) < len(texts)


def test_edge_case_rows_have_no_license_and_long_text_is_fully_scanned(spark, odd_docs):
    assert_same_rows(
        scan_licenses(odd_docs).collect(),
        [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS],
    )
    (matches,) = scan_texts(
        spark, [make_text(0, 100_000) + " Licensed under CC BY-NC 4.0"]
    )
    assert [match.license for match in matches] == ["CC-BY-NC-4.0"]
    assert scan_texts(spark, [None]) == scan_texts(spark, ["word"]) == [[]]


def test_distinguishes_loaded_templates_from_revisions_and_embedded_notices(
    spark, tmp_path
):
    # Synthetic licenses: a long text that embeds a known notice, and a minor revision of it.
    original = f"{make_text(3, 2000)}\nAll rights reserved.\n{make_text(4, 1000)}"
    revised = apply_random_edits(original, 1, 60)
    for name, text in [
        ("Made Up-1.0.txt", original),
        ("Made Up-2.0", revised),
        ("blank.txt", ""),
    ]:
        (tmp_path / name).write_text(text, encoding="utf-8")
    templates = read_templates(spark, str(tmp_path))
    assert templates == [("Made Up-1.0", original), ("Made Up-2.0", revised)]
    texts = [
        apply_random_edits(original, 2, 10),
        f"Copyright 2026 Nobody\n\n{textwrap.fill(revised, 72)}",
    ]
    actual = scan_texts(spark, texts, templates=[*COMMON_LICENSES, *templates])
    assert [[match.license for match in matches] for matches in actual] == [
        ["Made Up-1.0"],
        ["Made Up-2.0"],
    ]
    with pytest.raises(ValueError, match="at most 100"):
        read_templates(spark, str(tmp_path), max_bytes=100)


def test_empty_input(no_docs):
    assert scan_licenses(no_docs).isEmpty()


def test_rejects_template_without_a_bigram(no_docs):
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(no_docs, [Template("X", "word")])
