"""Brute-force reference implementations of the corpus operators, over lists of ``(doc_id, text)``."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby


def id_order(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0


def shingle_set(text: str | None, n: int) -> set:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))}
        if words
        else set()
    )


def jaccard_components(rows, n: int, threshold: str) -> tuple[list[set[int]], Counter]:
    """Return each row's connected component (as row indexes) and its degree in the similarity graph."""
    shingle_sets = [shingle_set(text, n) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    degrees = Counter()
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and overlap >= Fraction(threshold) * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            degrees.update([left, right])
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    return components, degrees


def jaccard_groups(rows, n: int, threshold: str) -> list[tuple]:
    components, degrees = jaccard_components(rows, n, threshold)
    return [
        (
            doc_id,
            len(shingle_set(text, n)),
            min((rows[j][0] for j in components[i]), key=id_order),
            degrees[i],
        )
        for i, (doc_id, text) in enumerate(rows)
    ]


def remove_repeats(rows, width: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if counts[text[i : i + width]] > 1:
                duplicate_mask[i : i + width] = b"\1" * width
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", duplicate_mask)
        ]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(byte for byte, masked in zip(text, duplicate_mask) if not masked),
            )
        )
    return results


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def compute_contamination(rows, items, window: int) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for i in range(max(len(words) - window + 1, bool(words))):
            ngram_index[tuple(words[i : i + window])].add(item_id)
    results = []
    for doc_id, text in rows:
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for width, _ in groupby(sorted(map(len, ngram_index))):
            for i in range(len(words) - width + 1):
                if item_ids := ngram_index.get(tuple(words[i : i + width])):
                    matched_positions.update(range(i, i + width))
                    matched_ids |= item_ids
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_ids - {None}),
                bool(matched_positions),
            )
        )
    return results


def occurs_nearby(phrase: list[bytes], words: list[bytes], slop: int) -> bool:
    windows = (iter(words[i : i + len(phrase) + slop]) for i in range(len(words)))
    return any(all(term in window for term in phrase) for window in windows)
