"""A small synthetic corpus covering edge cases."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.sources.storage import create_small_df

# Extra columns whose names collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = [
    "row",
    "hash",
    "content",
    "rank",
    "identity",
    "text_key",
    "score",
    "slice",
    "shard",
    "_salt",
    "a.b",
]

_SYLLABLES = ["ba", "ke", "ni", "fu", "ga", "ve", "zé", "hü", "ja", "wy", "pe", "qua"]


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def make_text(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    rng, tokens = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.randint(0, 1)] = words(
            rng.getrandbits(32), rng.randint(0, 1)
        )
    return " ".join(tokens)


def _make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    base = make_text(1, 150)
    shared_passage = make_text(2, 90)
    long_text = make_text(3, 30_000)
    texts = [
        *(
            None,
            None,
            "",
            "",
            " \t\r\n\v\f",
            "one",
            "One",
            "two words",
            "two\twords ",
            "twowords",
            "\0",
            " ",
        ),
        *(
            "Émile ÉMILE émile",
            "é ΟΔΟΣ İ 한국어 😀 中文",
            "it's <|endoftext|> WE'LL 1234!?",
        ),
        *(base, base, base.upper(), base.replace(" ", "\n"), base + "  "),
        *(apply_random_edits(base, seed, seed % 5 + 1) for seed in range(25)),
        *(
            f"{make_text(10 + seed, seed * 3)} {shared_passage} {make_text(50 + seed, 40)}"
            for seed in range(12)
        ),
        *(
            long_text,
            apply_random_edits(long_text, 7, 40),
            "a" * 3000,
            "ab" * 201,
            "xyz " * 101,
            make_text(4, 80) * 2,
        ),
        *(make_text(100 + seed, seed * 7) for seed in range(20)),
    ]
    rows = [(37 * i % 101 - 5, text) for i, text in enumerate(texts)]
    duplicate_text = make_text(5, 100)
    unique_text = make_text(6, 100)
    return [
        *rows,
        (200, duplicate_text),
        (200, duplicate_text),
        (200, make_text(7, 30)),
        (None, base),
        (None, unique_text),
        (None, None),
    ]


EDGE_CASE_ROWS = _make_edge_case_rows()


def documents(spark: SparkSession, rows=EDGE_CASE_ROWS) -> DataFrame:
    """Build a DataFrame of ``doc_id, text`` plus the ``CONFLICTING_COLUMNS``, each filled with its own name."""
    docs = create_small_df(spark, rows, "doc_id bigint, text string")
    return docs.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    ).coalesce(3)


def add_conflicting_columns(rows) -> list[tuple]:
    return [(*row, *CONFLICTING_COLUMNS) for row in rows]
