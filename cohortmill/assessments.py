"""Shared definitions for assessment results: the default segment, labels and valid ranges."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.codes import to_int_code, label
from cohortmill.functions.predicates import as_number
from cohortmill.operators.changes import ChangeFeed
from cohortmill.operators.enrich import enrich
from cohortmill.operators.segments import Above, Equals, Segment
from cohortmill.operators.summaries import summarize
from cohortmill.sources.datasets import RESULT_SCHEMA

# Labels that replace gender codes in published output.
GENDER_LABELS = {"f": "Female", "m": "Male"}

# Valid ranges (inclusive). Out-of-range values are placeholders or data entry errors.
SCORE_RANGE = (0, 1000)
AGE_RANGE = (18, 110)

# Codes that correspond to an education level. They are categorical, not ordinal.
EDUCATION_LEVEL_CODES = (1, 2, 3, 4, 5, 6, 7, 8)

CURATED_SCHEMA = f"{RESULT_SCHEMA}, description string"
RESULT_CHANGES = ChangeFeed(key="result_id", version=("changed_at", "change_id"))

# Analysts use this query to verify a published segment. It ignores NaN and codes that overflow 32 bits.
SUMMARY_QUERY = """
SELECT gender, country,
       count(*) AS records,
       min(nanvl(try_cast(age AS DOUBLE), NULL)) AS min_age,
       min(nanvl(try_cast(raw_score AS DOUBLE), NULL)) AS min_raw_score,
       min(try_cast(try_cast(education_level AS DOUBLE) AS INT)) AS min_education
FROM {results}
GROUP BY gender, country
"""


def assessment_segment(
    gender: str | Column = "f",
    age_min: float | Column = 30,
    country: str | Column = "US",
    education_min: float | Column = 6,
    score_min: float | Column = 300,
) -> Segment:
    """Build a segment for one gender and country with exclusive lower bounds. Defaults to the daily segment."""
    return Segment(
        (
            Equals("gender", gender),
            Above("age", age_min),
            Equals("country", country),
            Above("education_level", education_min),
            Above("raw_score", score_min),
        )
    )


DEFAULT_SEGMENT = assessment_segment()
KEY_COLUMNS = DEFAULT_SEGMENT.columns


def cast_key_columns(results: DataFrame) -> DataFrame:
    """Cast age, education level and score to double, regardless of inferred type. Non-numeric strings become null."""
    numeric_columns = [
        criterion.column
        for criterion in DEFAULT_SEGMENT.criteria
        if isinstance(criterion, Above)
    ]
    return results.withColumns(
        {name: F.col(name).try_cast("double") for name in numeric_columns}
    )


def has_valid_score() -> Column:
    """Check that ``subtest_id`` is not null and ``raw_score`` is within ``SCORE_RANGE``."""
    return F.col("subtest_id").isNotNull() & F.col("raw_score").between(*SCORE_RANGE)


def has_valid_age() -> Column:
    return F.col("age").between(*AGE_RANGE)


def age_band() -> Column:
    """Return the age rounded down to a multiple of ten, or null if the age is invalid."""
    return F.when(has_valid_age(), (F.floor(F.col("age") / 10) * 10).cast("int"))


def describe(
    results: DataFrame, degrees: DataFrame, gender: str | None = None
) -> DataFrame:
    """Map gender codes to labels (only ``gender``, if given) and join in the education descriptions."""
    return enrich(
        results.withColumn("gender", label("gender", GENDER_LABELS, gender)),
        degrees,
        "education_level",
    )


def summarize_results(results: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute the ``SUMMARY_QUERY`` aggregates, grouped by the given columns."""
    minimums = {
        "min_age": as_number("age"),
        "min_raw_score": as_number("raw_score"),
        "min_education": to_int_code("education_level"),
    }
    return summarize(results, group_by, minimums)
