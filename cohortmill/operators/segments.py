"""Segments: row filters defined by equality conditions and exclusive lower bounds."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.columns import all_of, any_of
from cohortmill.functions.predicates import greater_than, equals
from cohortmill.operators.checks import Check, constant, min_above, non_empty, not_null


@dataclass(frozen=True)
class Equals:
    column: str
    value: str | Column

    def holds(self) -> Column:
        return equals(self.column, self.value)

    def check(self) -> Check:
        return constant(self.column, self.value)


@dataclass(frozen=True)
class Above:
    column: str
    value: float | Column

    def holds(self) -> Column:
        return greater_than(self.column, self.value)

    def check(self) -> Check:
        return min_above(self.column, self.value)


@dataclass(frozen=True)
class Segment:
    """Filter criteria combined with AND. Values are literals, or columns when segments are defined in a table."""

    criteria: tuple[Equals | Above, ...]

    @property
    def columns(self) -> list[str]:
        return [criterion.column for criterion in self.criteria]

    def value_of(self, column: str) -> str | float | Column | None:
        """Return the criterion value for ``column``, or None if the segment does not filter on it."""
        return next(
            (
                criterion.value
                for criterion in self.criteria
                if criterion.column == column
            ),
            None,
        )

    def without(self, *columns: str) -> "Segment":
        return Segment(
            tuple(
                criterion
                for criterion in self.criteria
                if criterion.column not in columns
            )
        )

    def matches(self) -> Column:
        return all_of(criterion.holds() for criterion in self.criteria)

    def gate(self) -> list[Check]:
        """Return quality checks that the segment is non-empty, has no missing filter values and meets each criterion."""
        return [
            non_empty(),
            *map(not_null, self.columns),
            *(criterion.check() for criterion in self.criteria),
        ]


def select_segment(df: DataFrame, segment: Segment) -> DataFrame:
    """Return the rows that match the segment, including duplicates."""
    return df.where(segment.matches())


def select_segments(
    df: DataFrame, segments: Mapping[str, Segment], label_col: str
) -> DataFrame:
    """Select several segments in one scan, emitting each row once per matching segment, named in ``label_col``."""
    conditions = {name: segment.matches() for name, segment in segments.items()}
    matched_names = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    return (
        df.where(any_of(conditions.values()))
        .withColumn(label_col, F.explode(matched_names))
        .where(F.col(label_col).isNotNull())
    )
