"""Raking: weight each country to match the overall marginal distributions of gender, age and education."""

from collections import Counter

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from cohortmill.assessments import (
    GENDER_LABELS,
    EDUCATION_LEVEL_CODES,
    age_band,
    has_valid_age,
)
from cohortmill.functions.codes import to_int_code
from cohortmill.operators.sizing import materialize

MARGINS = ("gender", "age_band", "education_code")


def compute_raking_weights(results: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute the row ``weight`` for each country and combination of ``MARGINS`` by iterative proportional fitting.

    An iteration rescales each margin in turn to match its overall distribution. Rows in the same cell always
    share a weight, so the fit runs on cell counts: at most 160 per country (two genders, ten age bands and
    eight education codes). Countries are independent, so all iterations share one shuffle.
    """
    is_valid = (
        F.col("gender").isin(*GENDER_LABELS)
        & has_valid_age()
        & F.col("education_level").isin(*EDUCATION_LEVEL_CODES)
    )
    cell_counts = materialize(
        results.where(is_valid & F.col("country").isNotNull())
        .groupBy(
            "country",
            "gender",
            age_band().alias("age_band"),
            to_int_code("education_level").alias("education_code"),
        )
        .agg(F.count("*").alias("row_count"))
    )
    overall_counts = (
        cell_counts.groupBy(*MARGINS)
        .agg(F.sum("row_count").alias("row_count"))
        .collect()
    )

    country_total = F.sum("row_count").over(Window.partitionBy("country"))
    fitted = cell_counts.repartition("country").select(
        "*",
        F.col("row_count").cast("double").alias("mass"),
        *(
            (country_total * _share(overall_counts, margin)).alias(f"target_{margin}")
            for margin in MARGINS
        ),
    )
    adjustments = [
        F.col("mass")
        * F.col(f"target_{margin}")
        / F.sum("mass").over(Window.partitionBy("country", margin))
        for margin in MARGINS
    ]
    for adjusted_mass in adjustments * iterations:
        fitted = fitted.withColumn("mass", adjusted_mass)
    return fitted.select(
        *cell_counts.columns, (F.col("mass") / F.col("row_count")).alias("weight")
    )


def _share(overall_counts: list[Row], margin: str) -> Column:
    """Return the fraction of all rows that fall in a cell's category of ``margin``."""
    category_counts = Counter()
    for cell in overall_counts:
        category_counts[cell[margin]] += cell.row_count
    shares = [
        F.when(F.col(margin) == category, count / category_counts.total())
        for category, count in category_counts.items()
    ]
    return F.coalesce(*shares, F.lit(0.0))
