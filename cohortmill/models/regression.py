"""Regression-based norms: each subtest's expected score as a quadratic function of age plus a gender effect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.assessments import GENDER_LABELS, has_valid_age, has_valid_score

CENTRE_AGE = 40
MIN_ROWS = 10

# x is the age in decades relative to CENTRE_AGE, q is x squared and y is the score.
_TERMS = "xqy"
_PRODUCTS = ("xx", "xq", "qq", "xy", "qy", "yy")


def fit_norms(results_df: DataFrame) -> DataFrame:
    """Fit ``intercept + age_slope * x + age_curve * x**2 + female_effect`` to each subtest by least squares.

    All subtests are fitted in one pass. Centring the terms within each gender removes the intercept and the
    gender effect (Frisch-Waugh-Lovell), which leaves two equations that are solved in closed form. The
    coefficients and ``rmse`` are null when the fit has no unique solution.
    """
    age_stats_df = (
        results_df.where(
            has_valid_score() & has_valid_age() & F.col("gender").isin(*GENDER_LABELS)
        )
        .groupBy("subtest_id", (F.col("gender") == "f").alias("female"), "age")
        .agg(
            F.count("*").alias("rows"),
            F.avg("raw_score").alias("y"),
            F.var_pop("raw_score").alias("scatter"),
        )
        .withColumn("x", (F.col("age") - CENTRE_AGE) / 10)
        .withColumn("q", F.col("x") ** 2)
    )
    gender_stats_df = age_stats_df.groupBy("subtest_id", "female").agg(
        F.sum("rows").alias("row_count"),
        F.count("*").alias("ages"),
        F.expr("min(age) + max(age) AS age_sum"),
        F.expr("sum(rows * scatter) AS noise"),
        *(F.expr(f"sum(rows * {term}) / sum(rows) AS mean_{term}") for term in _TERMS),
        *(_centred_cross_product(a, b).alias(a + b) for a, b in _PRODUCTS),
    )
    subtest_stats_df = gender_stats_df.groupBy("subtest_id").agg(
        _has_unique_solution().alias("determined"),
        *(F.sum(name).alias(name) for name in ("row_count", "noise", *_PRODUCTS)),
        *(
            F.expr(f"max(mean_{term}) FILTER (WHERE female) AS female_{term}")
            for term in _TERMS
        ),
        *(
            F.expr(f"max(mean_{term}) FILTER (WHERE NOT female) AS male_{term}")
            for term in _TERMS
        ),
    )
    determinant = F.when(F.col("determined"), F.expr("xx * qq - xq * xq"))
    return (
        subtest_stats_df.where(F.col("row_count") >= MIN_ROWS)
        .withColumn("age_slope", F.try_divide(F.expr("xy * qq - qy * xq"), determinant))
        .withColumn("age_curve", F.try_divide(F.expr("qy * xx - xy * xq"), determinant))
        .withColumn(
            "intercept", F.expr("male_y - age_slope * male_x - age_curve * male_q")
        )
        .withColumn(
            "female_effect",
            F.expr(
                "female_y - age_slope * female_x - age_curve * female_q - intercept"
            ),
        )
        .withColumn(
            "rmse",
            F.expr(
                "sqrt((noise + abs(yy - age_slope * xy - age_curve * qy)) / row_count)"
            ),
        )
        .select(
            "subtest_id",
            "row_count",
            "intercept",
            "age_slope",
            "age_curve",
            "female_effect",
            "rmse",
        )
    )


def _centred_cross_product(a: str, b: str) -> Column:
    return F.expr(
        f"sum(rows * {a} * {b}) - sum(rows * {a}) * sum(rows * {b}) / sum(rows)"
    )


def _has_unique_solution() -> Column:
    """Check whether a subtest's fit is unique, using exact counts rather than a tolerance on the determinant.

    The fit is unique if both genders are present and no non-trivial quadratic in age is constant within each.
    That requires three distinct ages for one gender, or two ages per gender with different midpoints.
    """
    return F.expr(
        "count(*) = 2 AND (max(ages) > 2 OR (min(ages) = 2 AND min(age_sum) < max(age_sum)))"
    )
