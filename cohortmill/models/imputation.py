"""Impute missing education codes with naive Bayes over gender, country and score, stratified by age decade.

Age is the strongest predictor of education. Fitting the other features per decade lets the model fall back on the
decade's most frequent code where data is sparse, and limits an overrepresented respondent's skew to their own decade.
"""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.assessments import EDUCATION_LEVEL_CODES, has_valid_score
from cohortmill.functions.codes import to_int_code
from cohortmill.functions.dates import day_start
from cohortmill.functions.predicates import as_number, is_missing, is_true
from cohortmill.operators.joins import skew_aware_join
from cohortmill.operators.sizing import materialize, materialize_summary

# Pseudocounts that smooth each feature value towards the decade's class distribution. They are large because a
# respondent's results are far from independent observations.
SMOOTHING_PSEUDOCOUNTS = {"gender": 2000, "country": 2000, "score_band": 100}


def _decade() -> Column:
    return F.floor(as_number("age") / 10)


def _features() -> dict[str, Column]:
    """Return each feature with the decade, as structs of one schema. Struct fields compare null-safely in joins."""

    def build_feature_key(
        code: Column | None = None,
        subtest: Column | None = None,
        band: Column | None = None,
    ) -> Column:
        fields = [
            (code, "string", "code"),
            (subtest, "bigint", "subtest"),
            (band, "bigint", "band"),
        ]
        return F.struct(
            _decade().alias("decade"),
            *(F.lit(value).cast(dtype).alias(name) for value, dtype, name in fields),
        )

    # Log-scale bands work for every subtest, regardless of its score range.
    score_band = F.when(has_valid_score(), F.floor(4 * F.log1p("raw_score")))
    return {
        "decade": build_feature_key(),
        "gender": build_feature_key(F.col("gender")),
        "country": build_feature_key(F.col("country")),
        "score_band": build_feature_key(subtest=F.col("subtest_id"), band=score_band),
    }


@dataclass(frozen=True)
class EducationModel:
    """Class priors (``shares``) and each feature value's log-odds contribution to each code (``evidence``)."""

    shares: dict[int, float]
    evidence: DataFrame

    def predict(self, results: DataFrame) -> DataFrame:
        """Append the most likely ``predicted_code``. Feature values not seen in training are ignored."""
        if len(self.shares) < 2:
            return results.withColumn(
                "predicted_code", F.lit(next(iter(self.shares), None)).cast("int")
            )
        df = results.withColumns(
            {
                f"_for_{code}": F.lit(math.log(prior))
                for code, prior in self.shares.items()
            }
        )
        score_exprs = {
            f"_for_{code}": F.expr(f"_for_{code} + coalesce(odds_{code}, 0)")
            for code in self.shares
        }
        for feature, value in _features().items():
            lookup = self.evidence.where(F.col("feature") == feature)
            df = skew_aware_join(
                df.withColumn("_value", value), lookup, ["_value"], "left"
            )
            df = df.withColumns(score_exprs).drop(*lookup.columns)
        df = df.withColumn("_best", F.greatest(*score_exprs))
        predicted = F.coalesce(
            *(F.when(F.expr(f"_for_{code} = _best"), code) for code in self.shares)
        )
        return df.select(*results.columns, predicted.alias("predicted_code"))


def train(labelled: DataFrame) -> EducationModel:
    """Fit the model in one aggregation pass over rows whose education level is in ``EDUCATION_LEVEL_CODES``."""
    features = _features()
    stack_args = [
        arg for feature, value in features.items() for arg in (F.lit(feature), value)
    ]
    count_exprs = [
        F.expr(f"count_if(education_level = {code}) AS code_{code}")
        for code in EDUCATION_LEVEL_CODES
    ]
    counts = materialize(
        labelled.select(
            "*", F.stack(F.lit(len(features)), *stack_args).alias("feature", "_value")
        )
        .groupBy(features["decade"].alias("decade"), "feature", "_value")
        .agg(F.count("*").alias("rows"), *count_exprs)
    )
    decade_counts = counts.where("feature = 'decade'")
    totals = decade_counts.agg(
        *(F.sum(f"code_{code}") for code in EDUCATION_LEVEL_CODES)
    ).first()
    priors = {
        code: total / sum(totals)
        for code, total in zip(EDUCATION_LEVEL_CODES, totals)
        if total
    }

    # Smooth towards the global prior with a pseudocount of 1, so no code has zero probability in any decade.
    decade_priors = decade_counts.selectExpr(
        "decade",
        *(
            f"(code_{code} + {prior}D) / (rows + 1) AS mix_{code}"
            for code, prior in priors.items()
        ),
    )
    pseudocount = F.coalesce(
        *(
            F.when(F.col("feature") == feature, count)
            for feature, count in SMOOTHING_PSEUDOCOUNTS.items()
        )
    )
    log_odds_exprs = [
        f"ln(if(feature = 'decade', mix_{code} / {prior}D, (code_{code} / mix_{code} + pseudo) / (rows + pseudo))) "
        f"AS odds_{code}"
        for code, prior in priors.items()
    ]
    evidence = skew_aware_join(counts, decade_priors, ["decade"]).withColumn(
        "pseudo", pseudocount
    )
    return EducationModel(
        priors,
        materialize_summary(evidence.selectExpr("feature", "_value", *log_odds_exprs)),
    )


def impute_education(results: DataFrame, train_before: date) -> DataFrame:
    """Train on labelled results taken before ``train_before``, and predict codes for missing and holdout rows.

    ``row_role`` is 'missing' for rows without an education level and 'holdout' for labelled rows that were
    excluded from training.
    """
    is_labelled = F.col("education_level").isin(*EDUCATION_LEVEL_CODES)
    is_before_cutoff = is_true(F.col("taken_at") < day_start(train_before))
    role = F.when(is_missing(results, "education_level"), "missing").when(
        is_labelled & ~is_before_cutoff, "holdout"
    )
    model = train(results.where(is_labelled & is_before_cutoff))
    return model.predict(results.withColumn("row_role", role).dropna(subset="row_role"))


def holdout_accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of holdout rows predicted correctly, or None if there are no holdout rows."""
    is_correct = F.col("predicted_code").eqNullSafe(to_int_code("education_level"))
    return (
        predictions.where("row_role = 'holdout'")
        .agg(F.avg(is_correct.cast("double")))
        .first()[0]
    )
