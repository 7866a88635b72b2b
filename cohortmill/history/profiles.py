"""Type 2 slowly changing dimension (SCD) history of each account's gender, country and education."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.predicates import as_number
from cohortmill.operators.ordered import lead, build_ordered_groups, row_number, lag


def build_profile_history(results: DataFrame) -> DataFrame:
    """Return one row per account and profile version, valid until the profile next changes.

    Timestamp ties are resolved by taking the maximum profile. Reverting to an earlier profile starts a new version.
    """
    profile = F.struct(
        "gender", "country", as_number("education_level").alias("education_level")
    )
    deduplicated = (
        results.dropna(subset=["user_id", "taken_at"])
        .groupBy("user_id", F.col("taken_at").alias("valid_from"))
        .agg(F.max(profile).alias("profile"))
    )
    versions = (
        build_ordered_groups(deduplicated, ["user_id"], ["valid_from"])
        .scan(profile_before=lag("profile"))
        .where(~F.col("profile").eqNullSafe(F.col("profile_before")))
        .scan(version_no=row_number(), valid_to=lead("valid_from"))
    )
    return versions.rows.select(
        "user_id", "version_no", "profile.*", "valid_from", "valid_to"
    )
