"""Donor retention model: predict which donors give again the following year.

The test year is the last complete year, just before the open year. The model is trained on earlier
years, and features only use data up to the year the prediction is made from.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, lag, lead, row_number

from obole.columns import AMOUNT, DONOR_KEY, OPEN_YEAR, YEAR
from obole.functions.arithmetic import sum_or_zero
from obole.models import logistic
from obole.plans.register import Register
from obole.session import materialize, new_scratch_folder

# Bucket boundaries for a donor's yearly total.
AMOUNT_THRESHOLDS = (15, 30, 50, 75, 100, 150, 250)


def build_donor_year_features(snapshot: Register) -> DataFrame:
    """Return one row per donor and donation year before the test year, with history to date."""
    donor_window = Window.partitionBy(*DONOR_KEY).orderBy(YEAR)
    test_year = col(OPEN_YEAR) - 1
    return (
        snapshot.gifts_with_open_year.filter(col(YEAR) <= test_year)
        .groupBy(*DONOR_KEY, YEAR, OPEN_YEAR)
        .agg(count("*").alias("n_rows"), sum_or_zero(AMOUNT).alias("amount"))
        .withColumns(
            {
                "years_given": row_number().over(donor_window),
                "gave_year_before": lag(YEAR)
                .over(donor_window)
                .eqNullSafe(col(YEAR) - 1),
                "returned": lead(YEAR).over(donor_window).eqNullSafe(col(YEAR) + 1),
                "is_test": col(YEAR) + 1 == test_year,
            }
        )
        .filter(col(YEAR) < test_year)
    )


def features() -> list[Column]:
    """Return the feature expressions over the output of ``build_donor_year_features``."""
    amount_bucket = sum(
        (col("amount") >= threshold).cast("int") for threshold in AMOUNT_THRESHOLDS
    )
    return [
        col("years_given") - 1,
        col("gave_year_before"),
        col("n_rows") > 1,
        amount_bucket,
    ]


def score_returns(snapshot: Register, model_dir: str) -> DataFrame:
    """Fit and save the model, then score the donors who gave in the year before the test year."""
    features_df = materialize(build_donor_year_features(snapshot))
    model = logistic.fit(
        features_df.filter(~col("is_test")), features(), col("returned")
    )
    model.save(model_dir)
    score = logistic.probability(model, features()).alias("score")
    return features_df.filter("is_test").select(
        *DONOR_KEY, "years_given", "returned", score
    )


def query_donor_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the donor retention model and score the last complete year as the test set."""
    return score_returns(
        Register.load(spark, data_dir).latest(), new_scratch_folder(spark)
    )
