"""Queries for sampling, train/test splits, rule-based scoring and noise injection."""

from pyspark.sql import DataFrame, SparkSession

from tabulark.ml.task import TEST_SIZES
from tabulark.operators import labelling, sampling
from tabulark.operators.synthetic import NULL_FRACTIONS, LABEL_NOISE, OVERDUE_RULES
from tabulark.sources.tables import read_table


def _read_loan_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loans").select("loan_id", "is_overdue")


def capped_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two reproducible loan samples of approximately 200,000 and 1,000 rows."""
    loans = read_table(spark, data_dir, "loans").select(
        "loan_id", "reader_id", "is_overdue"
    )
    return sampling.capped_samples(loans, [sampling.DEFAULT_CAP, 1000]).select(
        "cap", *loans.columns
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each loan to the train or test split for every supported test size."""
    splits = sampling.holdout_splits(_read_loan_labels(spark, data_dir), TEST_SIZES)
    return splits.select("test_pct", "loan_id", "is_overdue", "split")


def rule_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each open loan's overdue risk using weighted rules."""
    return labelling.rule_score(
        read_table(spark, data_dir, "open_loans"), OVERDUE_RULES
    ).select("loan_id", "score")


def bernoulli_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a Bernoulli label for each open loan, using its rule score as the positive-class probability."""
    return labelling.bernoulli_label(
        rule_score(spark, data_dir), "score", "drawn_label", key=["loan_id"]
    )


def flip_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan labels alongside a noisy copy with exactly 10% of the labels flipped."""
    return labelling.flip_labels(
        _read_loan_labels(spark, data_dir), "is_overdue", "noisy_label", LABEL_NOISE
    )


def overdue_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate random days overdue and fines for overdue loans, and zeros for all other loans."""
    return labelling.overdue_charges(
        _read_loan_labels(spark, data_dir), "is_overdue", "drawn_days", "drawn_fine"
    )


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set exactly 2% of prior loan counts and 3% of distances to null, and flag the affected rows."""
    loans = read_table(spark, data_dir, "loans").select("loan_id", *NULL_FRACTIONS)
    flag_cols = {
        "reader_total_loans": "total_blanked",
        "distance_km": "distance_blanked",
    }
    return labelling.inject_nulls(loans, NULL_FRACTIONS, flag_cols)
