"""Generate synthetic library loans with a known signal, for testing profiles and models at any scale."""

import math
from operator import eq, gt, lt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.functions.draws import DEFAULT_SEED, RowRandomizer
from tabulark.operators.labelling import (
    Rule,
    bernoulli_label,
    flip_labels,
    inject_nulls,
    overdue_charges,
    rule_score,
)

DEFAULT_ROWS = 2_000_000

# Each rule's contribution to the probability that a loan is overdue, in percentage points.
OVERDUE_RULES = (
    Rule("reader_prev_overdue", gt, 3, points=40),
    Rule("distance_km", gt, 5, points=30),
    Rule("reader_age", lt, 18, points=15),
    Rule("loan_period_days", eq, 14, points=15),
)

# Categories and distribution parameters for the demo table.
GENRES = (
    "fiction",
    "science",
    "history",
    "children",
    "tech",
    "philosophy",
    "art",
    "medicine",
)
LOAN_PERIODS = (14, 21, 30)
MEAN_DISTANCE_KM = 3.0
LABEL_NOISE = 0.1
NULL_FRACTIONS = {"reader_total_loans": 0.02, "distance_km": 0.03}

_ROWS_PER_TASK = 2_000_000


def synthetic_loans(
    spark: SparkSession, n: int = DEFAULT_ROWS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate `n` loans labelled according to `OVERDUE_RULES`, with exact fractions of flipped labels and nulls.

    Every value is a function of `loan_id` and the seed, so no rows are shuffled. Labels are generated before nulls
    are injected, and charges are derived from the noisy label.
    """
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(n / _ROWS_PER_TASK)
    )
    randomizer = RowRandomizer(F.col("id"), seed)
    loans_df = spark.range(1, n + 1, numPartitions=n_partitions).select(
        F.col("id").alias("loan_id"),
        randomizer.integer("reader", 1000, 49_999).alias("reader_id"),
        randomizer.integer("book", 1, 14_999).alias("book_id"),
        randomizer.choice("genre", GENRES).alias("genre"),
        randomizer.integer("year", 1950, 2024).alias("year_published"),
        randomizer.choice("period", LOAN_PERIODS).alias("loan_period_days"),
        randomizer.integer("age", 7, 84).alias("reader_age"),
        randomizer.integer("loans", 0, 199).cast("double").alias("reader_total_loans"),
        randomizer.integer("overdues", 0, 19)
        .cast("double")
        .alias("reader_prev_overdue"),
        (F.rint(randomizer.exponential("distance", MEAN_DISTANCE_KM) * 10) / 10).alias(
            "distance_km"
        ),
        randomizer.integer("copies", 1, 9).alias("copies_available"),
    )
    random_kwargs = {"seed": seed, "key": ["loan_id"]}
    labelled_df = bernoulli_label(
        rule_score(loans_df, OVERDUE_RULES), "score", "true_label", **random_kwargs
    )
    noisy_df = flip_labels(
        labelled_df, "true_label", "is_overdue", LABEL_NOISE, **random_kwargs
    )
    charges_df = overdue_charges(
        noisy_df, "is_overdue", "days_overdue", "fine_amount", **random_kwargs
    )
    return inject_nulls(charges_df, NULL_FRACTIONS, **random_kwargs).select(
        *loans_df.columns, "days_overdue", "fine_amount", "is_overdue"
    )
