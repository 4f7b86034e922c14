"""Shared column lists, schemas and ML task definitions for the lending library's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabulark.ml.task import Task
from tabulark.sources.tables import read_table

# Loan features available at checkout time.
LOAN_FEATURES = (
    "year_published",
    "loan_period_days",
    "reader_age",
    "reader_total_loans",
    "reader_prev_overdue",
    "distance_km",
    "copies_available",
)
# Numeric loan columns excluded from training: IDs, and values known only on return (target leakage).
NON_FEATURE_COLUMNS = ("loan_id", "reader_id", "book_id", "days_overdue", "fine_amount")
BOOK_FEATURES = (
    "year_published",
    "page_count",
    "price",
    "picture_share",
    "reading_level",
)
QUESTION_COLUMNS = tuple(f"q{number:03d}" for number in range(1, 121))

OVERDUE_TASK = Task("is_overdue", LOAN_FEATURES)
GENRE_TASK = Task("genre", BOOK_FEATURES)
LOAN_LIMIT_TASK = Task("loan_limit_days", BOOK_FEATURES)
RENEWAL_TASK = Task("would_renew", QUESTION_COLUMNS)

# Tables that chart and training requests may reference.
REQUESTABLE_DATASETS = ("loans", "books", "readers", "reader_surveys")

# Declared schema of the incoming loan CSV files.
LOAN_CSV_COLUMNS = {
    "loan_id": "bigint",
    "reader_id": "bigint",
    "book_id": "bigint",
    "genre": "string",
    "year_published": "int",
    "loan_period_days": "int",
    "reader_age": "int",
    "reader_total_loans": "double",
    "reader_prev_overdue": "double",
    "distance_km": "double",
    "copies_available": "int",
    "days_overdue": "double",
    "fine_amount": "double",
    "is_overdue": "int",
}


def loan_csv_schema() -> StructType:
    """Return `LOAN_CSV_COLUMNS` as a Spark schema."""
    return StructType.fromDDL(
        ", ".join(f"{name} {data_type}" for name, data_type in LOAN_CSV_COLUMNS.items())
    )


def read_labelled_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the closed loans whose `is_overdue` label is 0 or 1."""
    return read_table(spark, data_dir, "loans").filter("is_overdue IN (0, 1)")
