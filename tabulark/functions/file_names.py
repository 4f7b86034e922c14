"""Validate and sanitize the names of uploaded files."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def has_csv_extension(file_name: Column) -> Column:
    """Check whether the untrimmed name ends in ``.csv`` (case-insensitive)."""
    return file_name.rlike(r"(?i)\.csv\z")


def clean_file_name(file_name: Column) -> Column:
    """Sanitize a file name to ASCII and prevent path traversal: ``../é 1.csv`` becomes ``e_1.csv``."""

    # Spark has no built-in Unicode normalization.
    @F.pandas_udf("string")
    def normalize_nfkd(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFKD")

    ascii_only = F.regexp_replace(normalize_nfkd(file_name), r"[^\x00-\x7f]", "")
    underscored = F.regexp_replace(ascii_only, r"[/\s\x1c-\x1f]+", "_")
    return F.btrim(F.regexp_replace(underscored, r"[^A-Za-z0-9_.-]", ""), F.lit("._"))
