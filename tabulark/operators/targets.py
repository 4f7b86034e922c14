"""Identify candidate target columns for classification."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from tabulark.functions.columns import (
    FLOATING_TYPES,
    columns_of_type,
    lookup_by_position,
    quoted,
    sql_array,
)
from tabulark.functions.percent import percent
from tabulark.operators.projection import project
from tabulark.operators.sketches import approx_distinct_values

MIN_CLASSES = 2
MAX_CLASSES = 100
TARGET_TYPES = (StringType, BooleanType, NumericType)


def target_candidates(df: DataFrame) -> DataFrame:
    """Find string, boolean and integer-valued columns with 2 to 100 classes and report their class balance.

    Returns `column_name`, `n_classes`, `n_labelled`, `majority_class` as a string (ties go to the lowest class),
    `majority_pct` (the majority-class baseline accuracy) and `rarest_count`. A first scan uses sketches to exclude
    high-cardinality columns such as IDs and measurements, so the second groups only a few values per column.
    """
    cols = columns_of_type(df, TARGET_TYPES)
    # The sketch stores up to a few hundred hashes individually, so 100 distinct values are never estimated as 200.
    counts_df = approx_distinct_values(project(df, cols), size_bits=12).select(
        "column_name", "estimate"
    )
    cardinality_estimates = dict(counts_df.collect())
    cols = [name for name in cols if cardinality_estimates[name] <= 2 * MAX_CLASSES]

    class_labels = sql_array(_class_label_sql(df, name) for name in cols).cast(
        "array<string>"
    )
    unpivoted_df = df.select(F.posexplode(class_labels).alias("position", "class"))
    counts_df = (
        unpivoted_df.filter("class IS NOT NULL")
        .groupBy("position", "class")
        .agg(F.count("*").alias("n"))
    )
    types = [df.schema[name].dataType for name in cols]
    is_numeric = lookup_by_position(
        [isinstance(data_type, NumericType) for data_type in types],
        "position",
        "boolean",
    )
    double_value = F.col("class").try_cast("double")
    decimal_value = F.col("class").try_cast("decimal(38,0)")
    numeric_label = F.coalesce(
        decimal_value.cast("string"), F.format_string("%.0f", double_value)
    )
    majority_sort_key = F.struct(
        -F.col("n"),
        F.when(is_numeric, F.struct(double_value, decimal_value)),
        F.when(is_numeric, numeric_label).otherwise(F.col("class")).alias("text"),
    )
    balance_df = counts_df.groupBy(
        lookup_by_position(cols, "position").alias("column_name")
    ).agg(
        F.count("*").cast("int").alias("n_classes"),
        F.sum("n").alias("n_labelled"),
        F.min(majority_sort_key)["text"].alias("majority_class"),
        percent(F.max("n"), F.sum("n")).alias("majority_pct"),
        F.min("n").alias("rarest_count"),
        F.count_if(F.when(is_numeric, double_value % 1 != 0)).alias("n_fractions"),
    )
    return balance_df.filter(
        f"n_fractions = 0 AND n_classes BETWEEN {MIN_CLASSES} AND {MAX_CLASSES}"
    ).drop("n_fractions")


def _class_label_sql(df: DataFrame, name: str) -> str:
    if isinstance(df.schema[name].dataType, FLOATING_TYPES):
        # Adding zero normalises -0.0 to 0.0 so that both map to the same class.
        return f"string(nanvl(double({quoted(name)}), NULL) + 0)"
    return f"string({quoted(name)})"
