"""Ingest CSV lines with an explicit schema and quarantine invalid lines."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabulark.operators.csv_lines import LINE_COLUMNS, parse_and_validate_lines
from tabulark.session import run_jobs
from tabulark.sources.storage import write_table


@dataclass(frozen=True)
class IngestResult:
    """Valid rows (`typed`) and invalid lines (`quarantine`), both with their source `file_id` and `line_no`."""

    typed: DataFrame
    quarantine: DataFrame

    def all_lines(self) -> DataFrame:
        """Return every line with its `status` and typed values, which are null for quarantined lines."""
        valid_df = self.typed.selectExpr(
            "file_id", "line_no", "'ok' AS status", "* EXCEPT (file_id, line_no)"
        )
        return valid_df.unionByName(
            self.quarantine.drop("line_text"), allowMissingColumns=True
        )


@contextmanager
def _cached(df: DataFrame) -> Iterator[DataFrame]:
    try:
        yield df.persist()
    finally:
        df.unpersist()


def ingest_lines(
    lines: DataFrame, schema: StructType, typed_path: str, quarantine_path: str
) -> IngestResult:
    """Parse each line once, write rows matching `schema` as a typed table, and quarantine the rest as raw text."""
    is_valid = F.col("status") == "ok"
    with _cached(parse_and_validate_lines(lines, schema)) as parsed_df:
        output_tables = run_jobs(
            lines.sparkSession,
            lambda: write_table(
                parsed_df.filter(is_valid).drop("line_text", "status"), typed_path
            ),
            lambda: write_table(
                parsed_df.filter(~is_valid).select(*LINE_COLUMNS, "status"),
                quarantine_path,
            ),
        )
    return IngestResult(*output_tables)
