"""DuckDB SQL equivalent of the rule score query. The other sampling queries are randomized, so they have none."""

from tabulark.queries.common_sql import RULE_POINTS_SQL

RULE_SCORE = f"SELECT loan_id, {RULE_POINTS_SQL} / 100 AS score FROM open_loans"
