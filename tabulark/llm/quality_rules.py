"""Short-circuiting quality rules in pure Spark SQL, ordered by rejection rate per unit of cost."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulark.functions.columns import column
from tabulark.llm.tasks import temp_column_name

SAMPLE_ROWS = 1000

_SPACE = r"\x20\x09-\x0D"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once and only if this expression is reached."""
    return F.transform(F.array(value), body).getItem(0)


def _normalise_whitespace(text: Column) -> Column:
    """Replace ASCII whitespace with spaces, so the text can be split on a single character without a regex."""
    return F.regexp_replace(text, r"[\x09-\x0D]", " ")


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(_normalise_whitespace(text), " "), "")


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items whose key occurs more than once. Sorting the items must make equal keys adjacent."""

    def select_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, idx: Column) -> Column:
            return key(item).isin(
                key(F.get(sorted_items, idx - 1)), key(F.get(sorted_items, idx + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return _let(F.sort_array(items), select_duplicates)


def _count_words_in_repeated_trigrams(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Each trigram's hash and position are packed into a long and sorted. Only hash matches are compared as strings.
    """

    def pack_trigram(word: Column, pos: Column) -> Column:
        return (
            F.shiftleft(F.hash(word, words[pos + 1], words[pos + 2]).cast("long"), 32)
            + pos
        )

    def unpack_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.array_join(F.slice(words, pos + 1, 3), " ").alias("run"), pos.alias("at")
        )

    packed_trigrams = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), pack_trigram
    )
    candidates = F.transform(
        _find_duplicates(packed_trigrams, lambda packed: F.shiftright(packed, 32)),
        unpack_trigram,
    )
    duplicates = _find_duplicates(candidates, lambda trigram: trigram["run"])
    word_positions = F.transform(
        duplicates, lambda trigram: F.sequence(trigram["at"], trigram["at"] + 2)
    )
    return F.size(F.array_distinct(F.flatten(word_positions)))


# Text metrics available to rules. Words are delimited by ASCII whitespace, and blank lines are ignored.
METRICS: Mapping[str, Callable[[Column], Column]] = {
    "n_words": lambda text: F.size(_split_words(text)),
    "word_chars": lambda text: F.length(
        F.replace(_normalise_whitespace(text), F.lit(" "))
    ),
    "n_symbols": lambda text: F.regexp_count(text, F.lit("[#*$%&|<>]")),
    "n_capitals": lambda text: F.regexp_count(text, F.lit(r"\p{Lu}")),
    "n_non_letters": lambda text: F.regexp_count(
        text, F.lit(rf"[^\p{{L}}{_SPACE}\p{{M}}]")
    ),
    "n_lines": lambda text: F.size(_non_blank_lines(text)),
    "n_dup_lines": lambda text: _let(
        _non_blank_lines(text),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    ),
    "n_repeat_words": lambda text: _let(
        _split_words(text), _count_words_in_repeated_trigrams
    ),
}


@dataclass(frozen=True)
class Rule:
    """A rejection rule. The `rejects` predicate receives the metrics named in `measures`; a null result is a pass."""

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., Column]

    def verdict(self, metrics: Mapping[str, Column]) -> Column:
        return self.rejects(*(metrics[name] for name in self.measures))


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and mean evaluation time per row, estimated from a sample."""

    rule: Rule
    rejection_rate: float
    nanoseconds: float


TOO_SHORT = Rule("too_short", ("n_words",), lambda words: words < 50)
REPETITIVE = Rule(
    "repetitive",
    ("n_repeat_words", "n_words"),
    lambda repeated, words: 2 * repeated > words,
)
DEFAULT_RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule(
        "symbols", ("n_symbols", "n_words"), lambda symbols, words: 10 * symbols > words
    ),
    Rule(
        "duplicate_lines",
        ("n_dup_lines", "n_lines"),
        lambda duplicates, lines: 2 * duplicates > lines,
    ),
    Rule(
        "word_length",
        ("word_chars", "n_words"),
        lambda chars, words: (chars < 3 * words) | (chars > 12 * words),
    ),
    Rule(
        "shouting",
        ("n_capitals", "word_chars"),
        lambda capitals, chars: 2 * capitals > chars,
    ),
    Rule(
        "few_letters",
        ("n_non_letters", "word_chars"),
        lambda non_letters, chars: 2 * non_letters > chars,
    ),
)


def _compute_metric(name: str, text: Column) -> Column:
    return METRICS[name](F.coalesce(text, F.lit(""))).cast("long")


def _with_metrics(
    docs: DataFrame, text: Column, names: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Add the named metrics as temporary columns. Return the DataFrame and a mapping from metric name to column."""
    aliases = {name: temp_column_name() for name in names}
    metrics_df = docs.select(
        "*",
        *(_compute_metric(name, text).alias(alias) for name, alias in aliases.items()),
    )
    return metrics_df, {name: F.col(alias) for name, alias in aliases.items()}


def _first_failed_rule(
    rules: Sequence[Rule], text: Column, metrics: Mapping[str, Column]
) -> Column:
    """Return the name of the first failed rule, or null. Each metric is computed lazily, at most once."""
    if not rules:
        return F.lit(None).cast("string")
    if name := next((name for name in rules[0].measures if name not in metrics), None):
        return _let(
            _compute_metric(name, text),
            lambda value: _first_failed_rule(rules, text, {**metrics, name: value}),
        )
    return F.when(rules[0].verdict(metrics), rules[0].name).otherwise(
        _first_failed_rule(rules[1:], text, metrics)
    )


def estimate_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    precomputed: Sequence[str] = (),
    text_column: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleEstimate]:
    """Profile each rule on about `sample_rows` random rows and sort by rejections per unit time, descending.

    Rules are timed on the executors, which excludes scheduling and scan overhead. The `precomputed` metrics are also
    excluded, since the caller computes them anyway. Empty input preserves the original rule order.
    """
    text = column(text_column)
    sample_df = docs.select(text).sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    sample_df, metrics = _with_metrics(sample_df, text, precomputed)

    def nano_time() -> Column:
        return F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")

    def profile_rule(rule: Rule) -> Column:
        is_rejected = _first_failed_rule([rule], text, metrics).isNotNull()
        return _let(
            nano_time(),
            lambda start: F.struct(
                is_rejected.alias("rejects"), (nano_time() - start).alias("took")
            ),
        )

    trials_df = sample_df.select(
        F.posexplode(F.array(*map(profile_rule, rules))).alias("position", "trial")
    )
    stats_df = trials_df.groupBy("position").agg(
        F.count("*"), F.count_if("trial.rejects"), F.avg("trial.took")
    )
    stats_by_position = {position: stats for position, *stats in stats_df.collect()}
    estimates = []
    for position, rule in enumerate(rules):
        n_rows, n_rejected, nanoseconds = stats_by_position.get(position, (0, 0, 1.0))
        # Additive smoothing ensures that rules with no rejections are still ranked by cost.
        estimates.append(
            RuleEstimate(rule, (n_rejected + 0.5) / (n_rows + 1), max(nanoseconds, 1.0))
        )
    return sorted(
        estimates, key=lambda estimate: -estimate.rejection_rate / estimate.nanoseconds
    )


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    text_column: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add `kept`, `rejected_by` (the first failed rule) and the metrics named in `report` to `docs`.

    Requires at least one rule. Rules run on the full text in `estimate_rules` order and short-circuit on the first
    failure, skipping metrics that only later rules need. The order depends on timings, so `rejected_by` may vary for
    rows that fail several rules, but `kept` is deterministic. Null text is treated as empty, duplicate rows are
    preserved, and existing columns with the output names are replaced. Only the estimates are shuffled.
    """
    estimates = estimate_rules(docs, rules, report, text_column, sample_rows)
    text = column(text_column)
    reason_col = temp_column_name()
    metrics_df, metrics = _with_metrics(docs, text, report)
    failed_rule = _first_failed_rule(
        [estimate.rule for estimate in estimates], text, metrics
    )
    status_cols = {"rejected_by": F.col(reason_col), "kept": F.col(reason_col).isNull()}
    return (
        metrics_df.withColumn(reason_col, failed_rule)
        .withColumns(metrics | status_cols)
        .drop(reason_col, *metrics.values())
    )


def drop_rejected(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, text_column: str = "text"
) -> DataFrame:
    """Return the rows that `apply_rules` marks as `kept`, with the input columns unchanged."""
    ordered_rules = [
        estimate.rule
        for estimate in estimate_rules(docs, rules, text_column=text_column)
    ]
    return docs.filter(
        _first_failed_rule(ordered_rules, column(text_column), {}).isNull()
    )
