import statistics
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tabulark.errors import InvalidRequestError
from tabulark.functions.percent import add_missing_severity
from tabulark.operators import leakage, missing, projection, sketches, summary, targets
from tabulark.operators.drift import feature_drift
from tabulark.operators.frequencies import top_values
from tabulark.operators.moments import profile_by_group
from tabulark.plans.analysis import analyze
from tabulark.plans.profile_refresh import refresh_profile
from tabulark.queries import profiling
from tabulark.queries.lending import QUESTION_COLUMNS
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    from_pandas,
    collect_rows,
    make_df,
)

MIXED_SCHEMA = "`a.b` double, `x ``y` string, `имя` tinyint, flag boolean, tags array<int>, notes map<string,int>, none string"
MIXED_ROWS = (
    (1.0, "x", 1, True, [], {"k": 1}, None),
    (NAN, " 7 ", 3, None, None, None, None),
    (None, "", None, False, [1], {}, None),
    (INF, "12d", 5, False, [1], {}, None),
)


@pytest.fixture
def mixed(spark):
    return make_df(spark, MIXED_SCHEMA, *MIXED_ROWS)


def test_missing_severity_uses_percent_rounded_half_up(spark):
    cases = [
        (0, 0, 0.0, "ok"),
        (1, 20_001, 0.0, "ok"),
        (1, 20_000, 0.01, "low"),
        (1, 4000, 0.03, "low"),
        (9994, 100_000, 9.99, "low"),
        (9995, 100_000, 10.0, "high"),
        (10**14, 3 * 10**14, 33.33, "high"),
    ]
    counts_df = make_df(
        spark, "missing_count bigint, n_rows bigint", *(case[:2] for case in cases)
    )
    assert_rows_equal(add_missing_severity(counts_df), cases)


def test_null_and_nan_are_missing_but_infinity_and_empty_string_are_not(mixed):
    assert projection.numeric_projection(mixed).columns == ["a.b"]
    assert_rows_equal(
        projection.complete_cases(mixed, ["a.b", "x `y"]), [(1.0, "x"), (INF, "12d")]
    )
    assert_rows_equal(
        projection.missing_rows(mixed, "a.b").select("`a.b`"), [(NAN,), (None,)]
    )
    assert_rows_equal(missing.table_overview(mixed.drop("none")), [(4, 6, 1, 5, 2)])
    with pytest.raises(InvalidRequestError):
        projection.missing_rows(mixed, "FLAG")


def test_column_profile_handles_mixed_types(mixed):
    null_stats = (None,) * 7
    assert_rows_equal(
        summary.column_profile(mixed).drop(
            "ordinal", "n_rows", "missing_pct", "severity"
        ),
        [
            ("a.b", "double", 2, 3, NAN, NAN, 1.0, NAN, None, None),
            ("x `y", "string", 0, 4, 7.0, None, None, None, "", "x"),
            ("имя", "tinyint", 1, 3, 3.0, 2.0, 1.0, 5.0, None, None),
            ("flag", "boolean", 1, *null_stats),
            ("tags", "array<int>", 1, *null_stats),
            ("notes", "map<string,int>", 1, *null_stats),
            ("none", "string", 4, 0, *null_stats[1:]),
        ],
    )


def test_describe_handles_infinities_decimals_and_non_numeric_tables(spark):
    numeric_df = make_df(
        spark,
        "a double, b float, c decimal(5,2)",
        (INF, INF, Decimal("1.50")),
        (1.0, -INF, None),
    )
    assert_rows_equal(
        summary.describe_stats(numeric_df).drop("min_str", "max_str"),
        [
            ("a", 2, INF, NAN, 1.0, INF),
            ("b", 2, NAN, NAN, -INF, INF),
            ("c", 1, 1.5, None, 1.5, 1.5),
        ],
    )
    text_df = make_df(spark, "s string, day date", ("￿", None), ("📚", None))
    assert_rows_equal(
        summary.describe_stats(text_df), [("s", 2, None, None, None, None, "￿", "📚")]
    )
    assert_rows_equal(summary.describe_stats(text_df.select("day")), [])


def test_stddev_is_numerically_stable_for_large_ids(spark):
    ids = range(10**15, 10**15 + 5000)
    (row,) = summary.describe_stats(spark.range(ids.start, ids.stop)).collect()
    assert row.stddev == pytest.approx(statistics.stdev(ids), rel=1e-12)


def test_empty_table_profiles_still_list_columns(mixed):
    empty_df = mixed.limit(0)
    expected = [(name, 0, 0.0, "ok") for name in mixed.columns]
    for profile in (
        missing.missing_profile(empty_df),
        summary.column_profile(empty_df),
    ):
        assert_rows_equal(
            profile.select("column_name", "missing_count", "missing_pct", "severity"),
            expected,
        )
    assert_rows_equal(missing.table_overview(empty_df), [(0, 7, 1, 0, 0)])
    assert_rows_equal(
        sketches.approx_distinct_values(empty_df),
        [(name, 0, 0) for name in mixed.columns],
    )
    assert_rows_equal(
        sketches.approx_percentiles(empty_df, [50]), [("a.b", 50, 0, None)]
    )
    assert_rows_equal(missing.missing_patterns(empty_df), [])
    assert_rows_equal(targets.target_candidates(empty_df), [])


def test_analyze_writes_four_tables_and_overwrites_on_rerun(spark, mixed, tmp_path):
    analyze(spark.range(100), str(tmp_path), order_by=["id"])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "preview")), [(i,) for i in range(20)]
    )
    analyze(mixed, str(tmp_path))
    outputs = {
        name: spark.read.parquet(str(tmp_path / name))
        for name in ("profile", "overview", "schema", "preview")
    }
    assert [df.count() for df in outputs.values()] == [7, 1, 7, 4]
    assert_rows_equal(outputs["overview"], [(4, 7, 6)])
    assert (1, "a.b", "double", True, True) in collect_rows(outputs["schema"])


def greedy_recovery(missing_mask: pd.DataFrame, steps: int) -> list[tuple]:
    report = []
    for step in range(1, steps + 1):
        missing_per_row = missing_mask.sum(axis=1)
        gains = missing_mask[missing_per_row == 1].sum()
        best_col = gains.sort_index().idxmax()
        report.append(
            (
                step,
                best_col,
                int(gains[best_col]),
                int((missing_per_row == 0).sum() + gains[best_col]),
            )
        )
        missing_mask = missing_mask.drop(columns=best_col)
    return report


def test_complete_case_recovery_matches_brute_force(spark, data_dir, table):
    expected = greedy_recovery(
        table("reader_surveys")[list(QUESTION_COLUMNS)].isna(), 10
    )
    assert_rows_equal(profiling.complete_case_recovery(spark, data_dir), expected)


def test_complete_case_recovery_handles_high_missing_rate_and_ties(spark):
    pdf = pd.DataFrame(
        np.where(np.random.default_rng(1).random((60, 5)) < 0.6, NAN, 1.0),
        columns=list("edcba"),
    )
    pdf = pdf.assign(g=1.0, f=1.0)
    recovery = missing.complete_case_recovery(
        from_pandas(spark, pdf), list(pdf), steps=10
    )
    assert_rows_equal(recovery, greedy_recovery(pdf.isna(), 7))


def test_profile_by_group_uses_exact_keys_and_finite_values(spark):
    rows = [
        ("a", 1.0),
        ("a", 3.0),
        ("a", INF),
        ("a", NAN),
        ("a ", 2.0),
        (None, None),
        ("", 0.1),
        ("", 0.1),
        ("", 0.1),
    ]
    assert_rows_equal(
        profile_by_group(make_df(spark, "value string, x double", *rows), "value").drop(
            "column_name"
        ),
        [
            ("a", 4, 1, 25.0, 2.0, 2**0.5, 1.0, 3.0),
            ("a ", 1, 0, 0.0, 2.0, None, 2.0, 2.0),
            (None, 1, 1, 100.0, None, None, None, None),
            ("", 3, 0, 0.0, 0.1, 0.0, 0.1, 0.1),
        ],
    )


def test_refresh_profile_is_incremental_and_idempotent(spark, tmp_path):
    rows_by_quarter = {
        date(2023, 10, 1): [(datetime(2023, 12, 31, 23, 59, 59), NAN)],
        date(2024, 1, 1): [
            (datetime(2024, 1, 1), 1e9 + 1),
            (datetime(2024, 3, 31), 1e9 + 2),
        ],
        date(2024, 7, 1): [
            (datetime(2024, 7, 1), 1e9 + 6),
            (datetime(2024, 8, 1), INF),
        ],
    }
    q4_2023, q1_2024, q3_2024 = rows_by_quarter

    def ingest(*quarters):
        rows = [row for quarter in quarters for row in rows_by_quarter[quarter]]
        return refresh_profile(
            make_df(spark, "at timestamp_ntz, x double", *rows), "at", str(tmp_path)
        )

    expected = [
        (q4_2023, "x", 1, 1, None, None, None, None),
        (q1_2024, "x", 3, 1, 1e9 + 1.5, statistics.stdev([1, 2]), 1e9 + 1, 1e9 + 2),
        (q3_2024, "x", 5, 1, 1e9 + 3, statistics.stdev([1, 2, 6]), 1e9 + 1, 1e9 + 6),
    ]
    assert_rows_equal(ingest(q4_2023, q1_2024), expected[:2])
    assert_rows_equal(ingest(q1_2024), expected[:2])
    assert_rows_equal(ingest(q1_2024, q3_2024), expected)


def test_approx_percentiles_are_within_rank_error_bound(spark, data_dir, table):
    loans = table("loans")
    estimates = profiling.approx_percentiles(spark, data_dir).toPandas()
    assert len(estimates) == 13 * 5
    for row in estimates.itertuples():
        values = loans[row.column_name].dropna()
        assert row.n == len(values) and (values == row.estimate).any()
        assert (values < row.estimate).sum() <= (row.pct / 100 + 0.001) * row.n + 1
        assert (values <= row.estimate).sum() >= (row.pct / 100 - 0.001) * row.n - 1


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir, table):
    estimates = profiling.approx_distinct_values(spark, data_dir).collect()
    assert len(estimates) == 16 + 12
    for row in estimates:
        values = table(row.dataset)[row.column_name].dropna()
        assert row.estimate <= row.n == len(values)
        assert row.estimate == pytest.approx(values.nunique(), rel=0.05, abs=2)


def test_sketches_handle_mixed_types_and_special_values(mixed):
    counts = dict(collect_rows(sketches.approx_distinct_values(mixed).drop("n")))
    assert counts == {
        "a.b": 2,
        "x `y": 4,
        "имя": 3,
        "flag": 2,
        "tags": 2,
        "notes": 2,
        "none": 0,
    }
    assert_rows_equal(
        sketches.approx_percentiles(mixed, [1, 99]),
        [("a.b", 1, 2, 1.0), ("a.b", 99, 2, INF)],
    )


def test_target_candidates_boundary_cases(spark):
    column_exprs = {
        "hundred": "id % 100",
        "too_many": "id % 101",
        "constant": "7",
        "tie": "IF(id % 2 = 0, 10D, 9D)",
        "zeros": "CASE id % 4 WHEN 0 THEN 0D WHEN 1 THEN -0D WHEN 2 THEN 1D ELSE double('NaN') END",
        "fraction": "id % 2 / 2",
        "infinite": "IF(id = 0, double('Infinity'), 1)",
        "money": "CAST(id % 2 + 1 AS decimal(5,2))",
        "flag": "id % 2 = 0",
        "word": "IF(id = 0, '1.5', '')",
    }
    df = spark.range(400).selectExpr(
        *(f"{sql} AS {name}" for name, sql in column_exprs.items())
    )
    assert_rows_equal(
        targets.target_candidates(df),
        [
            ("hundred", 100, 400, "0", 1.0, 4),
            ("tie", 2, 400, "9", 50.0, 200),
            ("zeros", 2, 300, "0", 66.67, 100),
            ("money", 2, 400, "1", 50.0, 200),
            ("flag", 2, 400, "false", 50.0, 200),
            ("word", 2, 400, "", 99.75, 1),
        ],
    )


@pytest.mark.parametrize("bins", [3, 512])
def test_leak_check_matches_exhaustive_threshold_search(uncoalesced, monkeypatch, bins):
    monkeypatch.setattr(leakage, "_COARSE_BINS", bins)
    rng = np.random.default_rng(2)
    label = rng.integers(0, 2, 300)
    pdf = pd.DataFrame(
        {
            "label": np.where(np.arange(300) < 5, 2, label),
            "noise": rng.random(300),
            "weak": np.round(rng.normal(-label, 1), 1),
            "outlier": np.where(np.arange(300) == 9, 1e12, rng.normal(label, 1)),
            "huge": 2**60 + label,
            "unbounded": np.where(label == 1, INF, rng.choice([-INF, NAN, 0], 300)),
            "flat": 1.0,
            "empty": NAN,
        }
    )
    expected = []
    for name in pdf.columns[1:]:
        rows = pdf[pdf.label < 2].dropna(subset=name)
        correct_counts = [
            int(((rows[name] > threshold) == rows.label).sum())
            for threshold in rows[name].unique()
        ] or [0]
        best = max(max(correct_counts), len(rows) - min(correct_counts))
        majority = int(max(rows.label.sum(), (1 - rows.label).sum()))
        expected.append(
            (name, len(rows), best, majority, name in ("huge", "unbounded"))
        )
    assert_rows_equal(
        leakage.label_leak_check(from_pandas(uncoalesced, pdf), "label").drop(
            "accuracy"
        ),
        expected,
    )


def test_drift_is_zero_for_identical_and_one_for_disjoint_distributions(spark):
    schema = "same int, apart double, gone double"
    old_df = make_df(spark, schema, (1, 0.0, 1.0), (2, NAN, 1.0))
    new_df = make_df(spark, schema, (2, 9.0, None), (1, INF, INF))
    assert_rows_equal(
        feature_drift(old_df, new_df, old_df.columns),
        [
            ("same", 0.0, 0.0, 1.5, 1.5, 0.0),
            ("apart", 50.0, 0.0, 0.0, 9.0, 1.0),
            ("gone", 0.0, 50.0, 1.0, None, None),
        ],
    )
    assert_rows_equal(
        feature_drift(old_df.limit(0), new_df.limit(0), ["same"]),
        [("same", 0.0, 0.0, None, None, None)],
    )


@pytest.mark.parametrize(
    "low", [0.0, 2.0**50], ids=["spaced edges", "coinciding edges"]
)
def test_drift_distinguishes_missing_from_infinite_and_counts_duplicates(
    uncoalesced, low
):
    schema, high = "bin double, gone int", low + 4
    old_values = [low, low, low, high, INF, -INF, NAN, *[None] * 9]
    old_df = make_df(
        uncoalesced, schema, *((value, None) for value in old_values)
    ).repartition(3)
    new_df = make_df(
        uncoalesced, schema, *((value, None) for value in [low, high, -INF, -INF, NAN])
    )
    assert sorted(collect_rows(feature_drift(old_df, new_df, old_df.columns))) == [
        ("bin", 62.5, 20.0, low + 1, low + 2, 0.25),
        ("gone", 100.0, 100.0, None, None, None),
    ]
    assert collect_rows(feature_drift(old_df, new_df.limit(0), ["bin"])) == [
        ("bin", 62.5, 0.0, low + 1, None, None)
    ]
    assert collect_rows(feature_drift(old_df.limit(0), new_df, ["bin"])) == [
        ("bin", 0.0, 20.0, None, low + 2, None)
    ]


def test_refresh_profile_accepts_full_quarter_reload_but_rejects_partial(
    spark, tmp_path
):
    january, march, april = (
        (datetime(2024, month, 9), x) for month, x in [(1, 1.0), (3, 100.0), (4, 7.0)]
    )

    def ingest(*rows):
        profile = refresh_profile(
            make_df(spark, "at timestamp_ntz, x double", *rows), "at", str(tmp_path)
        )
        return profile.select("n_rows", "max_num")

    ingest(january)
    with pytest.raises(InvalidRequestError, match="2024-01-01"):
        ingest(march)
    assert_rows_equal(ingest(january, march, april), [(2, 100.0), (3, 100.0)])
    assert_rows_equal(ingest(april), [(2, 100.0), (3, 100.0)])


def test_analyze_handles_column_names_differing_only_in_case(spark, tmp_path):
    df = spark.range(3).selectExpr("id AS a", "-id AS A", "'x' AS b", "'y' AS b")
    profile = analyze(df, str(tmp_path), order_by=["A"]).select(
        "ordinal", "column_name", "mean", "max_str"
    )
    assert_rows_equal(
        profile,
        [
            (1, "a", 1.0, None),
            (2, "A", -1.0, None),
            (3, "b", None, "x"),
            (4, "b", None, "y"),
        ],
    )
    assert list(pd.read_parquet(tmp_path / "schema").column_name) == df.columns
    assert list(pd.read_parquet(tmp_path / "preview").A1) == [-2, -1, 0]
    assert pd.read_parquet(tmp_path / "overview").to_numpy().tolist() == [[3, 4, 0]]
    assert_rows_equal(
        summary.describe_stats(df).select("column_name"), list(zip(df.columns))
    )


def test_sketches_stay_accurate_across_many_partitions(spark):
    df = spark.range(600_000, numPartitions=150)
    for _, pct, n, estimate in collect_rows(sketches.approx_percentiles(df)):
        assert n == 600_000 and abs(estimate / n - pct / 100) < 0.001
    ((_, n, estimate),) = collect_rows(sketches.approx_distinct_values(df))
    assert n == 600_000 and abs(estimate / n - 1) < 0.04


def test_top_values_match_hand_computed_result(spark):
    rows = [
        ("b", True, 1),
        ("b", None, 1),
        ("c", True, 1),
        ("", True, 1),
        ("B", None, 1),
        (None, None, 1),
    ]
    assert_rows_equal(
        top_values(make_df(spark, "word string, flag boolean, n int", *rows), k=2),
        [
            ("word", 1, "b", 2, 33.33),
            ("word", 2, "", 1, 16.67),
            ("flag", 1, "true", 3, 50.0),
        ],
    )


def test_missing_patterns_match_hand_computed_result(spark):
    rows = [(1.0, ""), (NAN, "x"), (None, "x"), (None, None), (INF, "NA"), (2.0, "x")]
    assert_rows_equal(
        missing.missing_patterns(make_df(spark, "z double, a string", *rows)),
        [("", 0, 3, 50.0), ("z", 1, 2, 33.33), ("z,a", 2, 1, 16.67)],
    )
