from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulark.errors import InvalidRequestError
from tabulark.functions.bins import Bins
from tabulark.operators.correlation import correlation_matrix, top_correlated_pairs
from tabulark.operators.histogram import (
    bin_counts,
    histogram,
    histograms,
    histograms_by_label,
    sampled_histogram,
)
from tabulark.operators.scatter import scatter_density, scatter_points
from tabulark.plans import queues
from tabulark.plans.chart_queue import process_chart_requests
from tabulark.queries import charts
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    assert_proportion,
    from_pandas,
    collect_rows,
    make_df,
)


def make_values_df(spark, *values):
    return make_df(spark, "x double", *zip(values))


def numpy_histogram(values) -> list[tuple]:
    counts, edges = np.histogram(
        [value for value in values if value is not None and value == value], bins=50
    )
    return list(
        zip(
            range(50),
            edges[:-1].tolist(),
            edges[1:].tolist(),
            counts.tolist(),
            strict=True,
        )
    )


@pytest.mark.parametrize(
    "values",
    [[i / 10 for i in range(101)], [3.0, 3.0], [], [None, NAN], [-2.0, NAN, None, 5.0]],
)
def test_histogram_matches_numpy(spark, values):
    assert sorted(
        collect_rows(histogram(make_values_df(spark, *values), "x"))
    ) == numpy_histogram(values)


@settings(max_examples=4)
@given(
    ranges=st.lists(
        st.tuples(st.floats(-1e6, 1e6), st.floats(1e-3, 1e6)), min_size=8, max_size=8
    )
)
def test_binning_at_and_near_edges_matches_numpy(spark, ranges):
    pdf = pd.DataFrame()
    for i, (lo, span) in enumerate(ranges):
        edges = np.linspace(lo, lo + span, 51)
        pdf[f"c{i}"] = [
            *edges,
            *np.nextafter(edges[1:], -INF),
            *np.nextafter(edges[:-1], INF),
        ]
    expected = [(name, *row) for name in pdf for row in numpy_histogram(pdf[name])]
    assert sorted(collect_rows(histograms(from_pandas(spark, pdf)))) == expected


@pytest.mark.parametrize("values", [[1e16, 1e16 + 2, 1e16 + 4], [1e300, 1e300]])
def test_histogram_respects_duplicate_bin_edges(spark, values):
    bins = sorted(collect_rows(histogram(make_values_df(spark, *values), "x")))
    for index, lo, hi, n in bins:
        assert n == sum(
            lo <= value < hi or (index == 49 and value == hi) for value in values
        )


def test_invalid_columns_are_rejected_or_skipped(spark):
    df = make_df(spark, "x double, word string", (INF, "1"), (1.0, "2"))
    for name, reason in [
        ("x", "not_finite"),
        ("word", "bad_column"),
        ("X", "bad_column"),
    ]:
        with pytest.raises(InvalidRequestError) as exc_info:
            histogram(df, name)
        assert exc_info.value.reason == reason
    assert_rows_equal(histograms(df), [])
    with pytest.raises(InvalidRequestError):
        scatter_points(df, "x", "word")
    with pytest.raises(InvalidRequestError):
        correlation_matrix(df)


def test_classes_share_bins_over_finite_labelled_values(spark):
    rows = [(0.0, 0), (0.0, 1), (0.0, 1), (50.0, 0), (INF, 1), (99.0, 2), (9.0, None)]
    df = make_df(spark, "x double, y int", *rows)
    bins = histograms_by_label(df, ["x"], "y").where("positive_pct IS NOT NULL")
    assert_rows_equal(
        bins, [("x", 0, 0.0, 1.0, 1, 2, 66.67), ("x", 49, 49.0, 50.0, 1, 0, 0.0)]
    )


def test_histograms_by_label_count_duplicates_and_skip_missing_values(spark):
    rows = [
        (0.0, 1e16, None, 1),
        (50.0, 1e16 + 2, None, 0),
        (None, NAN, None, 1),
        (NAN, None, None, 0),
    ]
    rows += [(-INF, INF, None, 0), (INF, -INF, None, 1), (7.0, 7.0, 7, None)]
    df = make_df(spark, "x double, narrow double, gone int, y int", *rows, *rows)
    bins = histograms_by_label(df, ["x", "narrow", "gone"], "y").drop(
        "bin_lo", "bin_hi"
    )
    assert bins.count() == 150
    assert_rows_equal(
        bins.where("n_negative + n_positive > 0"),
        [
            ("x", 0, 0, 2, 100.0),
            ("x", 49, 2, 0, 0.0),
            ("narrow", 25, 0, 2, 100.0),
            ("narrow", 49, 2, 0, 0.0),
        ],
    )
    empty_bins = [
        ("x", index, index / 50, (index + 1) / 50, 0, 0, None) for index in range(50)
    ]
    assert_rows_equal(histograms_by_label(df.limit(0), ["x"], "y"), empty_bins)


def test_bin_counts_keys_are_not_nullable(spark):
    schema = bin_counts(make_values_df(spark, 1.0, None), {"x": Bins(0.0, 1.0)}).schema
    assert not schema["position"].nullable and not schema["bin"].nullable


def test_sampled_histogram_approximates_full_distribution(spark, data_dir, table):
    assert_rows_equal(
        charts.sampled_histogram(spark, data_dir),
        numpy_histogram(table("loans").reader_total_loans),
    )
    values = np.round(np.random.default_rng(3).exponential(2, 90_000))
    sampled = sorted(
        collect_rows(
            sampled_histogram(
                from_pandas(spark, pd.DataFrame({"x": [*values, INF]})), "x", 30_000
            )
        )
    )
    assert sum(row[3] for row in sampled) == 30_000
    for sampled_bin, full_bin in zip(sampled, numpy_histogram(values), strict=True):
        assert (
            sampled_bin[:3] == full_bin[:3]
            and abs(sampled_bin[3] / 30_000 - full_bin[3] / 90_000) < 0.01
        )


@pytest.mark.parametrize("n_rows", [3000, 30_000])
def test_scatter_samples_non_null_points_to_limit_deterministically(spark, n_rows):
    df = spark.range(n_rows).selectExpr(
        "id div 2 AS id", "id div 2 % 7 AS age", "IF(id < 2000, NULL, id div 2) km"
    )
    points = Counter(collect_rows(scatter_points(df, "age", "km", 600, key=["id"])))
    assert points.total() == 600
    assert all(
        count <= 2 and (x, y) == (key % 7, key) for (key, x, y), count in points.items()
    )
    assert points == Counter(
        collect_rows(scatter_points(df.repartition(5), "age", "km", 600, key=["id"]))
    )


@pytest.mark.parametrize("key", [(), ("id",)])
@pytest.mark.parametrize("n_others", [55_000, 70_000])
def test_scatter_samples_duplicate_points_proportionally(spark, n_others, key):
    df = spark.range(2 * n_others).selectExpr("IF(id % 2 = 0, -1, id) AS id")
    points = scatter_points(df, "id", "id", key=key).toPandas()
    assert len(points) == 50_000
    assert_proportion(points.x == -1, 0.5)
    assert sorted(points.x) == sorted(
        scatter_points(df, "id", "id", key=key).toPandas().x
    )


def test_scatter_keeps_all_points_below_limit(spark, data_dir, table):
    loans = table("loans")[["loan_id", "reader_age", "distance_km"]].dropna()
    assert_rows_equal(
        charts.scatter_chart(spark, data_dir), list(loans.itertuples(index=False))
    )
    df = make_values_df(spark, 1.0, 1.0, INF, NAN)
    assert_rows_equal(
        scatter_points(df, "x", "x"), [(1.0, 1.0), (1.0, 1.0), (INF, INF)]
    )
    assert_rows_equal(scatter_density(df, "x", "x"), [(25, 25, 1.0, 1.0, 2)])


@pytest.fixture
def awkward_numbers():
    rng = np.random.default_rng(4)
    base = rng.integers(0, 1000, 200).astype(float)
    return pd.DataFrame(
        {
            "base": base,
            "far.out": 1e12 + base + rng.integers(0, 500, 200),
            "flat": 0.1,
            "gappy": np.where(np.arange(200) % 3 == 0, NAN, rng.normal(-base, 300)),
            "sometimes flat": np.where(np.arange(200) % 3 == 0, base, 0.7),
        }
    )


def test_correlation_uses_listwise_deletion_and_is_shift_invariant(
    uncoalesced, awkward_numbers
):
    pdf = awkward_numbers.assign(
        unbounded=np.where(np.arange(200) == 1, INF, awkward_numbers.base)
    )
    complete_pdf = pdf.dropna().assign(**{"far.out": pdf["far.out"] - 1e12})
    expected = complete_pdf[["base", "far.out", "gappy"]].corr().stack()
    matrix = collect_rows(
        correlation_matrix(from_pandas(uncoalesced, pdf).repartition(3))
    )
    assert len(matrix) == 36
    for x, y, n_rows, pearson in matrix:
        assert (n_rows, pearson) == (
            len(complete_pdf),
            pytest.approx(1 if x == y else expected.get((x, y)), abs=1e-9),
        )


@pytest.mark.parametrize("rows", [[], [(1, 2.0), (2, NAN)]])
def test_correlation_is_null_off_diagonal_with_fewer_than_two_complete_rows(
    spark, rows
):
    expected = [
        (x, y, len(rows) // 2, 1.0 if x == y else None) for x in "ab" for y in "ab"
    ]
    assert_rows_equal(
        correlation_matrix(make_df(spark, "a int, b double", *rows)), expected
    )


def test_top_correlated_pairs_use_pairwise_deletion(uncoalesced, awkward_numbers):
    pdf = awkward_numbers.assign(
        base=np.where(np.arange(200) == 1, INF, awkward_numbers.base)
    )
    cleaned_pdf = pdf.replace(INF, NAN).assign(**{"far.out": pdf["far.out"] - 1e12})
    pairs = [cleaned_pdf[[x, y]].dropna() for x in pdf for y in pdf if x < y]
    correlations = [
        (*pair, len(pair), pair.corr().iloc[0, 1])
        for pair in pairs
        if pair.nunique().min() > 1
    ]
    correlations.sort(key=lambda pair: -abs(pair[3]))
    expected = [
        (x, y, rank, n, float(r))
        for rank, (x, y, n, r) in enumerate(correlations, start=1)
    ]
    df = from_pandas(uncoalesced, pdf).repartition(3)
    assert len(expected) == 5
    assert_rows_equal(top_correlated_pairs(df), expected)
    assert_rows_equal(top_correlated_pairs(df, k=2), expected[:2])


def test_chart_queue_writes_valid_charts_and_reports_every_request(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(queues, "_PAGE_SIZE", 3)
    df = make_df(
        spark,
        "a double, b int, c double, s string",
        (1.0, 5, INF, "x"),
        (3.0, None, 0.0, "y"),
    )
    null_stats = (None,) * 6
    cases = [
        (("t", "histogram", "a", "s"), ("ok", 2, 50, 1.0, 3.0, None, None)),
        (("t", "histogram", "b", None), ("ok", 1, 50, 5.0, 5.0, None, None)),
        (("t", "scatter", "c", "b"), ("ok", 1, 1, INF, INF, 5.0, 5.0)),
        (("t", "correlation", "s", None), ("ok", 1, 9, None, None, None, None)),
        (("t", "histogram", "c", None), ("not_finite", *null_stats)),
        (("t", "scatter", "a", None), ("bad_column", *null_stats)),
        (("t", None, "A", None), ("bad_kind", *null_stats)),
        (("T", "pie", None, None), ("no_dataset", *null_stats)),
    ]
    schema = "request_id bigint, dataset string, chart_kind string, col_x string, col_y string"
    requests = make_df(
        spark, schema, *((i, *request) for i, (request, _) in enumerate(cases))
    )
    for _ in range(2):
        report = process_chart_requests(requests, {"t": df}, str(tmp_path))
    assert_rows_equal(report, [(i, *expected) for i, (_, expected) in enumerate(cases)])
    assert {path.name: len(pd.read_parquet(path)) for path in tmp_path.iterdir()} == {
        "0": 50,
        "1": 50,
        "2": 1,
        "3": 9,
    }
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "0")), numpy_histogram([1.0, 3.0])
    )


def test_chart_request_batch_stats_match_pandas(spark, data_dir, table):
    report = (
        charts.chart_request_batch(spark, data_dir)
        .toPandas()
        .merge(table("chart_requests"), validate="1:1")
    )
    assert len(report) == 25 and set(report.status) == {
        "ok",
        "no_dataset",
        "bad_kind",
        "bad_column",
        "not_finite",
    }
    for row in report[
        (report.status == "ok") & (report.chart_kind != "correlation")
    ].itertuples():
        usable = table(row.dataset).dropna(
            subset=[row.col_x, row.col_y if row.chart_kind == "scatter" else row.col_x]
        )
        assert (row.n_usable, row.x_min, row.x_max) == (
            len(usable),
            usable[row.col_x].min(),
            usable[row.col_x].max(),
        )
