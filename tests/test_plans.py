"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from tabulark.operators.histogram import sampled_histogram
from tabulark.operators.labelling import overdue_charges
from tabulark.operators.sampling import capped_samples
from tabulark.operators.scatter import scatter_points
from tabulark.operators.sketches import approx_distinct_values, approx_percentiles
from tabulark.queries import charts, evaluation, files, profiling, sampling
from tabulark.sources.tables import read_table
from tests.support import get_physical_plan


def get_scanned_columns(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+)#", scan)
        for scan in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]


def get_pre_shuffle_plan(df) -> str:
    """Return the part of the physical plan between the scan and the first shuffle."""
    return (
        get_physical_plan(df)
        .rpartition("Exchange hashpartitioning")[2]
        .partition("FileScan")[0]
    )


@pytest.mark.parametrize(
    "query",
    [
        profiling.numeric_projection,
        profiling.complete_cases,
        profiling.missing_rows,
        sampling.rule_score,
        sampling.bernoulli_label,
    ],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(spark, data_dir, query):
    assert not re.search(
        "Exchange|Python|Arrow", get_physical_plan(query(spark, data_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        profiling.wide_missing_profile,
        profiling.profile_by_genre,
        profiling.approx_percentiles,
        charts.all_histograms,
        charts.wide_correlation,
        evaluation.model_accuracy,
        evaluation.per_class_metrics,
    ],
)
def test_summaries_use_single_scan(spark, data_dir, query):
    plan = get_physical_plan(query(spark, data_dir))
    assert len(get_scanned_columns(plan)) == 1 and "from_json" not in plan


@pytest.mark.parametrize(
    "query",
    [
        evaluation.confusion_counts,
        files.upload_numeric_blockers,
        files.upload_schema_changes,
        profiling.feature_drift,
    ],
)
def test_joins_and_windows_are_partitioned_by_keys(spark, data_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition",
        get_physical_plan(query(spark, data_dir)),
    )


def test_describe_scans_each_column_once(spark, data_dir):
    scanned_cols = sum(
        get_scanned_columns(
            get_physical_plan(profiling.describe_mixed_types(spark, data_dir))
        ),
        [],
    )
    assert (
        len(scanned_cols) == len(set(scanned_cols)) and "interests" not in scanned_cols
    )


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, data_dir):
    plan = get_physical_plan(charts.scatter_density(spark, data_dir))
    assert get_scanned_columns(plan) == [["reader_age", "distance_km"]]
    assert "PushedFilters: [IsNotNull" in plan


@pytest.mark.parametrize("query", [charts.histograms_by_label, charts.all_histograms])
def test_histograms_do_not_recompute_bins_in_filter(spark, data_dir, query):
    nodes = get_pre_shuffle_plan(query(spark, data_dir)).splitlines()
    binning_nodes = [node for node in nodes if "rint(" in node]
    assert len(binning_nodes) == 1 and "Filter" not in binning_nodes[0]


@pytest.mark.parametrize(
    "query",
    [charts.histograms_by_label, charts.all_histograms, profiling.feature_drift],
)
def test_value_array_is_built_once_before_explode(spark, data_dir, query):
    nodes = get_pre_shuffle_plan(query(spark, data_dir)).splitlines()
    array_nodes = [node for node in nodes if "array(" in node]
    assert len(array_nodes) == 1 and "Project" in array_nodes[0]


def test_drift_bins_every_value_and_aggregates_one_count_and_sum_per_table(
    spark, data_dir
):
    plan = get_pre_shuffle_plan(profiling.feature_drift(spark, data_dir))
    assert re.findall(r"partial_(\w+)", plan) == ["count", "sum"] * 2
    assert re.search(r"coalesce\(.*rint\(", plan)


def test_keyed_scatter_filters_before_shuffle(spark, data_dir):
    points = scatter_points(
        read_table(spark, data_dir, "loans"),
        "reader_age",
        "distance_km",
        100,
        key=["loan_id"],
    )
    assert re.search("Filter .*xxhash64", get_pre_shuffle_plan(points))


@pytest.mark.parametrize(
    ("build", "condition"),
    [
        (lambda loans: capped_samples(loans, [1000, 100]), "xxhash64"),
        (
            lambda loans: overdue_charges(loans, "is_overdue", "days", "fine"),
            "is_overdue",
        ),
    ],
    ids=["capped samples", "overdue charges"],
)
def test_rows_needing_no_random_draw_are_filtered_before_shuffle(
    spark, data_dir, build, condition
):
    assert re.search(
        f"Filter .*{condition}",
        get_pre_shuffle_plan(build(read_table(spark, data_dir, "loans"))),
    )


def test_sampled_charts_filter_in_scan_stage(spark, data_dir):
    loans = read_table(spark, data_dir, "loans")
    for chart in (
        sampled_histogram(loans, "reader_age", 100),
        scatter_points(loans, "reader_age", "distance_km", 100),
    ):
        pre_limit_plan = get_physical_plan(chart).partition("TakeOrderedAndProject")[2]
        assert "Filter (__draw" in pre_limit_plan and "Exchange" not in pre_limit_plan


@pytest.mark.parametrize("sketch", [approx_percentiles, approx_distinct_values])
def test_sketches_are_merged_in_two_hash_partitioned_stages(spark, data_dir, sketch):
    plan = get_physical_plan(sketch(read_table(spark, data_dir, "loans")))
    assert re.findall(r"Exchange (\w+)", plan) == ["hashpartitioning"] * 2


def test_top_values_uses_partial_window_group_limit(spark, data_dir):
    assert re.search(
        "WindowGroupLimit .*Partial",
        get_physical_plan(profiling.top_values(spark, data_dir)),
    )
