import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabulark.operators import labelling, sampling
from tabulark.operators.synthetic import GENRES, OVERDUE_RULES, synthetic_loans
from tabulark.queries import files
from tabulark.queries import sampling as queries
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    assert_proportion,
    get_physical_plan,
    collect_rows,
    make_df,
)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 30,000 rows, a third of which are identical."""
    return spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, -1, id) AS id", "int(id % 3) AS label"
    )


def test_duplicates_get_unique_row_ids_and_span_partitions(lopsided):
    pdf = (
        sampling.with_row_id(lopsided)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert len(pdf) == pdf[sampling.ROW_ID_COL].nunique() == 30_000
    assert (pdf.id == -1).sum() == 10_000
    assert pdf[pdf.id == -1].task.nunique() > 1


def test_row_ids_are_unique_for_any_column_type(spark):
    rows = [
        (None, 1, NAN, {"k": 1}),
        (1, None, NAN, {"k": 1}),
        (None, None, None, None),
        (None, None, None, None),
    ]
    df = make_df(spark, "`a.b` int, b int, c double, d map<string,int>", *rows)
    assert sampling.with_row_id(df).select(sampling.ROW_ID_COL).distinct().count() == 4
    assert_rows_equal(sampling.with_row_id(df).drop(sampling.ROW_ID_COL), df)


@pytest.mark.parametrize(
    ("n", "size", "expected"), [(0, 0.2, 0), (1, 0.1, 1), (11, 0.2, 3), (30, 0.1, 3)]
)
def test_split_sizes_are_exact_for_identical_rows(spark, n, size, expected):
    split = sampling.train_test_split(
        spark.range(n).select(F.lit("same").alias("x")), size
    ).toPandas()
    assert (len(split), (split.split == "test").sum()) == (n, expected)


def test_sample_fractions_are_exact_after_many_refinement_passes(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_BITS_PER_PASS", 2)
    df = sampling.with_row_id(spark.range(1000), key=["id"])
    fractions = [0, Fraction(1, 1000), 0.37, 0.999, 1]
    predicates = sampling.exact_sample_predicates(
        df, [sampling.SampleFraction(str(i), frac) for i, frac in enumerate(fractions)]
    )
    assert list(df.agg(*map(F.count_if, predicates)).first()) == [0, 1, 370, 999, 1000]


def test_duplicate_key_at_split_boundary_raises(spark):
    with pytest.raises(ValueError, match="unique"):
        sampling.train_test_split(
            spark.range(10).select(F.lit(1).alias("id")), key=["id"]
        )


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: sampling.train_test_split(df, seed=seed),
        lambda df, seed: sampling.capped_sample(df, 3000, seed),
        lambda df, seed: labelling.flip_labels(df, "label", "noisy", seed=seed),
    ],
    ids=["split", "sample", "flip"],
)
def test_sampling_depends_on_seed_not_partitioning(lopsided, draw):
    result = sorted(collect_rows(draw(lopsided, 42)))
    assert result == sorted(
        collect_rows(
            draw(lopsided.repartition(7).sortWithinPartitions(F.desc("id")), 42)
        )
    )
    assert result != sorted(collect_rows(draw(lopsided, 43)))


def test_duplicates_are_sampled_individually(lopsided):
    split = sampling.train_test_split(lopsided).toPandas()
    assert_proportion(split[split.id == -1].split == "test", 0.2)
    assert_proportion(sampling.capped_sample(lopsided, 3000).toPandas().id == -1, 1 / 3)
    assert_proportion(sampling.exact_sample(lopsided, 3000).toPandas().id == -1, 1 / 3)


@pytest.mark.parametrize("chance", [0.02, 0.0005])
def test_scan_prefilter_does_not_change_sample(spark, monkeypatch, chance):
    df = spark.range(400_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN -floor(sqrt(id)) ELSE id END AS x"
    )
    sample = collect_rows(sampling.bernoulli_sample(df, chance))
    assert abs(len(sample) - 400_000 * chance) < 5 * math.sqrt(400_000 * chance)
    monkeypatch.setattr(sampling, "_MAX_BROADCAST_RECORDS", -1)
    assert_rows_equal(sampling.bernoulli_sample(df, chance), sample)


def test_with_row_id_preserves_signed_zero(spark):
    rows = sampling.with_row_id(
        make_df(spark, "x double, y float", (0.0, -0.0), (-0.0, 0.0), (-0.0, 0.0))
    ).collect()
    assert sorted(f"{row.x} {row.y}" for row in rows) == [
        "-0.0 0.0",
        "-0.0 0.0",
        "0.0 -0.0",
    ]
    assert len({row[sampling.ROW_ID_COL] for row in rows}) == 3


def test_fold_sizes_differ_by_at_most_one_row(spark):
    df = sampling.with_row_id(spark.range(23), key=["id"])
    sizes = dict(df.groupBy(sampling.assign_folds(df, 5)).count().collect())
    assert sorted(sizes) == [1, 2, 3, 4, 5] and sorted(sizes.values()) == [
        4,
        4,
        5,
        5,
        5,
    ]


def test_capped_sample_limits_loans_to_approximate_cap(spark, data_dir, table):
    sizes = dict(
        queries.capped_sample(spark, data_dir).groupBy("cap").count().collect()
    )
    assert sizes[200_000] == len(table("loans"))
    assert abs(sizes[1000] - 1000) <= 5 * math.sqrt(1000)


def test_holdout_split_is_exact_and_uniform(spark, data_dir, table):
    loans = table("loans")
    splits = queries.holdout_split(spark, data_dir).toPandas()
    assert sorted(splits.test_pct.unique()) == [10, 20, 30]
    for pct, group in splits.sort_values("loan_id").groupby("test_pct"):
        is_test = group.split == "test"
        assert list(group.loan_id) == sorted(loans.loan_id)
        assert is_test.sum() == math.ceil(pct * len(loans) / 100)
        assert_proportion(is_test[group.is_overdue == 1], pct / 100)
        for decile in np.array_split(is_test.to_numpy(), 10):
            assert_proportion(decile, pct / 100)


def test_rule_with_missing_input_scores_zero(spark):
    cases = [
        (4.0, 5.1, 17, 14, 1.0),
        (3.0, 5.0, 18, 21, 0.0),
        (NAN, NAN, None, 14, 0.15),
        (None, INF, -1, None, 0.45),
    ]
    schema = "reader_prev_overdue double, distance_km double, reader_age int, loan_period_days int"
    assert_rows_equal(
        labelling.rule_score(
            make_df(spark, schema, *(case[:4] for case in cases)), OVERDUE_RULES
        ),
        cases,
    )


def test_bernoulli_label_uses_score_as_probability(spark, data_dir):
    for score, group in (
        queries.bernoulli_label(spark, data_dir).toPandas().groupby("score")
    ):
        assert_proportion(group.drawn_label, score)


def test_flips_exactly_ten_percent_of_binary_labels(spark, data_dir, lopsided):
    pdf = queries.flip_labels(spark, data_dir).toPandas()
    labelled = pdf.dropna(subset="is_overdue")
    assert pdf.noisy_label.isna().equals(pdf.is_overdue.isna())
    assert (labelled.noisy_label == 1 - labelled.is_overdue).sum() == len(
        labelled
    ) // 10
    for _, group in labelled.groupby("is_overdue"):
        assert_proportion(group.noisy_label != group.is_overdue, 0.1)
    flipped_df = labelling.flip_labels(lopsided, "label", "noisy").where(
        "label != noisy"
    )
    assert_rows_equal(flipped_df.agg(F.count("*"), F.max("label")), [(2000, 1)])


def test_only_overdue_loans_are_charged(spark, data_dir, table):
    pdf = queries.overdue_charges(spark, data_dir).toPandas()
    days = pdf.drawn_days[pdf.is_overdue == 1]
    assert len(pdf) == len(table("loans")) and pdf.drawn_fine.equals(
        10 * pdf.drawn_days
    )
    assert set(pdf.drawn_days[pdf.is_overdue != 1]) == {0}
    assert set(days) == set(range(1, 90)) and abs(days.mean() - 45) <= 130 / math.sqrt(
        len(days)
    )


def test_nulls_are_injected_independently_with_exact_counts(spark, data_dir, table):
    loans = table("loans")
    pdf = queries.inject_nulls(spark, data_dir).toPandas()
    n = len(loans)
    original = loans.drop_duplicates("loan_id").set_index("loan_id")
    assert (len(pdf), pdf.total_blanked.sum(), pdf.distance_blanked.sum()) == (
        n,
        2 * n // 100,
        3 * n // 100,
    )
    assert_proportion(pdf.total_blanked & pdf.distance_blanked, 0.0006)
    for column, null_mask in [
        ("reader_total_loans", pdf.total_blanked),
        ("distance_km", pdf.distance_blanked),
    ]:
        assert pdf[column].equals(pdf.loan_id.map(original[column]).mask(null_mask))


def test_demo_loans_match_expected_distributions(spark, data_dir, table):
    n = len(table("loans"))
    demo = files.demo_loans_export(spark, data_dir).toPandas()
    assert sorted(demo.loan_id) == list(range(1, n + 1))
    null_counts = demo.isna().sum()
    assert null_counts[null_counts > 0].to_dict() == {
        "reader_total_loans": 2 * n // 100,
        "distance_km": 3 * n // 100,
    }
    for column, values in {
        "genre": GENRES,
        "loan_period_days": (14, 21, 30),
        "year_published": range(1950, 2025),
        "reader_age": range(7, 85),
        "reader_total_loans": range(200),
        "reader_prev_overdue": range(20),
        "copies_available": range(1, 10),
    }.items():
        assert set(demo[column].dropna()) == set(values)
        assert_proportion(demo[column].dropna() == values[-1], 1 / len(values))
    assert (
        demo.reader_id.between(1000, 49_999).all()
        and demo.book_id.between(1, 14_999).all()
    )
    assert demo.distance_km.equals(demo.distance_km.round(1)) and abs(
        demo.distance_km.mean() - 3
    ) < 15 / math.sqrt(n)
    assert (
        (demo.days_overdue > 0) == demo.is_overdue
    ).all() and demo.fine_amount.equals(10 * demo.days_overdue)
    clean = demo.dropna()
    masks = [
        clean.reader_prev_overdue > 3,
        clean.distance_km > 5,
        clean.reader_age < 18,
        clean.loan_period_days == 14,
    ]
    for score, group in clean.groupby(
        pd.concat(masks, axis=1).to_numpy() @ [40, 30, 15, 15]
    ):
        assert_proportion(group.is_overdue, 0.1 + 0.008 * score)


def test_synthetic_loans_are_deterministic_and_avoid_shuffle(spark):
    loans = synthetic_loans(spark, 100)
    assert "Exchange" not in get_physical_plan(loans)
    assert_rows_equal(loans, synthetic_loans(spark, 100))
    assert synthetic_loans(spark, 0).count() == 0
