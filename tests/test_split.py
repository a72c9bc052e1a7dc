from collections import Counter, defaultdict
from statistics import fmean, stdev

import pytest
from pyspark.sql import functions as F

from riskscreen.errors import InvalidDataError
from riskscreen.operators.split import (
    SPLIT_NAMES,
    SplitSpec,
    audit_split,
    stratified_split,
    compute_train_class_weights,
)
from riskscreen.queries.training import split_audit
from riskscreen.schema import YEAR
from riskscreen.sources.tables import read_table
from tests.support import table, values


def expected_sizes(n):
    n_holdout = -(-3 * n // 10)
    return n - n_holdout, n_holdout // 2, n_holdout - n_holdout // 2


def get_split_sizes_by_year(split_df):
    counts = Counter(values(split_df, YEAR, "split"))
    return {
        year: tuple(counts[year, split_name] for split_name in SPLIT_NAMES)
        for year, _ in counts
    }


def create_strata_df(spark, imcs_by_year):
    rows = [
        {YEAR: year, "imc": float(imc)}
        for year, imcs in imcs_by_year.items()
        for imc in imcs
    ]
    return table(spark, "feature_archive", rows)


def test_split_sizes_are_exact_for_small_strata(spark):
    split_df = stratified_split(
        create_strata_df(spark, {n: range(n) for n in range(1, 101)})
    )
    assert get_split_sizes_by_year(split_df) == {
        n: expected_sizes(n) for n in range(1, 101)
    }


def test_split_matches_full_hash_ranking_per_stratum(spark, larger_sample_dir):
    df = read_table(spark, larger_sample_dir, "feature_archive")
    strata = defaultdict(list)
    for row in (
        stratified_split(df)
        .withColumn("rank", F.xxhash64(F.lit(42), *df.columns))
        .collect()
    ):
        strata[row[YEAR], row.clase].append(row)
    for stratum in strata.values():
        ranked_splits = [row.split for row in sorted(stratum, key=lambda row: row.rank)]
        assert ranked_splits == [
            split_name
            for split_name, n in zip(SPLIT_NAMES, expected_sizes(len(stratum)))
            for _ in range(n)
        ]
        stratum_imcs = [row.imc for row in stratum]
        for split_name in SPLIT_NAMES:
            split_imcs = [row.imc for row in stratum if row.split == split_name]
            assert (
                abs(fmean(split_imcs) - fmean(stratum_imcs))
                < 5 * stdev(stratum_imcs) / len(split_imcs) ** 0.5
            )


def test_split_depends_on_seed_but_not_partitioning_or_other_years(spark, sample_dir):
    df = read_table(spark, sample_dir, "feature_archive")
    single_year_df = df.filter(F.col(YEAR) == 2018).repartition(5)
    expected = values(stratified_split(df).filter(F.col(YEAR) == 2018))
    assert values(stratified_split(single_year_df)) == expected
    assert values(stratified_split(single_year_df, SplitSpec(seed=1))) != expected


@pytest.mark.parametrize(
    ("spec", "sizes"),
    [
        (SplitSpec(0.1, 0.3), (54, 9, 27)),
        (SplitSpec(0, 0.2), (72, 0, 18)),
        (SplitSpec(0.5, 0), (45, 45, 0)),
    ],
)
def test_split_supports_custom_fractions(spark, spec, sizes):
    assert get_split_sizes_by_year(
        stratified_split(create_strata_df(spark, {1: range(90)}), spec)
    ) == {1: sizes}


def test_split_spec_rejects_invalid_fractions():
    with pytest.raises(ValueError):
        SplitSpec(0.5, 0.5)


def test_sparse_duplicates_stay_in_same_split_with_exact_sizes(spark):
    split_df = stratified_split(
        create_strata_df(spark, {year: [*range(100), *range(12)] for year in range(60)})
    )
    assert set(get_split_sizes_by_year(split_df).values()) == {expected_sizes(112)}
    assert len(set(values(split_df, YEAR, "imc", "split"))) == 60 * 100


@pytest.mark.parametrize(
    ("years", "n_single", "n_copies"), [(40, 399, 40), (12, 3500, 500)]
)
def test_large_duplicate_group_stays_in_one_split_when_it_fits(
    spark, years, n_single, n_copies
):
    split_df = stratified_split(
        create_strata_df(
            spark, {year: [*range(n_single), *[-1] * n_copies] for year in range(years)}
        )
    )
    assert set(get_split_sizes_by_year(split_df).values()) == {
        expected_sizes(n_single + n_copies)
    }
    assert split_df.filter("imc < 0").distinct().count() == years


def test_oversized_duplicate_groups_span_splits_without_losing_rows(spark):
    imcs_by_year = {year: [*range(year), *[0] * 50] for year in range(40)} | {
        100: [*range(7)] * 3,
        101: range(10),
    }
    df = create_strata_df(spark, imcs_by_year)
    split_df = stratified_split(df)
    assert get_split_sizes_by_year(split_df) == {
        year: expected_sizes(len(imcs)) for year, imcs in imcs_by_year.items()
    }
    assert values(split_df.drop("split")) == values(df)


def test_audit_counts_overlapping_missing_and_unexpected_rows(spark):
    source_df, train_df, val_df, test_df = (
        create_strata_df(spark, {1: imcs})
        for imcs in ([1, 2, 3, 4, 5], [1, 2], [2], [3, 9])
    )
    audit_df = audit_split(
        source_df, {"train": train_df, "val": val_df, "test": test_df}
    )
    assert values(audit_df) == [(1, 0, 5, 2, 1, 2, 1, 2, 1)]


def test_written_splits_pass_audit(spark, sample_dir):
    audit_rows = split_audit(spark, sample_dir).collect()
    assert len(audit_rows) == 15
    assert all(row[3:] == (*expected_sizes(row.n), 0, 0, 0) for row in audit_rows)


def test_strict_class_weights_require_every_class(spark):
    with pytest.raises(InvalidDataError, match="no rows of class"):
        compute_train_class_weights(
            create_strata_df(spark, {1: range(10)}), strict=True
        )
