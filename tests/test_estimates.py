"""Tests comparing approximate aggregates with exact results over the same contributions."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, format_string, lit

from obole.jobs.studies import estimate_reach
from obole.plans import estimates
from obole.plans.register import Register, clean_contributions
from tests.comparison import assert_same_rows
from tests.made_up import ROSTER, archive_date, make_contribution, register


@pytest.fixture(scope="module")
def archive(spark, awkward_dir) -> Register:
    """Load the dirty tables and add synthetic groups too large for a sketch to represent exactly."""
    row_id = col("id")
    large_groups_df = spark.range(60_000, numPartitions=1).select(
        lit(archive_date(1)),
        format_string("Donateur %s", row_id % 25_001),
        lit("A1A1A1"),
        (2021 + row_id % 3).cast("string"),
        lit("Aube"),
        lit("Parti"),
        format_string("%s,%s", row_id * row_id % 997 - 20, row_id % 100),
    )
    return Register(
        Register.load(spark, awkward_dir).raw.union(large_groups_df), ROSTER
    )


@pytest.fixture(scope="module")
def groups(archive) -> dict[tuple, list]:
    rows_by_key = defaultdict(list)
    for row in clean_contributions(archive).collect():
        rows_by_key[
            row.snapshot_date, row.entite_politique, row.annee_financiere
        ].append(row)
    return rows_by_key


def assert_close(estimate: int, contributions: list) -> None:
    exact = len({(row.nom_prenom, row.code_postal) for row in contributions})
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_distinct_donor_estimates_are_within_five_percent(archive, groups):
    rows = estimates.estimate_distinct_donors(archive).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        [(*key, len(contributions)) for key, contributions in groups.items()],
    )
    for row in rows:
        assert_close(row.donors_estimate, groups[row[:3]])


def test_donor_estimates_ignore_duplicates_and_row_order(archive):
    def collect_estimates(raw_df) -> list:
        return (
            estimates.estimate_distinct_donors(Register(raw_df, ROSTER))
            .drop("n_rows")
            .collect()
        )

    duplicated_df = archive.raw.union(archive.raw).repartition(5)
    assert_same_rows(
        collect_estimates(duplicated_df), collect_estimates(archive.raw.coalesce(1))
    )


def test_donor_key_distinguishes_null_name_from_null_postal_code(spark):
    donors = [("X", None), (None, "X"), (None, None)]
    contributions = register(
        spark, [make_contribution(name, "Aube", code=code) for name, code in donors]
    )
    assert (
        estimates.estimate_distinct_donors(contributions).first().donors_estimate == 3
    )


def test_reach_is_estimated_from_stored_sketches_for_every_year_range(
    archive, groups, tmp_path
):
    reach_df = estimate_reach(archive, str(tmp_path))
    assert all(str(tmp_path) in file for file in reach_df.inputFiles())

    party_years = {(party, year) for _, party, year in groups if year is not None}
    year_ranges = [
        (party, a, b)
        for party, a in party_years
        for other, b in party_years
        if party == other and a <= b
    ]
    rows = reach_df.collect()
    assert_same_rows([row[:3] for row in rows], year_ranges)
    for party, first_year, last_year, estimate in rows:
        matching_keys = [
            key
            for key in groups
            if key[1] == party and key[2] in range(first_year, last_year + 1)
        ]
        assert_close(estimate, [row for key in matching_keys for row in groups[key]])


def test_quantiles_are_observed_amounts_within_one_percent_rank_error(archive, groups):
    amounts = {
        key: sorted(
            row.montant_total for row in contributions if row.montant_total is not None
        )
        for key, contributions in groups.items()
        if key[2] is not None
    }
    rows = estimates.estimate_amount_quantiles(archive).collect()
    expected = [
        (*key, pct, len(amounts[key]))
        for key in amounts
        for pct in estimates.PERCENTILES
    ]
    assert_same_rows(
        [row[:5] for row in rows], [group for group in expected if group[-1]]
    )
    for *key, pct, count, estimate in rows:
        n_below, n_at_or_below = (
            search(amounts[tuple(key)], estimate)
            for search in (bisect_left, bisect_right)
        )
        assert n_below < n_at_or_below
        assert (
            100 * n_at_or_below >= (pct - 1) * count
            and 100 * n_below <= (pct + 1) * count
        )
    assert max(row.amount_estimate for row in rows) == Decimal("999999999999999.99")
