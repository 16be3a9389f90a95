"""Model evaluation on held-out years and on synthetic donors with known ground truth."""

import math
import random
from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import col, trim, when

from obole.definitions import with_dependencies
from obole.models.donor_return import score_returns
from obole.models.next_party import score_next_party
from obole.models.segments import build_district_profiles, segment_districts
from obole.models.year_end import forecast_year_end
from obole.plans.geography import load_lookup
from obole.plans.moves import count_moved_donors, detect_moves, query_link_moved_donors
from obole.plans.register import Register
from obole.roster import Roster
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.made_up import (
    ROSTER,
    archive_date,
    make_df,
    make_contribution,
    make_district_lookup,
    register,
    write_tables,
)

RETURN_OUTCOMES = with_dependencies("""
-- uses: latest_gifts
SELECT nom_prenom, code_postal,
       (count(DISTINCT annee_financiere) FILTER (annee_financiere < 2023))::INT AS years_given,
       bool_or(annee_financiere = 2023) AS returned
FROM latest_gifts
GROUP BY ALL
HAVING bool_or(annee_financiere = 2022)
""")
PARTY_OUTCOMES = with_dependencies("""
-- uses: lone_gift_steps
SELECT nom_prenom, code_postal, p.entite_politique, parti_origine,
       p.entite_politique = s.entite_politique AS chosen
FROM lone_gift_steps s, parties p
WHERE annee_financiere = 2023 AND snapshot_date = (SELECT max(snapshot_date) FROM contributions)
""")


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def perturb_test_period(snapshot: Register) -> Register:
    """Replace parties and amounts from the test year on, keep earlier years, and repartition."""
    in_test_period = trim("annee_financiere").isin("2023", "2024") & snapshot.is_gift
    replacements = {"entite_politique": snapshot.roster.names[0], "montant_total": "1"}
    perturbed_columns = {
        name: when(in_test_period, value).otherwise(col(name))
        for name, value in replacements.items()
    }
    return Register(
        snapshot.raw.withColumns(perturbed_columns).repartition(3), snapshot.roster
    )


def test_return_scores_meet_auc_and_calibration_targets_on_held_out_year(
    spark, large_dir, tmp_path
):
    model_dir = str(tmp_path / "model")
    scores = score_returns(
        Register.load(spark, large_dir).latest(), model_dir
    ).toPandas()
    baseline = roc_auc(scores.years_given, scores.returned)
    assert roc_auc(scores.score, scores.returned) >= baseline - 0.01
    assert abs(scores.score.mean() - scores.returned.mean()) < 0.05
    assert LogisticRegressionModel.load(model_dir).coefficients.norm(1) > 0


def test_return_scores_have_no_leakage_from_test_year(spark, awkward_dir, tmp_path):
    snapshot = Register.load(spark, awkward_dir).latest()
    scores = score_returns(snapshot, str(tmp_path / "a"))
    assert_matches_sql(scores.drop("score"), RETURN_OUTCOMES, awkward_dir)

    perturbed = perturb_test_period(snapshot)
    without_test_year = Register(
        perturbed.raw.where("trim(annee_financiere) != '2023'"), ROSTER
    )
    perturbed_scores = score_returns(without_test_year, str(tmp_path / "b"))
    assert set(perturbed_scores.drop("returned").collect()) == set(
        scores.drop("returned").collect()
    )


def test_next_party_log_loss_beats_fixed_loyalty_baseline_on_held_out_year(
    spark, large_dir, tmp_path
):
    snapshot = Register.load(spark, large_dir).latest()
    districts = load_lookup(spark, large_dir)
    scores = score_next_party(snapshot, districts, str(tmp_path / "model"))
    chosen = scores.where("chosen").toPandas()
    baseline = np.where(chosen.entite_politique == chosen.parti_origine, 0.8, 0.05)
    assert len(chosen) > 1000
    assert -np.log(chosen.probability).mean() < -np.log(baseline).mean()


def test_next_party_probabilities_sum_to_one_and_have_no_leakage(
    spark, awkward_dir, tmp_path
):
    snapshot = Register.load(spark, awkward_dir).latest()
    districts = load_lookup(spark, awkward_dir)
    scores = score_next_party(snapshot, districts, str(tmp_path / "a"))
    assert_matches_sql(scores.drop("probability"), PARTY_OUTCOMES, awkward_dir)
    per_donor = (
        scores.toPandas()
        .groupby(["nom_prenom", "code_postal"], dropna=False)
        .probability
    )
    assert np.allclose(per_donor.sum(), 1) and per_donor.min().min() > 0

    perturbed_scores = score_next_party(
        perturb_test_period(snapshot), districts, str(tmp_path / "b")
    )
    assert_same_rows(
        perturbed_scores.drop("chosen").collect(), scores.drop("chosen").collect()
    )


def test_models_predict_uniform_probabilities_without_training_data(spark, tmp_path):
    snapshot = register(
        spark, [make_contribution("a", "Aube", year) for year in (2022, 2023, 2024)]
    )
    assert score_returns(snapshot, str(tmp_path / "a")).first().score == 0.5
    predictions = score_next_party(
        snapshot, make_district_lookup(spark), str(tmp_path / "b")
    ).collect()
    assert [row.probability for row in predictions] == [0.2] * 5


@pytest.mark.parametrize("tables", ["small_dir", "large_dir", "awkward_dir"])
def test_districts_are_assigned_to_nearest_centroid(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    snapshot = Register.load(spark, data_dir).latest()
    districts = load_lookup(spark, data_dir)
    profiles = {
        row.co_circ: row.profile
        for row in build_district_profiles(snapshot, districts).collect()
    }
    rows = sorted(segment_districts(snapshot, districts).collect())
    assert [row.co_circ for row in rows] == sorted(profiles)

    members = defaultdict(list)
    for row in rows:
        members[row.segment].append(profiles[row.co_circ])
    assert list(members) == [1, 2, 3, 4]
    for row in rows:
        centroid_distances = [
            math.dist(profiles[row.co_circ], np.mean(m, axis=0))
            for m in members.values()
        ]
        assert (
            row.distance
            == pytest.approx(centroid_distances[row.segment - 1])
            == min(centroid_distances)
        )

    repartitioned = Register(snapshot.raw.repartition(3), snapshot.roster)
    assert_same_rows(segment_districts(repartitioned, districts).collect(), rows)


def test_equal_profiles_share_a_segment(spark):
    contributions = [
        make_contribution("a", "Aube"),
        make_contribution("b", "Aube", code="B2B2B2"),
        make_contribution("c", "Union", code="?"),
    ]
    segments = segment_districts(
        register(spark, contributions), make_district_lookup(spark)
    )
    assert_same_rows(segments.collect(), [("001", 1, 1, 0.0), ("002", 1, 1, 0.0)])


def make_synthetic_population(seed: int) -> tuple[list[tuple], set[tuple]]:
    """Generate contributions and ground-truth address changes for donors who often share a name.

    In about half of the moves, the donor contributes from both addresses in the year of the move.
    """
    rng = random.Random(seed)
    contributions = []
    true_moves = set()
    for donor_id in range(3000):
        name = f"Nom {rng.randrange(8000)}"
        party = rng.choice(ROSTER.names)
        postal_code = f"{donor_id}-0"
        first_year = rng.randint(2015, 2024)
        for year in range(first_year, min(first_year + rng.randint(1, 7), 2025)):
            if year > first_year and rng.random() < 0.1:
                if rng.random() < 0.5:
                    contributions.append(
                        make_contribution(name, party, year, code=postal_code)
                    )
                true_moves.add((name, postal_code, postal_code := f"{donor_id}-{year}"))
            party = party if rng.random() < 0.85 else rng.choice(ROSTER.names)
            contributions.append(make_contribution(name, party, year, code=postal_code))
    return contributions, true_moves


def test_detects_moves_despite_name_collisions(spark):
    contributions, true_moves = make_synthetic_population(seed=5)
    links = detect_moves(register(spark, contributions)).collect()
    is_correct = [
        (row.nom_prenom, row.old_code, row.new_code) in true_moves for row in links
    ]
    precision = np.mean(is_correct)
    recall = sum(is_correct) / len(true_moves)
    assert precision > 0.85 and recall > 0.75
    assert (
        np.mean([row.last_year_before == row.first_year_after for row in links]) > 0.35
    )
    assert np.mean([row.confidence for row in links]) == pytest.approx(
        precision, abs=0.06
    )


def test_same_year_move_is_linked_with_old_and_new_districts(spark, tmp_path):
    years_by_code = {
        "A1": (2020, 2021, 2022),
        "B2": (2022, 2023, 2024),
        "unlisted": (2024,),
    }
    contributions = [
        make_contribution("a", "Aube", year, code=code)
        for code in years_by_code
        for year in years_by_code[code]
    ]
    postal_rows = [
        (1, "A1", "001", "Amont", None, None),
        (2, "B2", "002", "Aval", None, None),
    ]
    data_dir = write_tables(
        tmp_path, contributions=contributions, postal_districts=postal_rows
    )
    links = query_link_moved_donors(spark, data_dir)
    assert_same_rows(
        links.select(
            "first_code", "new_code", "old_district", "new_district"
        ).collect(),
        [("A1", "B2", "001", "002"), ("A1", "unlisted", "002", None)],
    )


def test_chained_moves_resolve_to_one_donor(spark):
    code_by_year = {2020: "Z9Z9Z9", 2021: "b2b 2b2", 2023: "B2B2B2", 2024: "A1A1A1"}
    contributions = [
        make_contribution("mover", "Aube", year, code=code)
        for year, code in code_by_year.items()
    ]
    ambiguous_codes = {"X": 2023, "Y": 2023, "Z": 2024}
    contributions += [
        make_contribution("ambiguous", "Aube", year, code=code)
        for code, year in ambiguous_codes.items()
    ]
    contributions += [
        make_contribution(None, "Aube", year, code=str(year)) for year in (2023, 2024)
    ]
    snapshot = register(spark, contributions)
    assert_same_rows(
        detect_moves(snapshot)
        .select("nom_prenom", "first_code", "new_code", "kind")
        .collect(),
        [
            ("mover", "Z9Z9Z9", "b2b 2b2", "moved"),
            ("mover", "Z9Z9Z9", "B2B2B2", "retyped"),
            ("mover", "Z9Z9Z9", "A1A1A1", "moved"),
        ],
    )
    counts = count_moved_donors(snapshot).first()
    assert (counts.nouveaux_donateurs, counts.linked_new) == (3, 2)


@pytest.mark.parametrize(
    "as_of, worst_error, widest",
    [(date(2024, 3, 20), 0.15, 0.45), (date(2024, 10, 1), 0.05, 0.15)],
)
def test_year_end_intervals_cover_held_out_totals(spark, as_of, worst_error, widest):
    rng = random.Random(7)
    contributions = []
    actual_totals = {}
    for party in map(str, range(60)):
        annual_amount = rng.uniform(5e4, 5e5)
        for year in range(2017, 2024):
            annual_amount *= rng.gauss(1.03, 0.12)
            contributions.append(
                make_contribution(
                    "a",
                    party,
                    year,
                    f"{annual_amount:.2f}",
                    on=(as_of - archive_date(0)).days,
                )
            )
        daily_mean = annual_amount * rng.gauss(1.03, 0.12) / 366
        total = 0
        for day in range(
            (date(2024, 1, 1) - archive_date(0)).days,
            (date(2025, 1, 1) - archive_date(0)).days,
        ):
            total += rng.expovariate(1 / daily_mean)
            if (
                archive_date(day) == as_of
                or archive_date(day) < as_of
                and rng.random() < 0.7
            ):
                contributions.append(
                    make_contribution("a", party, 2024, f"{total:.2f}", on=day)
                )
        actual_totals[party] = total

    archive = Register(
        make_df(spark, "contributions", contributions),
        Roster({party: party for party in actual_totals}),
    )
    results = [
        (actual_totals[row.entite_politique], row)
        for row in forecast_year_end(archive).collect()
    ]
    assert all(
        row.raised <= row.lower_amount < row.forecast_amount < row.upper_amount
        for _, row in results
    )
    assert (
        np.mean(
            [row.lower_amount <= actual <= row.upper_amount for actual, row in results]
        )
        >= 0.85
    )
    assert (
        np.mean(
            [abs(float(row.forecast_amount) / actual - 1) for actual, row in results]
        )
        < worst_error
    )
    relative_widths = [
        float(row.upper_amount - row.lower_amount) / actual for actual, row in results
    ]
    assert np.mean(relative_widths) < widest


def test_high_initial_daily_rate_widens_interval_upwards_only(spark):
    prior_year_totals = {2020: 34_000, 2021: 37_000, 2022: 35_000, 2023: 36_000}
    contributions = [
        make_contribution("a", "Aube", year, str(total), on=21)
        for year, total in prior_year_totals.items()
    ]
    contributions += [
        make_contribution("a", "Aube", 2024, str(800 * n + n % 3 * 50), on=n)
        for n in range(1, 22)
    ]
    (row,) = forecast_year_end(register(spark, contributions)).collect()

    # The daily rate may revert to the historical 100, or stay at 8x for another two months.
    baseline_remaining = 100 * row.days_left
    lower = row.lower_amount - row.raised
    upper = row.upper_amount - row.raised
    assert 0.6 * baseline_remaining < lower < baseline_remaining
    assert baseline_remaining + 700 * 60 < upper < 3.5 * baseline_remaining


def test_forecast_for_completed_year_equals_actual_total(spark):
    (row,) = forecast_year_end(
        register(spark, [make_contribution("a", "Aube", 2023)])
    ).collect()
    assert row.days_left == 0
    assert row.lower_amount == row.forecast_amount == row.upper_amount == 100


def test_single_snapshot_forecast_extrapolates_year_to_date_total(spark):
    (row,) = forecast_year_end(
        register(spark, [make_contribution("a", "Aube", amount="64")])
    ).collect()
    assert (row.raised, row.forecast_amount) == (64, 366)
    assert 64 < row.lower_amount < 366 < row.upper_amount
