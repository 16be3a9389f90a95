"""Tests for business rule edge cases, using small synthetic inputs and hand-computed results."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, explode, lit

from obole.jobs.studies import write_versioned_table
from obole.plans import changes, digests, history, switching
from obole.plans.multi_party import MultiPartyYears
from obole.plans.register import Register, clean_contributions
from obole.plans.scoreboard import build_current_scoreboard, format_scoreboard
from obole.plans.totals import aggregate_totals, district_totals, party_totals
from obole.roster import MAX_ENTRIES, QUEBEC_ROSTER, Roster
from tests.comparison import assert_same_rows
from tests.made_up import (
    ROSTER,
    archive_date,
    make_df,
    make_contribution,
    make_district_lookup,
    register,
)


def table(df, *columns) -> list[tuple]:
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def make_party_switch_rows(name, origin, destination, **kwargs) -> list[tuple]:
    return [
        make_contribution(name, origin, 2023, **kwargs),
        make_contribution(name, destination, 2024, **kwargs),
    ]


def test_alias_is_resolved_once_and_overrides_canonical_name(spark):
    roster = Roster(
        {"A": "a", "B": "b", "C": "c"},
        {"old": "A", "A": "B", "older": "old", "C": "gone"},
    )
    raw_df = make_df(
        spark,
        "contributions",
        [make_contribution(name, name) for name in ("old", "A", "older", "C")],
    )
    cleaned_df = clean_contributions(Register(raw_df, roster))
    assert table(cleaned_df, "nom_prenom", "entite_politique") == [
        ("A", "B"),
        ("old", "A"),
    ]


def test_alias_matching_is_whitespace_sensitive(spark):
    spellings = ["Québec solidaire  (avant fusion)", "Québec solidaire (avant fusion)"]
    raw_df = make_df(
        spark,
        "contributions",
        [make_contribution(str(n), party) for n, party in enumerate(spellings)],
    )
    cleaned_df = clean_contributions(Register(raw_df, QUEBEC_ROSTER))
    assert table(cleaned_df, "nom_prenom", "party_code") == [("0", "QS")]


def test_oversized_roster_is_rejected(spark):
    parties_df = make_df(
        spark, "parties", [(str(n), str(n)) for n in range(MAX_ENTRIES + 1)]
    )
    with pytest.raises(ValueError, match="at most"):
        Roster.from_tables(parties_df, make_df(spark, "party_aliases", []))


def test_current_fiscal_year_is_per_snapshot_and_ignores_untracked_rows(spark):
    contributions = [
        *[
            make_contribution("a", "Aube", 2023),
            make_contribution("b", "Dissous", 2024),
            make_contribution("c", "Aube", None),
        ],
        *[
            make_contribution("a", "Aube", 2023, on=2),
            make_contribution("b", "Union", 2024, on=2),
        ],
    ]
    totals_df = party_totals(register(spark, contributions))
    assert table(
        totals_df, "date_cumulatif", "entite_politique", "annee_financiere"
    ) == [
        (archive_date(1), "Aube", 2023),
        (archive_date(2), "Union", 2024),
    ]


def test_totals_count_rows_and_match_returning_donors_on_party_in_any_prior_year(spark):
    contributions = [
        make_contribution(None, "Aube", 2019, code="NA"),
        *[
            make_contribution("", "Aube", code=None),
            make_contribution("NA", "Aube", code=""),
        ],
        *make_party_switch_rows("came over", "Union", "Aube", amount="50"),
        *[
            make_contribution("moved", "Aube", 2023, code="B2B2B2"),
            make_contribution("moved", "Aube", amount="0"),
        ],
    ]
    (row,) = party_totals(register(spark, contributions)).collect()
    assert row[2:10] == (250, 4, 2, 2, 200, 50, 0.5, 0.2)


def test_unparseable_amount_nulls_sums_only_for_its_group(spark):
    snapshots = register(
        spark,
        [
            *[
                make_contribution("a", "Aube", amount="12,50"),
                make_contribution("b", "Aube", amount="1 234,50"),
            ],
            *[
                make_contribution("c", "Aube", code="B2B2B2"),
                make_contribution("c", "Aube", 2023, "?", code="B2B2B2"),
            ],
        ],
    )
    measures = [
        "montant_cumulatif",
        "cumulatif_anciens",
        "cumulatif_nouveaux",
        "donateurs",
    ]
    district_totals_df = district_totals(snapshots, make_district_lookup(spark))
    assert table(district_totals_df, *measures) == [
        (None, None, None, 2),
        (100, 100, 0, 1),
    ]
    assert table(party_totals(snapshots), *measures) == [(None, None, None, 3)]
    assert table(aggregate_totals(district_totals_df), *measures) == [
        (None, None, None, 3)
    ]
    assert table(party_totals(snapshots, skip_unreadable=True), *measures) == [
        (112.5, 100, 12.5, 3)
    ]


def test_share_is_null_when_total_is_zero(spark):
    contributions = [
        make_contribution("a", "Aube", amount="5"),
        make_contribution("b", "Aube", amount="-5"),
    ]
    assert (
        party_totals(register(spark, contributions)).first().pct_cumulatif_nouveaux
        is None
    )


def test_switcher_detection_handles_edge_cases(spark):
    contributions = [
        *make_party_switch_rows("no postal code", "Aube", "Union", code=None),
        *[
            *make_party_switch_rows("back again", "Aube", "Union"),
            make_contribution("back again", "Union", 2019),
        ],
        *[
            *make_party_switch_rows("two rows", "Aube", "Union"),
            make_contribution("two rows", "Union  (ancien nom)"),
        ],
        *make_party_switch_rows("only an alias", "Union  (ancien nom)", "Union"),
        *[
            make_contribution("skipped a year", "Aube", 2022),
            make_contribution("skipped a year", "Union"),
        ],
    ]
    switchers_df = switching.switchers(register(spark, contributions))
    assert table(switchers_df, "nom_prenom") == [("back again",), ("no postal code",)]


def test_single_flow_appears_in_summary_matrix_and_ranking(spark):
    flows_df = switching.switch_flows(
        register(spark, make_party_switch_rows("a", "Élan", "Union"))
    )
    summary_df = switching.switch_summary(flows_df)
    assert_same_rows(
        summary_df.collect(),
        [("Union", 1, 0, archive_date(1)), ("Élan", 0, 1, archive_date(1))],
    )
    assert switching.switch_matrix(flows_df, ROSTER).collect() == [
        ("UV", 0, 1, 0, 0, 0, 1),
        ("Total départs", 0, 1, 0, 0, 0, 1),
    ]
    assert switching.net_migration(summary_df, ROSTER).collect() == [
        (1, "UV", 1, 0, 1),
        (2, "EC", 0, 1, -1),
        (3, "Total", 1, 1, 0),
    ]


def test_date_gap_nulls_exact_date_deltas_but_not_asof_deltas(spark):
    days = (1, 4, 5, 6, 7, 8, 9, 10, 11)
    totals_df = party_totals(
        register(
            spark, [make_contribution("a", "Aube", amount=f"{n},5", on=n) for n in days]
        )
    )
    rows = history.party_history(totals_df).collect()
    exact_deltas = {
        row.date_cumulatif: (row.diff_hier, row.diff_semaine) for row in rows
    }
    assert [exact_deltas[archive_date(n)] for n in (4, 8, 11)] == [
        (None, None),
        (1, None),
        (1, 7),
    ]

    asof_by_date = {
        row[0]: row[2:] for row in history.build_asof_comparison(totals_df).collect()
    }
    assert [asof_by_date[archive_date(n)] for n in (1, 4, 8, 10)] == [
        (2, None, None, 0, 0),
        (4, 3, 3, 3, 3),
        (8, 1, 1, 7, 7),
        (10, 1, 1, 9, 9),
    ]


def test_delta_is_null_when_party_is_missing_on_baseline_date(spark):
    contributions = [
        make_contribution("a", "Aube", on=1),
        make_contribution("a", "Union", on=2),
        make_contribution("a", "Aube", on=3),
    ]
    (row,) = history.get_latest_comparison(
        party_totals(register(spark, contributions))
    ).collect()
    assert (row.diff_hier, row.jours_hier, row.diff_lastweek, row.jours_lastweek) == (
        None,
        1,
        0,
        2,
    )


def test_fiscal_year_rollover_produces_negative_delta(spark):
    contributions = [
        make_contribution("a", "Aube", 2023, "900"),
        make_contribution("a", "Aube", 2024, "10", on=2),
    ]
    history_df = history.party_history(party_totals(register(spark, contributions)))
    assert table(history_df, "date_cumulatif", "diff_hier") == [
        (archive_date(1), None),
        (archive_date(2), -890),
    ]


def test_scoreboard_falls_back_to_latest_available_totals_and_flows(spark):
    contributions = [
        *make_party_switch_rows("a", "Aube", "Union", on=1),
        *make_party_switch_rows("a", "Union", "Aube", on=2),
    ]
    contributions += [
        make_contribution("b", "Aube", amount=f"{1000 * n},50", on=n)
        for n in range(3, 13)
    ]
    contributions += [
        make_contribution("c", "Élan", amount=None, on=12),
        make_contribution("d", "Dissous", on=13),
    ]
    scoreboard_df = format_scoreboard(
        build_current_scoreboard(register(spark, contributions))
    )
    assert [(*row[:5], row.solde) for row in scoreboard_df.collect()] == [
        (1, "Aube", "12 000$", "1 000$", "7 000$", "1"),
        (2, "Élan", "NA", "NA", "NA", "NA"),
    ]


def test_digest_formatting(spark):
    snapshots = register(
        spark,
        [
            *make_party_switch_rows("a", "Élan", "Union", amount="2,50"),
            make_contribution("b", "Aube"),
        ],
    )
    totals_df = party_totals(snapshots)
    summary_df = switching.switch_summary(switching.switch_flows(snapshots))
    reports_df = make_df(
        spark,
        "report_date date, annee_financiere int, date date",
        [(archive_date(1), 2024, archive_date(1))],
    )
    assert digests.build_amounts_digest(
        history.build_asof_comparison(totals_df)
    ).first().digest == (
        "Cumulatif 2024-03-04 (différence NA jour/0jours)\n\n"
        "Aube  100$ (NA / 0)\nUnion  2$ (NA / 0)"
    )
    assert digests.build_switchers_digest(
        reports_df, summary_df, ROSTER
    ).first().digest.splitlines()[:4] == [
        "Nombre de transfuges 2023-2024 au 2024-03-04",
        "Parti Entrants Sortants Solde",
        "UV    1-  0=  1",
        "EC    0-  1= -1",
    ]
    short_templates = digests.DigestTemplates(
        donors="{lines}", donors_line="{entite_politique}: {percent}%", max_length=14
    )
    assert (
        digests.build_donors_digest(totals_df, short_templates).first().digest
        == "Aube: 100%\nUni"
    )


def test_threshold_filters_donor_years_but_not_their_contributions(spark):
    def make_donor_rows(name, *party_amounts):
        return [
            make_contribution(name, party, amount=amount)
            for party, amount in party_amounts
        ]

    donor_years = MultiPartyYears.find(
        register(
            spark,
            [
                *make_donor_rows(
                    "a", ("Union", "60"), ("Union", "5"), ("Élan", "50"), ("Aube", "?")
                ),
                *make_donor_rows(
                    "not added up", ("Aube", "30"), ("Aube", "30"), ("Union", "100")
                ),
            ],
        )
    )
    assert table(donor_years.labels(), "nom_prenom", "paires") == [
        ("a", "ABO-EC-UV-UV")
    ]
    assert donor_years.amounts().first()[3:] == (2, None, 50, 0, 0, Decimal(65))


def get_top_combinations(spark, union_row_count: int):
    counts_expr = f"array(2L, 0L, 0L, 0L, id + {union_row_count}L) AS row_counts"
    df = spark.range(1).selectExpr("2024 AS annee_financiere", counts_expr)
    return MultiPartyYears(df, ROSTER).top_combinations()


def test_very_long_label_is_not_truncated(spark):
    (top,) = get_top_combinations(spark, 10_000_001).collect()
    is_full_label = top.paires == "ABO-ABO" + "-UV" * 10_000_001
    assert is_full_label


def test_label_exceeding_max_string_length_raises_clear_error(spark):
    with pytest.raises(PySparkException, match="does not fit in a string"):
        get_top_combinations(spark, 3_000_000_000).collect()


def make_changing_register(spark) -> Register:
    """Build a register with duplicate contributions and a null name, postal code and year.

    The fourth snapshot has no party contributions.
    """
    null_key_rows = [
        make_contribution(name, "Aube", None, amount, name, day)
        for day, name, amount in [
            (1, None, "5"),
            (2, "", "5"),
            (4, "NA", "?"),
            (6, None, "?"),
        ]
    ]
    duplicate_rows = [
        make_contribution("Roy", "Union", on=day) for day in (1, 2, 2, 4, 4)
    ]
    return register(
        spark,
        [
            *null_key_rows,
            *duplicate_rows,
            make_contribution("Roy", "Union", on=5, kind="Candidat"),
        ],
    )


def test_change_feed_tracks_null_keys_and_duplicates_across_date_gaps(spark):
    null_key = (None, None, None, "Aube")
    roy_key = ("Roy", "A1A1A1", 2024, "Union")
    assert_same_rows(
        changes.diff_snapshots(make_changing_register(spark)).collect(),
        [
            (archive_date(2), *roy_key, archive_date(1), "changed", 1, 100, 2, 200),
            (archive_date(4), *null_key, archive_date(2), "changed", 1, 5, 1, 0),
            (archive_date(5), *roy_key, archive_date(4), "removed", 2, 200, None, None),
            (archive_date(5), *null_key, archive_date(4), "removed", 1, 0, None, None),
            (archive_date(6), *null_key, archive_date(5), "added", None, None, 1, 0),
        ],
    )


def test_versioned_table_tracks_null_keys_and_duplicates_across_date_gaps(
    spark, tmp_path
):
    null_key = (None, None, None, "Aube")
    roy_key = ("Roy", "A1A1A1", 2024, "Union")
    assert_same_rows(
        write_versioned_table(make_changing_register(spark), str(tmp_path)).collect(),
        [
            (*roy_key, archive_date(1), archive_date(2), 1, 1, 100),
            (*roy_key, archive_date(2), archive_date(5), 2, 2, 200),
            (*null_key, archive_date(1), archive_date(4), 1, 1, 5),
            (*null_key, archive_date(4), archive_date(5), 2, 1, 0),
            (*null_key, archive_date(6), None, 3, 1, 0),
        ],
    )


def test_versions_reconstruct_every_snapshot(spark, awkward_dir):
    snapshots = Register.load(spark, awkward_dir)
    dated_versions_df = changes.build_contribution_versions(snapshots).withColumn(
        "snapshot_date", explode(lit(snapshots.dates))
    )
    expected_df = (
        changes.aggregate_states(snapshots.gifts)
        .select("*", ROSTER.name())
        .drop("party_no")
    )
    actual_df = changes.get_versions_as_of(
        dated_versions_df, col("snapshot_date")
    ).select(expected_df.columns)
    assert_same_rows(actual_df.collect(), expected_df.collect())
