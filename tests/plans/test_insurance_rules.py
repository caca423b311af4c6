"""Edge-case tests for the insurance business rules, using fictional customers and hand-computed expected results."""

from datetime import date, datetime

from sievehouse.operators.drift import compute_column_drift
from sievehouse.plans import deliveries, enrichment, issuers, kpis, master, networks
from sievehouse.schemas import FILE_LISTING
from tests.builders import create_df, create_lines_df
from tests.comparison import assert_rows

_KPI_SCHEMA = "avg_age double, count_age long, statedesc string, protocol string, profession string"


def _make_date(number: int) -> date:
    return date(2019, 10, number)


def _make_line(day: int, state: str = "AA", custnum: int = 1, name: str = "Net") -> str:
    return f"1,1,{_make_date(day)},{state},DESK,{name},http://net.example,{custnum},Personal,No"


def test_returns_all_professions_tied_for_second_highest_average_age(spark):
    avg_ages = {"A": 50.0, "B": 50.0, "C": 40.0, "D": 40.0, "E": 30.0, "F": None}
    rows = [
        (avg_age, 9 if name == "D" else 1, "Alpha", "secured", name)
        for name, avg_age in avg_ages.items()
    ]
    rows += [(20.0, 5, "Beta", "secured", "A"), (None, 5, "Beta", "secured", "B")]
    second_oldest_df = kpis.find_nth_oldest_professions(
        create_df(spark, rows, _KPI_SCHEMA), 2
    )
    assert_rows(
        second_oldest_df.select("seqno", "statedesc", "profession"),
        [(1, "Alpha", "D"), (2, "Alpha", "C")],
    )


def test_seqno_orders_by_count_then_state_nulls_first_then_profession(spark):
    groups = [(101, "Z", "A"), (100, None, "B"), (100, "A", "A"), (4, "B", "A")]
    groups += [(3, None, "Z"), (3, "A", "A"), (3, "A", "B")]
    rows = [
        (1.0, count, state, "secured", profession)
        for count, state, profession in reversed(groups)
    ]
    numbered_df = kpis.with_protocol_seqno(
        create_df(spark, [*rows, (1.0, 1, "A", "no protocol", "A")], _KPI_SCHEMA)
    )
    expected = [(seqno, *group) for seqno, group in enumerate(groups, start=1)]
    assert_rows(numbered_df.drop("avg_age", "protocol"), [*expected, (1, 1, "A", "A")])


def test_reverted_url_starts_new_validity_period(spark):
    daily_urls = [
        (1, "a"),
        (2, "b"),
        (2, "a"),
        (3, "b"),
        (3, "b"),
        (3, "a"),
        (5, "a"),
        (6, None),
    ]
    schema = "issuerid long, statecode string, networkname string, businessdate date, networkurl string"
    history_df = networks.build_url_history(
        create_df(
            spark,
            [(1, "AA", "Net", _make_date(day), url) for day, url in daily_urls],
            schema,
        )
    )
    expected = [
        (1, "a", _make_date(1), _make_date(3)),
        (2, "b", _make_date(3), _make_date(5)),
        (3, "a", _make_date(5), None),
    ]
    assert_rows(history_df.select(history_df.columns[3:]), expected)


def test_previous_share_is_null_after_missing_month(spark):
    monthly_urls = [
        (1, "https://a.example"),
        (1, "http://a.example"),
        (2, None),
        (4, "https://a.example"),
    ]
    rows = [("AA", date(2019, month, 15), url) for month, url in monthly_urls]
    records_df = create_df(
        spark, rows, "statecode string, businessdate date, networkurl string"
    )
    shares_df = networks.compute_monthly_protocol_shares(records_df)
    expected = [(1, 0.5, None), (2, 0.0, 0.5), (4, 1.0, None)]
    assert_rows(
        shares_df.selectExpr("month(month_start)", "secured_share", "previous_share"),
        expected,
    )


def test_composite_keys_collide_without_separator_and_issuer_families_are_transitive(
    spark,
):
    df = create_df(
        spark,
        [(1, 23), (12, 3), (12, 3), (3, 40), (7, None), (8, 8)],
        "issuerid long, issuerid2 long",
    )
    assert_rows(
        issuers.find_composite_key_collisions(df),
        [("123", 1, 23, 1, 2), ("123", 12, 3, 2, 2)],
    )
    expected_families = [
        (1, 1, 2),
        (23, 1, 2),
        (3, 3, 3),
        (12, 3, 3),
        (40, 3, 3),
        (7, 7, 1),
        (8, 8, 1),
    ]
    assert_rows(issuers.cluster_issuer_families(df), expected_families)


def test_enrichment_audit_reports_orphan_keys_and_join_fanout(spark):
    lines_df = create_lines_df(
        spark,
        {
            "f": [
                _make_line(1),
                _make_line(1, custnum=9),
                _make_line(1, "ZZ", 9),
                _make_line(2, "ZZ"),
            ]
        },
    )
    master_lines = [
        "AA,Alpha",
        "AA,Alpha",
        "1,Ada,Ash,40,Cook",
        "01,Ada,Ash,41,Cook",
        "1,Ada,Ash,41,Cook",
    ]
    star_schema = enrichment.StarSchema(
        lines_df, create_lines_df(spark, {"m": master_lines})
    )
    expected_orphans = [
        ("state", "ZZ", 2, _make_date(1), _make_date(2)),
        ("customer", "9", 2, _make_date(1), _make_date(1)),
    ]
    assert_rows(enrichment.find_orphan_keys(star_schema), expected_orphans)
    assert_rows(
        enrichment.find_duplicate_master_keys(star_schema),
        [("state", "AA", 2, 1, 2, 2), ("customer", "1", 3, 2, 2, 4)],
    )
    assert_rows(
        enrichment.reconcile_enrichment(star_schema),
        [(_make_date(1), 3, 1, 1, 5, 6), (_make_date(2), 1, 1, 0, 0, 0)],
    )


def test_day_over_day_changes_ignore_duplicates(spark):
    lines = [
        _make_line(1),
        _make_line(2),
        _make_line(2),
        _make_line(1, custnum=2),
        _make_line(2, custnum=3),
        _make_line(3, custnum=5),
    ]
    lines += [
        _make_line(1, custnum=4),
        _make_line(2, custnum=4),
        _make_line(2, custnum=4, name="Other"),
    ]
    changes_df = deliveries.find_changes_between_days(
        create_lines_df(spark, {"f": lines}), "2019-10-01", "2019-10-02"
    )
    assert_rows(
        changes_df,
        [
            ("1", "2", "removed", 1, 0),
            ("1", "3", "added", 0, 1),
            ("1", "4", "changed", 1, 2),
        ],
    )


def test_record_delayed_one_day_is_not_late(spark):
    days = [None, *map(_make_date, (3, 4, 5, 6))]
    records_df = create_df(
        spark, [("f", day) for day in days], "file_path string, businessdate date"
    )
    listing_df = create_df(
        spark, [("f", None, datetime(2019, 10, 5, 23, 59))], FILE_LISTING
    )
    assert_rows(
        deliveries.compute_delivery_delays(records_df, listing_df),
        [(None, _make_date(5), 4, 1, 1, 2, 0.5)],
    )


def test_correction_history_compares_last_record_per_file_with_previous_version(spark):
    files = {
        "B": ["7,Ada,Ash,41,Cook"],
        "a": ["7,Zed,Ash,41,Cook", "007,Ada,ash,41.0,Cook", "8,Bo,Bay,30,Cook"],
        "b": ["7,Ada,ash,41.0,Cook,surplus"],
        "c": ["7,Ada,ash,41.0,Pilot"],
    }
    history_df = master.build_correction_history(
        master.customers(master.split_by_filled_fields(create_lines_df(spark, files)))
    )
    expected = [
        ("a", 2, "lname", "Ash", "ash", "B"),
        ("a", 2, "age", "41", "41.0", "B"),
    ]
    assert_rows(
        history_df.drop("custnum"),
        [*expected, ("c", 1, "profession", "Cook", "Pilot", "b")],
    )


def test_drift_of_equal_shifted_and_disjoint_columns(spark):
    schema = "same string, shifted string, apart long"
    old_df = create_df(
        spark, [("", "a", 1), (None, "a", 1), ("x", "b", 1), ("x", None, 2)], schema
    )
    new_df = create_df(spark, [(None, "a", 3), ("x", "a ", 3)], schema)
    expected = [
        ("same", 0.5, 0.5, 0, 0, 0.0, 0.0),
        ("shifted", 0.25, 0.0, 1, 1, 0.5, 0.5),
    ]
    assert_rows(
        compute_column_drift(old_df, new_df, old_df.columns),
        [*expected, ("apart", 0.0, 0.0, 1, 2, 1.0, 1.0)],
    )
    assert compute_column_drift(old_df, new_df.limit(0), old_df.columns).isEmpty()
