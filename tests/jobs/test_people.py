"""Tests for customer merging and de-identification. All customer data is synthetic."""

from sievehouse.jobs.customer_merge import merge_customers
from sievehouse.jobs.deidentify import age_band, run_deidentify
from tests.builders import evaluate, create_df, write_file
from tests.comparison import assert_rows


def test_merges_transitive_name_matches_and_keeps_latest_record(
    spark, tmp_path, output
):
    customers = [
        "1,Ada,Ash,40,Cook",
        "4,Ida,Asp,40,Cook",
        "3,ADA,ASH,40,Cook",
        "2,Ada,Asp,40,Cook",
        "5,Ada,Ash,41,Cook",
    ]
    archive = create_df(
        spark,
        [("x", 1), ("x", 1), ("y", 4), ("z", 99), ("z", None)],
        "plan string, custnum long",
    )
    merged = merge_customers(
        spark, write_file(tmp_path / "master.csv", customers), archive, str(output)
    )

    expected = [
        (1, 2, "Asp", 4, 2, 0),
        (2, 2, "Asp", 4, 0, 3),
        (3, 2, "Asp", 4, 0, 0),
        (4, 2, "Asp", 4, 1, 0),
    ]
    assert_rows(
        merged.drop("fname", "age", "profession"), [*expected, (5, 5, "Ash", 1, 0, 0)]
    )
    assert_rows(
        spark.read.parquet(f"{output}/archive"),
        [("x", 2), ("x", 2), ("y", 2), ("z", 99), ("z", None)],
    )
    assert_rows(
        spark.read.parquet(f"{output}/mapping"),
        [(1, 2), (2, 2), (3, 2), (4, 2), (5, 5)],
    )
    assert_rows(spark.read.parquet(f"{output}/master").select("custnum"), [(2,), (5,)])


def test_age_bands(spark):
    band_by_age = {
        "0": 0,
        "-0": 0,
        "+41.5": 40,
        "39.99999999999999999999": 30,
        "90": 90,
        "9" * 30: 90,
    }
    band_by_age |= {"-0.5": None, "unknown": None, " 40": None, None: None}
    assert evaluate(spark, age_band, band_by_age) == list(band_by_age.values())


def test_generalized_groups_count_only_unreleased_customers(spark, tmp_path, output):
    customers = [
        ("AA", 40, "Cook"),
        ("AA", 49, "Cook"),
        ("AA", 41, "Pilot"),
        ("BB", 42, "Cook"),
    ]
    customers += [("AA", 50, "Cook"), ("AA", 51, "Pilot"), ("AA", 60, "Cook")]
    master_lines = [
        "AA,Alpha",
        "BB,Beta",
        *(
            f"{key},Al,Arn,{age},{profession}"
            for key, (_, age, profession) in enumerate(customers)
        ),
    ]
    lines = [
        f"1,1,2019-10-01,{state},DESK,Net,net.example,{key},Personal,No"
        for key, (state, *_) in enumerate(customers)
    ]
    input_paths = write_file(tmp_path / "lines.csv", lines + lines[-1:]), write_file(
        tmp_path / "master.csv", master_lines
    )
    release = run_deidentify(spark, *input_paths, str(output), min_group_size=2)

    expected_groups = [(3, 40, "AA", "Cook"), (2, 50, "AA", None), (1, 40, None, None)]
    assert_rows(release.rows.drop("yr", "protocol"), expected_groups * 2)
    assert (release.n_released, release.n_withheld) == ({3: 2, 2: 2, 1: 2}, 2)
    assert spark.read.parquet(str(output)).columns == [
        "level_no",
        "age_band",
        "stated",
        "profession",
        "yr",
        "protocol",
    ]
