"""Fixtures for a small landing folder. All records and customers are synthetic; some lines are deliberately malformed."""

from pathlib import Path

import pytest

from tests.awkward_tables import HEADER
from tests.builders import write_file

INCOMPLETE_LINE = "11,11,2019-10-01,AA,DESK,Alder Care,https://alder.example,13,,"
SECOND_DAY_LINE = (
    "22,3,2019-10-02,BB,DESK,Net-1 [A]@<b>,http://birch.example,014,Personal,Yes"
)
THIRD_DAY_LINE = "33,3,2019-10-03,BB,DESK,Cedar,http://cedar.example,15,Retiree,"
MISSING_ISSUER_LINE = ",3,2019-10-02,BB,DESK,Elm,ftp://elm.example,14,Personal,Yes"


@pytest.fixture
def landing(tmp_path) -> Path:
    folder = tmp_path / "landing"
    first_file_lines = [
        INCOMPLETE_LINE,
        INCOMPLETE_LINE,
        SECOND_DAY_LINE,
        "",
        MISSING_ISSUER_LINE,
        "1,2,3",
        f"{THIRD_DAY_LINE},surplus",
    ]
    write_file(folder / "first.csv", [HEADER, *first_file_lines, "footer count is 7"])
    write_file(
        folder / "second.csv",
        [HEADER, SECOND_DAY_LINE, THIRD_DAY_LINE, "footer count is 2"],
    )
    return folder


@pytest.fixture
def master_file(tmp_path) -> str:
    customers = [
        "14,Ada,Ash,40,Cook",
        "015,Bo,Bay,unknown,Cook",
        "16,Cy,,50,Cook",
        "x7,Di,Day,30,Pilot",
    ]
    return write_file(
        tmp_path / "master" / "extract_1.csv", [*customers, "AA,Alpha", "BB,Beta"]
    )


@pytest.fixture
def output(tmp_path) -> Path:
    return tmp_path / "output"
