import string

from sievehouse.functions.text import (
    match_key,
    register_sanitize,
    sanitize,
    source_name,
    url_protocol,
)
from tests.builders import evaluate


def test_sanitize_keeps_letters_and_allowed_symbols(spark):
    printable_ascii = "".join(map(chr, range(0x20, 0x7F)))
    allowed_ascii = f"@{string.ascii_uppercase}\\^`{string.ascii_lowercase}{{|}}~"
    values = [printable_ascii, "Net-1 [A]@<b>", "é\t健\n😀", "(1, 2)", None]
    assert evaluate(spark, sanitize, values) == [
        allowed_ascii,
        "NetA@b",
        "é\t健\n😀",
        "",
        None,
    ]


def test_sanitize_is_callable_from_sql(spark):
    register_sanitize(spark, "tidy")
    assert spark.sql("SELECT tidy('Net-1 [A]@<b>'), tidy(NULL)").first() == (
        "NetA@b",
        None,
    )


def test_match_keys_ignore_case_but_not_accents(spark):
    assert evaluate(spark, match_key, ["NÉT-1", "nét (2)", "net"]) == [
        "nét",
        "nét",
        "net",
    ]


def test_url_protocol_matches_exact_prefix(spark):
    urls = [
        "https://a",
        "httpsa",
        "http://a",
        "HTTPS://a",
        " http://a",
        "ftp://a",
        None,
    ]
    assert (
        evaluate(spark, url_protocol, urls)
        == ["secured", "secured", "non secured"] + ["no protocol"] * 4
    )


def test_source_name_is_derived_from_file_name(spark):
    paths = [
        "/in.csv/feed.csv",
        "/in/feed.csv.retry.csv",
        "feed.txt",
        "/in/feedxcsv",
        "/in/.csv",
    ]
    assert evaluate(spark, source_name, paths) == [
        "feed",
        "feed",
        "feed.txt",
        "feedxcsv",
        "",
    ]
