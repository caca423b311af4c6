"""Tests for the LLM corpus CLI. The texts and the email address are synthetic."""

import pytest

from sievehouse.llm.cli import main
from tests.builders import create_df
from tests.comparison import assert_rows

_ENGLISH = "this is under the mit license"
_GERMAN = "schreib doch bitte an niemand@post.example"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [(1, _ENGLISH, "en", "a"), (2, _ENGLISH, "en", "a"), (3, _GERMAN, "de", "b")]
    create_df(
        spark, rows, "doc_id long, text string, lang string, source string"
    ).write.parquet(f"{corpus_dir}/documents")
    create_df(spark, [(1, _GERMAN)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark"
    )
    vectors = [(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [-1.0, 0.0])]
    create_df(spark, vectors, "vec_id long, embedding array<float>").write.parquet(
        f"{corpus_dir}/embeddings"
    )
    return str(corpus_dir)


@pytest.mark.parametrize(
    ("command", "shown", "expected"),
    [
        ("drop-copies", "doc_id", [1, 3]),
        ("cut-repeated-words --window-words=3", "text", [_ENGLISH, "", _GERMAN]),
        (
            "cut-repeated-bytes --window-bytes=20",
            "string(kept)",
            [_ENGLISH, "", _GERMAN],
        ),
        (
            "group-vectors --input={}/embeddings --min-cosine=0.7",
            "component_id",
            [1, 1, 3],
        ),
        ("keep-languages --labelled={}/documents --languages de", "doc_id", [3]),
        ("decontaminate --benchmark={}/benchmark", "doc_id", [1, 2]),
        ("redact", "text", [_ENGLISH, _ENGLISH, "schreib doch bitte an [EMAIL]"]),
        ("find-licenses", "licenses.labels", [["mit"], ["mit"], []]),
        ("count-tokens --tokenizer=byte_bpe_50k.json", "min(n_tokens)", [6]),
        (
            "pack --tokenizer=word_bpe_49k.json --end-id=1 --sequence-tokens=7",
            "max(length(ids))",
            [28],
        ),
    ],
)
def test_command_writes_expected_output(
    spark, tables, tmp_path, command, shown, expected
):
    subcommand, *options = command.format(tables).split()
    main(
        [
            subcommand,
            f"--input={tables}/documents",
            f"--output={tmp_path}/result",
            *options,
        ]
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/result").selectExpr(shown),
        [(value,) for value in expected],
    )


def test_rejects_existing_output_and_unknown_language(tables, tmp_path):
    with pytest.raises(FileExistsError):
        main(["redact", f"--input={tables}/documents", f"--output={tables}/documents"])
    with pytest.raises(ValueError, match="is in fr"):
        main(
            [
                "keep-languages",
                f"--input={tables}/documents",
                f"--output={tmp_path}/result",
                "--languages",
                "fr",
            ]
        )
