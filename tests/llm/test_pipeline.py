import json
import random

import pytest
from pyspark.sql import DataFrame

import corpus_pipeline
from sievehouse.llm.common.tables import store
from sievehouse.llm.queries import read_corpus_table
from tests.builders import create_df
from tests.comparison import assert_rows
from tests.llm.corpora import fetch_sql_rows, make_dirty_corpus


@pytest.fixture
def corpus(spark, sample_dir) -> DataFrame:
    return read_corpus_table(spark, sample_dir, "documents")


def test_each_stage_removes_expected_content(spark, sample_dir, corpus):
    rng = random.Random(0)
    [(english_text,)] = fetch_sql_rows(
        "SELECT string_agg(text, ' ' ORDER BY doc_id) FROM documents WHERE lang = 'en'",
        sample_dir,
    )
    [(benchmark_text,)] = fetch_sql_rows("SELECT min(text) FROM benchmark", sample_dir)
    words = [word for word in english_text.split() if word.isalpha()]
    clean_text, contaminated_prefix, pii_prefix = (
        " ".join(rng.choices(words, k=n_words)) for n_words in (9000, 200, 200)
    )
    # The email address is synthetic.
    injected_texts = {
        -7: None,
        -6: "",
        -5: "中文 " * 40,
        -4: clean_text,
        -3: clean_text.upper(),
    }
    injected_texts |= {
        -2: f"{contaminated_prefix} {benchmark_text}",
        -1: f"{pii_prefix} nobody@mail.example",
    }
    rows = [(doc_id, text, None, None, None) for doc_id, text in injected_texts.items()]
    docs_df = make_dirty_corpus(corpus.union(create_df(spark, rows, corpus.schema)))

    columns, ids_by_stage = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, sample_dir))
        assert docs_df.columns == columns
        ids_by_stage.append(
            sorted(row.doc_id for row in docs_df.filter("doc_id < 0").collect())
        )
    assert ids_by_stage == [[-4, -3, -2, -1], [-4, -2, -1], [-4, -1], [-4, -1]]
    texts = sorted(
        docs_df.filter("doc_id < 0").select("doc_id", "text", "n_chars").collect()
    )
    assert texts == [
        (-4, clean_text, len(clean_text)),
        (-1, f"{pii_prefix} [EMAIL]", len(pii_prefix) + 8),
    ]

    packed_rows = corpus_pipeline.pack_sequences(spark, docs_df, sample_dir).collect()
    assert (
        sum(row.piece == 0 for row in packed_rows)
        == docs_df.count()
        > 0.8 * corpus.count()
    )
    assert sum(row.doc_id == -4 for row in packed_rows) > 2


def test_run_resumes_from_failed_stage(spark, sample_dir, tmp_path, monkeypatch):
    def failing_stage(*_) -> DataFrame:
        raise InterruptedError

    stages = corpus_pipeline.STAGES
    expected = corpus_pipeline.run(spark, sample_dir).collect()
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*stages[:2], *((name, failing_stage) for name, _ in stages[2:])],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.main(
            [
                f"--data-dir={sample_dir}",
                f"--work-dir={tmp_path}",
                f"--output={tmp_path}/sequences",
            ]
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, failing_stage) for name, _ in stages[:2]), *stages[2:]],
    )
    assert_rows(
        corpus_pipeline.run_resumably(spark, sample_dir, str(tmp_path)), expected
    )
    assert json.loads((tmp_path / "packing.json").read_text())["n_rows"] == len(
        expected
    )


def test_pipeline_handles_empty_corpus(spark, sample_dir, corpus, tmp_path):
    for name in ("documents", "benchmark"):
        read_corpus_table(spark, sample_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    corpus_pipeline.main([f"--data-dir={tmp_path}", f"--output={tmp_path}/sequences"])
    sequences_df = spark.read.parquet(f"{tmp_path}/sequences")
    assert (
        sequences_df.columns == ["sequence_id", "ids", "doc_ids", "offsets"]
        and sequences_df.isEmpty()
    )
