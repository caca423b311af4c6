from functools import partial

from pyspark.sql import DataFrame

from sievehouse.llm.common.journal import CheckpointJournal
from sievehouse.runtime.filesystem import write_small_file


def test_step_reruns_only_without_valid_checkpoint_for_same_input(spark, tmp_path):
    def run_steps(source: str) -> list[str]:
        journal = CheckpointJournal(spark, str(tmp_path), source)
        computed_steps = []

        def compute(name: str) -> DataFrame:
            computed_steps.append(name)
            return spark.range(3)

        assert [
            journal.step(name, partial(compute, name)).count() for name in "abc"
        ] == [3, 3, 3]
        return computed_steps

    assert run_steps("corpus") == ["a", "b", "c"]
    assert run_steps("corpus") == []
    # Truncate the checkpoint metadata to simulate a crash mid-write.
    write_small_file(spark, f"{tmp_path}/b.json", '{"source": ')
    assert run_steps("corpus") == ["b", "c"]
    assert run_steps("another corpus") == ["a", "b", "c"]


def test_empty_step_preserves_columns(spark, tmp_path):
    result_df = CheckpointJournal(spark, str(tmp_path), "corpus").step(
        "a", lambda: spark.range(0)
    )
    assert result_df.columns == ["id"] and result_df.isEmpty()
