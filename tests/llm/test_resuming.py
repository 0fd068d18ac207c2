"""Tests for which pipeline stages rerun after an interruption, input change or stage change."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, make_documents
from tranchebook.llm.resuming import Stage, run_resumable_pipeline
from tranchebook.sinks import filesystem


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    documents(spark, make_documents(["a"])).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.range(1).write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


@pytest.fixture
def run(spark, data_dir, output_dir):
    """Run stages that append their name to each text; return executed names and final texts."""

    def run_stages(*names: str) -> tuple[list[str], list[str]]:
        def make_append_stage(name: str) -> Stage:
            def transform(spark, docs, data_dir):
                executed.append(name)
                return docs.withColumn("text", F.concat("text", F.lit(name)))

            return name, transform

        executed = []
        stages = [make_append_stage(name) for name in names]
        final_output = run_resumable_pipeline(
            spark, stages, data_dir, output_dir, ["labels"]
        )[names[-1]]
        return executed, sorted(
            row.text for row in spark.read.parquet(final_output.path).collect()
        )

    return run_stages


def test_resume_reruns_only_incomplete_stage(run, monkeypatch):
    def fail(*_):
        raise InterruptedError

    run("x")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "touch", fail)
        run("x", "y")
    assert run("x", "y") == (["y"], ["axy"])
    assert run("x", "y") == ([], ["axy"])


def test_reruns_changed_stage_and_downstream_stages(run):
    run("x", "y", "z")
    assert run("x", "w", "z") == (["w", "z"], ["axwz"])


def test_new_file_in_any_input_triggers_rerun(spark, data_dir, run):
    run("x")
    documents(spark, make_documents(["b"])).write.parquet(
        f"{data_dir}/documents.parquet", "append"
    )
    assert run("x") == (["x"], ["ax", "bx"])
    spark.range(1).write.parquet(f"{data_dir}/labels.parquet", "append")
    assert run("x") == (["x"], ["ax", "bx"])


def test_handles_empty_stage_output(spark, data_dir, output_dir):
    stages = [
        (name, lambda spark, docs, data_dir: docs.filter(F.lit(False))) for name in "xy"
    ]
    output_df = run_resumable_pipeline(spark, stages, data_dir, output_dir)["y"].rows
    assert output_df.isEmpty() and output_df.columns == documents(spark, []).columns
