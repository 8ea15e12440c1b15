"""Tests for resuming the pipeline after a failure, using synthetic documents and stub stages."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error

import corpus_pipeline
from tests.llm.corpus import write_corpus

ROWS = [(n, f"text {n}") for n in range(6)]


class RecordingStages:
    """Two stub stages that record their calls. If `broken`, the second fails at write time."""

    def __init__(self):
        self.calls, self.broken = [], False

    def even(self, spark, docs, sf_dir):
        self.calls.append("even")
        return docs.filter("doc_id % 2 = 0")

    def positive(self, spark, docs, sf_dir):
        self.calls.append("positive")
        return docs.filter(
            raise_error("stopped").isNull() if self.broken else "doc_id > 0"
        )


@pytest.fixture
def stages(monkeypatch) -> RecordingStages:
    recorder = RecordingStages()
    stub_stages = [("even", recorder.even), ("positive", recorder.positive)]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stub_stages)
    return recorder


def run_and_get_doc_ids(spark, data_dir: str) -> list[int]:
    return sorted(
        row.doc_id
        for row in corpus_pipeline.run(spark, data_dir, f"{data_dir}/work").collect()
    )


def test_restart_reruns_only_failed_stage(spark, tmp_path, stages):
    data_dir, stages.broken = write_corpus(tmp_path, ROWS), True
    with pytest.raises(SparkRuntimeException, match="stopped"):
        run_and_get_doc_ids(spark, data_dir)
    stages.broken = False
    assert (
        run_and_get_doc_ids(spark, data_dir)
        == run_and_get_doc_ids(spark, data_dir)
        == [2, 4]
    )
    assert stages.calls == ["even", "positive", "positive"]


def test_changed_input_invalidates_checkpoints(spark, tmp_path, stages):
    assert run_and_get_doc_ids(spark, write_corpus(tmp_path, [])) == []
    assert run_and_get_doc_ids(spark, write_corpus(tmp_path, ROWS)) == [2, 4]
    assert run_and_get_doc_ids(spark, write_corpus(tmp_path, ROWS[:3])) == [2]


def test_cli_writes_each_stage_to_fixed_path(spark, tmp_path, stages, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    corpus_pipeline.main(
        ["--data", write_corpus(tmp_path, ROWS), "--work", f"{tmp_path}/work"]
    )
    [run_dir] = (tmp_path / "work").iterdir()
    assert spark.read.parquet(f"{run_dir}/1-even/current").count() == 3
    assert spark.read.parquet(f"{run_dir}/2-positive/current").count() == 2
