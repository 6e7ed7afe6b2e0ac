"""Test interrupting and resuming the pipeline, using stub stages that each drop the document with the smallest ID."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

import corpus_pipeline


@pytest.fixture
def folders(tmp_path):
    pq.write_table(pa.table({"doc_id": range(5)}), tmp_path / "documents.parquet")
    return str(tmp_path), str(tmp_path / "corpus")


@pytest.fixture
def started(monkeypatch):
    """Install stub stages and record their names as they start. The second stage fails on its first attempt."""
    started_stages = []

    def make_stage(name):
        def stage(spark, docs, data_dir):
            started_stages.append(name)
            if started_stages == ["first", "second"]:
                raise InterruptedError
            return docs.orderBy("doc_id").offset(1)

        return name, stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_stage(name) for name in ("first", "second", "third")],
    )
    return started_stages


def test_resume_skips_completed_stages(spark, folders, started):
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, *folders)
    with pytest.raises(FileExistsError, match="corpus/first"):
        corpus_pipeline.run(spark, *folders)
    corpus_pipeline.main([*folders, "--resume"])
    assert sorted(corpus_pipeline.run(spark, *folders, resume=True).collect()) == [
        (3,),
        (4,),
    ]
    assert started == ["first", "second", "second", "third"]


def test_resume_rejects_partial_stage_output_without_deleting_it(
    spark, folders, started, tmp_path
):
    partial_output = tmp_path / "corpus" / "first" / "part-0.parquet"
    partial_output.parent.mkdir(parents=True)
    pq.write_table(pa.table({"doc_id": [1]}), partial_output)
    with pytest.raises(FileExistsError, match="corpus/first"):
        corpus_pipeline.run(spark, *folders, resume=True)
    assert partial_output.exists()
    assert started == []


def test_resume_recovers_from_write_failure_but_rejects_changed_input(
    spark, folders, monkeypatch, tmp_path
):
    def make_stages(final_expr):
        return [
            ("first", lambda _, docs, __: docs),
            ("second", lambda _, docs, __: docs.selectExpr(final_expr)),
        ]

    monkeypatch.setattr(corpus_pipeline, "STAGES", make_stages("1 / doc_id AS doc_id"))
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        corpus_pipeline.run(spark, *folders)
    monkeypatch.setattr(corpus_pipeline, "STAGES", make_stages("doc_id"))
    assert corpus_pipeline.run(spark, *folders, resume=True).count() == 5

    pq.write_table(pa.table({"doc_id": range(50)}), tmp_path / "documents.parquet")
    with pytest.raises(ValueError, match="corpus/first was made from other files"):
        corpus_pipeline.run(spark, *folders, resume=True)
