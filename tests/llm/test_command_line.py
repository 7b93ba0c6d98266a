"""Tests for the CLI that runs a single corpus operator."""

import pytest

import corpus_pipeline
from seisframe.llm import __main__ as command
from seisframe.llm.queries import license_report


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(command, "build_session", lambda: spark)


def test_writes_result_to_directory_named_after_query(spark, tiny_tables, tmp_path):
    assert (
        command.main(
            ["license_report", "--input", tiny_tables, "--output", str(tmp_path)]
        )
        == 0
    )
    output_df = spark.read.parquet(str(tmp_path / "license_report"))
    assert (
        output_df.orderBy("doc_id").collect()
        == license_report(spark, tiny_tables).orderBy("doc_id").collect()
    )


def test_missing_table_error_includes_table_name(tmp_path, capsys):
    assert (
        command.main(
            ["license_report", "--input", str(tmp_path), "--output", str(tmp_path)]
        )
        == 1
    )
    assert "No documents table" in capsys.readouterr().err


def test_pseudonymization_requires_custom_secret_key(
    spark, tiny_tables, tmp_path, monkeypatch, capsys
):
    assert (
        command.main(
            [
                "pseudonymized_documents",
                "--input",
                tiny_tables,
                "--output",
                str(tmp_path),
            ]
        )
        == 1
    )
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    monkeypatch.setattr("sys.argv", ["corpus_pipeline.py", tiny_tables, str(tmp_path)])
    with pytest.raises(SystemExit):
        corpus_pipeline.main()
    assert capsys.readouterr().err.count("a secret key of your own") == 2 and not any(
        tmp_path.iterdir()
    )
