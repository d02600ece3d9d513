"""Test the command-line interface for corpus jobs."""

import inspect

import pytest

from tests.comparing import assert_rows
from tillworks.llm import queries
from tillworks.llm.__main__ import main


def test_help_lists_all_jobs(capsys):
    functions = inspect.getmembers(queries, inspect.isfunction)
    job_names = [
        name
        for name, job in functions
        if list(inspect.signature(job).parameters)[:2] == ["spark", "input_dir"]
    ]
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert [name for name in job_names if name not in help_text] == [
        "read_corpus_table"
    ]


@pytest.mark.background
def test_writes_output_to_directory_named_after_job(spark, odd_corpus, tmp_path):
    main(["document_languages", odd_corpus, str(tmp_path)])
    output_df = spark.read.parquet(str(tmp_path / "document_languages"))
    assert_rows(output_df, queries.document_languages(spark, odd_corpus).collect())
