import pytest

from tests.llm.plain import row_multiset, make_docs_df
from wardlens.llm.__main__ import JOBS, main


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {job.__name__ for job in JOBS} <= set(capsys.readouterr().out.split())


def test_job_writes_output_and_files_to_given_paths(spark, tmp_path, capsys):
    make_docs_df(spark, [(1, "two words"), (2, "two words")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(
        [
            "token_counts",
            str(tmp_path),
            f"--output={tmp_path}/counts",
            f"--files={tmp_path}/cache",
        ]
    )
    assert row_multiset(spark.read.parquet(f"{tmp_path}/counts")) == row_multiset(
        [(1, 9, 2, False), (2, 9, 2, False)]
    )
    assert spark.read.parquet(f"{tmp_path}/cache").count() == 1
    main(["pseudonymised_documents", str(tmp_path)])
    assert capsys.readouterr().out.count("two words") == 2
