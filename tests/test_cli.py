"""Tests for the CLI: running experiments and jobs, and reporting usage errors."""

import pyarrow.parquet as pq
import pytest

from graftwood.cli import jobs, main


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(jobs()) and all(
        text.endswith(".") for text in descriptions.values()
    )


def test_run_command_writes_output_and_fails_if_it_exists(spark, tmp_path, capsys):
    lines = ["size,rate,label", *(f"{i % 9},{i},{int(i % 9 > 4)}" for i in range(200))]
    (tmp_path / "flows.csv").write_text("\n".join(lines))
    command = f"run 2 3 2 gini 2 16 {tmp_path}/flows.csv {tmp_path}/out 1 all 70 --strict".split()
    main(command)
    assert "GENERATION-1" in capsys.readouterr().out
    assert {path.name for path in (tmp_path / "out").iterdir()} == {
        "model",
        "rejected",
        "report",
    }

    with pytest.raises(SystemExit):
        main(command)
    assert "exists" in capsys.readouterr().err


def test_job_command_validates_parameters_and_saves_result(
    spark, tiny, tmp_path, capsys
):
    main(["job", "select_best_trees", tiny, "size=3", "--save", str(tmp_path / "best")])
    assert sorted(pq.read_table(tmp_path / "best")["place"].to_pylist()) == [1, 2, 3]

    with pytest.raises(SystemExit):
        main(["job", "select_best_trees", tiny, "sise=3"])
    assert "takes size, not sise" in capsys.readouterr().err
