import pytest

from tallycast.__main__ import available_jobs, main


def test_no_arguments_lists_all_jobs(capsys):
    main([])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(available_jobs())


def test_job_writes_result_and_side_outputs(spark, tiny_dir, run):
    main(
        [
            "forecast_leaderboard",
            tiny_dir,
            "--result",
            (run / "ranking").path,
            "--output-dir",
            run.path,
        ]
    )
    assert (run / "ranking").read_frame().count() == 4
    assert (run / "side_by_side").read_frame().first().forecasts


def test_job_without_side_outputs_rejects_output_dir(tiny_dir):
    with pytest.raises(SystemExit):
        main(["auc_summary", tiny_dir, "--output-dir", "unused"])
