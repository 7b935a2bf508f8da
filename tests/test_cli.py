"""The command-line runner finds every job and runs one."""

from kahu import cli


def test_lists_jobs_and_runs_one(spark, small_dir, capsys):
    registry = cli.jobs()
    for name in ["top_fatal_locations", "build_star_schema", "load_crash_files", "evaluate_severity_model"]:
        assert name in registry
    assert not set(registry) & cli.HELPERS
    cli.main(["night_crashes", small_dir, "--show", "1"])
    assert "night_crashes" in capsys.readouterr().out
