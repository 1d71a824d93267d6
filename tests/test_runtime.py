from pathlib import Path

import pytest

from kerbside import cli
from kerbside.errors import ConfigurationError
from kerbside.queries.dashboard import TRIPS_BY_HOUR_SQL
from kerbside.runtime import (
    CHECKPOINT_DIR_CONFIG_KEY,
    unique_shared_path,
    scratch_folder,
    shared_folder,
)
from tests.comparing import assert_matches_sql
from tests.samples import (
    ARCHIVE_TRIPS,
    FEBRUARY,
    JANUARY,
    make_metered_trips,
    make_trip,
    write_file,
)


@pytest.fixture
def configure(spark, monkeypatch):
    """Return a function that mocks the checkpoint directory, which is fixed at session startup."""
    shared_folder(spark)
    original_get = spark.conf.get

    def patch_checkpoint_dir(checkpoint_dir):
        def patched_get(key, *default):
            return (
                checkpoint_dir
                if key == CHECKPOINT_DIR_CONFIG_KEY
                else original_get(key, *default)
            )

        monkeypatch.setattr(spark.conf, "get", patched_get)

    return patch_checkpoint_dir


def test_writes_to_configured_dir_and_cleans_up_only_scratch_data(
    spark, configure, tmp_path
):
    configure(str(tmp_path))
    persistent_path = unique_shared_path(spark, "kept")
    spark.range(1).write.parquet(persistent_path)
    with scratch_folder(spark, "scratch") as scratch_dir:
        spark.range(1).write.mode("overwrite").parquet(scratch_dir)
        assert len(list(tmp_path.iterdir())) == 2
    assert [path.name for path in tmp_path.iterdir()] == [Path(persistent_path).name]


def test_cluster_does_not_fall_back_to_local_dir(spark, configure, monkeypatch):
    configure(None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(ConfigurationError, match=CHECKPOINT_DIR_CONFIG_KEY):
        shared_folder(spark)


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert (
        exc_info.value.code == 0
        and f"usage: kerbside {command}" in capsys.readouterr().out
    )


def test_cli_runs_pipeline_end_to_end(spark, tmp_path, awkward_dir, capsys):
    for name in (JANUARY, FEBRUARY):
        write_file(tmp_path / "source" / name, make_metered_trips(150))
    names = ("source", "raw", "clean", "warehouse", "model", "progress")
    source, raw, clean, warehouse, model, checkpoint = (
        str(tmp_path / name) for name in names
    )
    for command in (
        [
            "land",
            "--source",
            source,
            "--raw-store",
            raw,
            "--years",
            "2025",
            "--months",
            "1-3",
        ],
        ["clean", "--raw", raw, "--clean-folder", clean],
        ["create", "--lists-folder", awkward_dir, "--warehouse", warehouse],
        [
            "follow-load",
            "--raw",
            raw,
            "--warehouse",
            warehouse,
            "--progress",
            checkpoint,
        ],
        [
            "train",
            "--clean-folder",
            clean,
            "--model",
            model,
            "--max-trees=2",
            "--max-depth=2",
        ],
        [
            "sql",
            "--warehouse",
            warehouse,
            "--sql",
            "SELECT count(*) || ' facts' FROM fact_trips",
        ],
    ):
        assert cli.main(command) == 0
    assert "150 facts" in capsys.readouterr().out


def test_cli_runs_builtin_query_by_name(spark, tmp_path, awkward_dir, capsys):
    command = ["query", "--data-dir", awkward_dir, "--output", str(tmp_path), "--name"]
    assert cli.main([*command, "trips_by_hour"]) == 0
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)), TRIPS_BY_HOUR_SQL, awkward_dir
    )
    assert cli.main([*command, "facts_of"]) == 1
    assert (
        "unknown query 'facts_of'; choose from clean_trips" in capsys.readouterr().err
    )


def test_cli_failure_prints_error_and_returns_nonzero_exit_code(
    spark, tmp_path, capsys
):
    assert cli.main(["summary", "--warehouse", str(tmp_path / "nothing")]) == 1
    assert "there is no warehouse" in capsys.readouterr().err


def test_clean_reports_legacy_schema_file_unless_any_layout_is_set(
    spark, tmp_path, capsys
):
    raw_path = write_file(tmp_path / JANUARY, [make_trip()], ARCHIVE_TRIPS)
    command = ["clean", "--raw", raw_path, "--clean-folder", str(tmp_path / "clean")]
    assert cli.main(command) == 1
    message = capsys.readouterr().err.splitlines()[-1]
    assert message.startswith("kerbside clean:") and JANUARY in message
    assert cli.main([*command, "--any-layout"]) == 0
    assert spark.read.parquet(str(tmp_path / "clean")).count() == 1
