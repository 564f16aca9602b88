"""End-to-end CLI tests, from log ingestion to chart output."""

from pathlib import Path

import pytest

from logtimeline import cli
from tests.builders import NOON, at, request, response, write_log
from tests.comparison import rows

EXAMPLE_RULE = Path(__file__).parent.parent / "examples" / "level_rule.toml"


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def invoke_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return invoke_cli


def test_pipeline_end_to_end(spark, run, tmp_path):
    write_log(tmp_path / "web" / "access.log", [request(0)[1]], NOON)
    write_log(
        tmp_path / "app" / "app.log",
        [response(0)[1], response(1, level="ERROR")[1]],
        NOON,
    )
    run(
        "ingest",
        f"{tmp_path}/web=http",
        f"{tmp_path}/app=responses",
        "--into",
        tmp_path / "state",
    )
    topics_dir = tmp_path / "state" / "topics"
    assert "[ERROR] item" in run("inspect", topics_dir, "--topics", "responses")

    count_options = ("--alias", "http=requests", "--as-of", NOON.isoformat())
    count_options += ("--rule", EXAMPLE_RULE, "--level-mode", "accept")
    run(
        "timeline",
        topics_dir,
        *count_options,
        "--preset",
        "1h",
        "--output",
        tmp_path / "chart",
    )
    assert rows(spark.read.parquet(str(tmp_path / "chart"))) == [(at(60), 1, 1)]

    stream_output = run(
        "stream", topics_dir, "counts", tmp_path / "counts", *count_options
    )
    assert "|requests " in stream_output
    assert run("show", "counts", tmp_path / "counts") == stream_output

    assert "|responses" not in run(
        "stream", topics_dir, "counts", tmp_path / "retained today"
    )

    maintain_output = run("maintain", topics_dir)
    assert (
        maintain_output.startswith("0 bytes freed, ")
        and "obsolete: " in maintain_output
    )
    assert "responses" not in run("dump", topics_dir)


def test_follow_tails_log_directories(run, tmp_path):
    write_log(
        tmp_path / "web" / "hits.txt", [request(0)[1].replace("Mar", "Mär")], NOON
    )
    options = ("--into", tmp_path / "state", "--files", "*.txt", "--months", "de")
    run("follow", f"{tmp_path}/web=requests", *options)
    assert "15/Mär/2024" in run("dump", tmp_path / "state" / "topics")


def test_lists_and_runs_queries(run, archive):
    assert "topic_sizes: Each topic's" in run("list")
    assert "eu-oak-requests" in run("query", "topic_sizes", archive)


@pytest.mark.parametrize(
    "command, message",
    [
        ("query unheard_of archive", "Unknown query"),
        ("dump nowhere", "No topic store"),
        ("ingest logs --into state", "joined by '='"),
        ("ingest logs=requests --into state --zone Europe/Berlim", "Unknown time zone"),
        ("follow logs=requests --into state --months xx", "Unknown month language"),
        ("timeline store --rule misspelt.toml", "no such file"),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, capsys, command, message):
    with pytest.raises(SystemExit) as exc_info:
        run(*command.split())
    assert exc_info.value.code and message in capsys.readouterr().err
