"""End-to-end tests for the command-line interface."""

import re

import pytest

from halfstar.cli import main
from halfstar.queries import exploration_sql, serving_sql
from tests.comparison import assert_matches_sql


@pytest.fixture
def run(spark, odd_dir, raw_dir, output, capsys, monkeypatch):
    """Provide a CLI runner that expands the DATA, RAW and OUT directory placeholders and returns captured stdout."""
    monkeypatch.setattr("halfstar.cli.build_session", lambda: spark)

    def run_command(command):
        paths = {"DATA": odd_dir, "RAW": raw_dir, "OUT": output.path}
        main(
            [
                re.sub("^[A-Z]+", lambda match: paths[match[0]], arg)
                for arg in command.split()
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_query_command_writes_parquet_output(spark, run, odd_dir, output):
    assert "mean_rating" in run("query monthly_mean DATA --output OUT")
    assert_matches_sql(
        spark.read.parquet(output.path), exploration_sql.MONTHLY_MEAN, odd_dir
    )


def test_serving_commands_load_trained_model(run, odd_dir, output):
    assert "rmse" in run("train additive DATA OUT/training")
    run("score OUT/training/model DATA OUT/scoring")
    assert_matches_sql(
        output.read("scoring/predictions"), serving_sql.SCORED_REQUESTS, odd_dir
    )
    run("recommend OUT/training/model DATA OUT/lists --k 3")
    top_three_sql = f"FROM ({serving_sql.RECOMMEND_MOVIES}) WHERE rank_no <= 3"
    assert_matches_sql(output.read("lists/recommendations"), top_three_sql, odd_dir)
    assert "n_unseen" in run("stream-score OUT/training/model DATA OUT/answers")
    assert "n_scored" in run("stream-monitor OUT/training/model DATA OUT/monitor")


@pytest.mark.parametrize(
    "command, printed",
    [
        ("ingest-ratings RAW/ratings* OUT", "bad_time"),
        ("ingest-movies RAW/movies.dat OUT", "genres"),
        ("merge-ratings DATA OUT/table RAW/ratings* OUT/delivery", "inserted"),
        ("merge-movies DATA OUT/table RAW/movies.dat OUT/delivery", "updated"),
        ("refresh-effects DATA OUT RAW/ratings* --penalty 1.5", "n_new"),
        ("compare DATA OUT", "final_holdout"),
        ("stream-ingest RAW/ratings* OUT", "rating"),
        ("stream-track bursts DATA OUT", "minute_start"),
    ],
)
def test_commands_print_results(run, command, printed):
    assert printed in run(command)


def test_rejects_unknown_query(run):
    with pytest.raises(SystemExit):
        run("query no_such_query DATA")
