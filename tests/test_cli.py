import pytest

from tests import odd_tables
from tests.support import assert_same_rows, run_duckdb
from tillquant.cli import build_parser, main
from tillquant.plans import returns_sql
from tillquant.sources.storage import StoragePath, get_shared_dir


@pytest.fixture
def run(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.delenv("KAFKA_BROKER", raising=False)
    return lambda command: main(
        [arg.format(data=odd_dir, out=tmp_path) for arg in command.split()]
    )


@pytest.fixture
def written(spark, tmp_path):
    return lambda table_name: spark.read.parquet(
        str(tmp_path / table_name), recursiveFileLookup=True
    )


@pytest.mark.parametrize("line", ["--help", "query --help", "review --help"])
def test_help_prints_usage(line, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args(line.split())
    assert "usage: tillquant" in capsys.readouterr().out


def test_check_exits_nonzero_only_for_invalid_feed(run, odd_rows, tmp_path, caplog):
    odd_tables.write_data_dir(
        str(tmp_path), {**odd_rows, "gold_ticks": [odd_tables.make_gold_tick()]}
    )
    assert run("check tick --data {out}") == 0
    assert "PASS all" in caplog.text and "FAIL" not in caplog.text
    assert run("check session --data {out}") == 1
    assert "FAIL quantity" in caplog.text and "FAIL all" in caplog.text


def test_missing_table_is_reported_as_error_not_check_failure(run, caplog):
    assert run("check tick --data {out}/nowhere") == 2
    assert "Path does not exist" in caplog.text


def test_end_to_end_pipeline_from_publish_to_predictions(run, written, caplog):
    score_command = (
        "score --data {data} --registry {out}/models --model shop --output {out}"
    )
    assert run(score_command) == 2 and "has no versions" in caplog.text
    commands = [
        "publish session --data {data} --topic {out}/topic",
        "export-features --topic {out}/topic --output {out}/users.csv --single-file",
        "split --features {out}/users.csv --output {out}/split",
        "train --split {out}/split --registry {out}/models --model shop --trees 2 --depth 2",
        "versions --registry {out}/models --model shop",
        score_command,
        "answer-calls --data {data} --registry {out}/models --model shop --version 1 --output {out}/live",
    ]
    assert [run(command) for command in commands] == [0] * len(commands)
    assert written("predictions").filter("probability BETWEEN 0 AND 1").count() > 0
    assert written("live/replies").filter("status = 'ok'").count() > 0
    assert run(f"{score_command} --version 2") == 2


def test_score_topic_trains_registers_and_scores(run, written, tmp_path):
    topic_option = "--topic {data}/session_messages.parquet"
    assert (
        run(
            "score-topic --data {data} --registry {out}/models --trees 2 --depth 2 --output {out} "
            + topic_option
        )
        == 0
    )
    assert (tmp_path / "models" / "purchase" / "1" / "model.json").exists()
    assert (
        written("user_scores").filter("probability IS NULL").isEmpty()
        and not written("user_scores").isEmpty()
    )


def test_command_cleans_up_temp_tables(spark, run):
    def list_temp_tables():
        return {
            name
            for name in StoragePath(spark, get_shared_dir(spark)).names()
            if not name.startswith("rdd-")
        }

    tables_before = list_temp_tables()
    assert run("query topic_feature_export --data {data} --output {out}") == 0
    assert list_temp_tables() == tables_before


def test_load_jsonl_ingests_events(run, written, tmp_path):
    (tmp_path / "ticks.jsonl").write_bytes(
        odd_tables.serialize_event(odd_tables.make_gold_tick())
    )
    assert run("load-jsonl tick --source {out}/ticks.jsonl --output {out}") == 0
    assert written("events").first().asDict() == odd_tables.make_gold_tick()


def test_rebalance_respects_date_range_and_weight_bound_options(run, written):
    assert (
        run(
            "rebalance --data {data} --output {out} --end 2024-03-31 --min-weight 0.1 --max-weight 0.6"
        )
        == 0
    )
    assert all(0.1 <= row.weight <= 0.6 for row in written("new_weights").collect())
    assert written("new_weights").filter("weight > 0.3").count() > 0
    assert {row.symbol for row in written("skipped_symbols").collect()} == {
        "MISSING",
        "EMPTY",
        "NEW",
    }


def test_rate_limit_respects_quota_options(run, written):
    assert (
        run(
            "rate-limit --data {data} --output {out} --max-requests 3 --window-seconds 86400"
        )
        == 0
    )
    assert written("verdicts").filter("allowed").count() == 6


def test_query_writes_result_table(run, written, odd_dir):
    assert run("query asset_moments --data {data} --output {out}") == 0
    assert_same_rows(
        written("asset_moments"), run_duckdb(odd_dir, returns_sql.ASSET_MOMENTS)
    )


@pytest.mark.parametrize(
    "line, table",
    [
        ("publish tick --data {data} --topic {out}/topic", "topic"),
        ("forward tick --data {data} --topic {out}/topic --output {out}", "topic"),
        ("quarantine tick --data {data} --output {out}", "quarantine"),
        ("consume tick --topic {data}/tick_messages.parquet --output {out}", "events"),
        (
            "consume tick --distinct --topic {data}/tick_messages.parquet --output {out}",
            "events",
        ),
        (
            "watch-rules tick --data {data} --topic {data}/tick_messages.parquet --output {out}",
            "rule_counts",
        ),
        (
            "watch-throughput tick --seconds 60 --topic {data}/tick_messages.parquet --output {out}",
            "arrivals",
        ),
        (
            "watch-funnel --topic {data}/session_messages.parquet --output {out}",
            "hourly_funnel",
        ),
        (
            "track-quotes --data {data} --topic {data}/tick_messages.parquet --output {out}",
            "quotes",
        ),
        (
            "maintain-features --data {data} --topic {data}/session_messages.parquet --output {out}",
            "user_features",
        ),
        ("track-accuracy --data {data} --output {out}", "daily_metrics"),
        ("rate-limit --data {data} --boundary half_open --output {out}", "verdicts"),
        (
            "compare-limiters --data {data} --max-requests 3 --output {out}",
            "strategy_verdicts",
        ),
        ("enforce-quota --data {data} --output {out}", "decisions"),
        ("track-usage --data {data} --output {out}", "quota_usage"),
        (
            "asset-risk --data {data} --benchmark A --horizons 6 --risk-free 0.02 --output {out}",
            "asset_risk",
        ),
        (
            "portfolio-risk --data {data} --weights {data}/portfolio_holdings.parquet --output {out}",
            "portfolio_risk",
        ),
    ],
    ids=lambda value: value.split()[0],
)
def test_command_writes_output_table(run, written, line, table):
    assert run(line) == 0
    assert written(table).count() > 0
