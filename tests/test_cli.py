from dataclasses import replace
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from candlewatch import SCREENED, cli
from candlewatch.catalog import JOBS
from candlewatch.session import get_checkpoint_dir
from candlewatch.streaming.runner import StreamOptions
from tests.support import SPIKE_MODEL, at, make_tables, rows, make_series


def options(*argv: str) -> dict:
    args = cli.build_parser().parse_args([*argv, "--data", "anywhere"])
    return cli.get_job_kwargs(JOBS[args.job], args)


def test_parses_flags_into_typed_options():
    assert options(
        "detect_past_week",
        "--run-time",
        "2024-08-01T05:00",
        "--exchanges",
        "aurora",
        "--float32",
    ) == {
        "model_name": "current",
        "run_time": datetime(2024, 8, 1, 5),
        "profile": replace(SCREENED, exchanges=("aurora",), float32=True),
        "hours": 168,
    }
    assert options("stream_first_alerts", "--every", "1 hour") == {
        "pace": StreamOptions(every="1 hour")
    }


def test_runs_job_from_command_line(spark, tmp_path):
    locations = make_tables(
        tmp_path,
        stored_candles=make_series(hours=20, spike_at=9),
        model_trees=SPIKE_MODEL,
    )
    save_path = str(tmp_path / "saved")
    location_args = [
        "--data",
        locations.data,
        "--output",
        locations.output,
        "--table",
        "stored_alerts=",
        "--save",
        save_path,
    ]
    cli.main(["detect_screened", *location_args, "--min-candles", "20"])
    assert rows(spark.read.parquet(save_path)) == [("A/USDT", "mexc", at(19))]
    assert spark.read.parquet(f"{locations.output}/alerts").count() == 1


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:/work"}, sparkContext=context
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:/work"


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
