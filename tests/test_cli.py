import pytest

from closebook import Warehouse
from closebook.cli import build_parser, main
from closebook.jobs import discover_jobs
from tests.support import count_rows, get_sample_dir


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())


def test_close_period_and_overrides_are_passed_to_job(spark, tmp_path):
    result_path = str(tmp_path / "result")
    options = [
        "--close",
        "2023-08",
        "--working-forecast",
        "RoFo(010.2023)",
        "--save",
        result_path,
    ]
    main(["forecast_normalize", get_sample_dir("sf0.001"), *options])
    assert set(count_rows(spark.read.parquet(result_path), "data_type")) == {
        ("BPC_RoFo(010.2023)",)
    }


def test_streaming_job_publishes_to_output_dir(spark, output_dir, capsys):
    data_dir = get_sample_dir("sf0.001")
    main(
        [
            "stream_arrival_windows",
            data_dir,
            "--output-dir",
            output_dir,
            "--files-per-batch",
            "1",
        ]
    )
    assert "uploaded_bytes" in capsys.readouterr().out
    assert Warehouse(spark, data_dir, output_dir).read("stage_activity").count() > 0


def test_invalid_close_period_is_usage_error():
    with pytest.raises(SystemExit):
        main(["forecast_load", "anywhere", "--close", "2024-13"])
