"""Tests for the command-line interface."""

import pytest

from tests.helpers import PLANS
from tillhouse.__main__ import main


def test_list_shows_every_plan_with_description_and_options(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(PLANS) and "None" not in descriptions.values()
    assert descriptions["recent_daily_orders"].endswith("[lake_dir, today, days]")


def test_run_applies_options_and_saves_result(spark, odd_data, tmp_path):
    main(
        [
            "run",
            "recent_daily_orders",
            odd_data,
            "today=2026-03-31",
            "days=0",
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert [
        str(row.order_date)
        for row in spark.read.parquet(f"{tmp_path}/result").collect()
    ] == ["2026-03-31"]


@pytest.mark.parametrize("option", ["weeks=2", "days=many"])
def test_invalid_option_exits_with_error_message(option, capsys):
    with pytest.raises(SystemExit):
        main(["run", "recent_daily_orders", "anywhere", option])
    assert "days" in capsys.readouterr().err
