"""End-to-end pipeline tests: resuming a run, pre-publish validation and the CLI."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from ringsieve import runs
from ringsieve.catalog import JOBS
from ringsieve.sources.schemas import SchemaError
from tests.support import to_arrow_table, append_table_file

PREVIOUS_DAY = date(2026, 5, 29)


def stop(*_):
    raise RuntimeError("stopped")


def test_invalid_input_schema_fails_the_run_before_any_write(spark, tmp_path, settings):
    for table_name in (
        "raw_orders",
        "tickets",
        "payments",
        "payment_accounts",
        "compensations",
        "case_tags",
    ):
        append_table_file(tmp_path, table_name, to_arrow_table(table_name, []))
    append_table_file(
        tmp_path,
        "settlements",
        to_arrow_table("settlements", []).drop_columns("expense"),
    )

    with pytest.raises(SchemaError, match="expense"):
        runs.current_period_run(spark, str(tmp_path), settings)
    assert not Path(settings.output_dir).exists()


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [job_name for job_name in JOBS if f"`{job_name}`" not in readme] == []
