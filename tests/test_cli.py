from datetime import date, datetime, timezone
from pathlib import Path

import pytest

from starmart.cli import build_parser, main
from starmart.jobs import JOBS
from tests.compare import values
from tests.shop import customer


def test_every_job_has_a_command_with_help(capsys):
    parser = build_parser()
    for args in ([], *([name] for name in JOBS)):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
    assert "--sla-days" in capsys.readouterr().out


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in JOBS if f"[`{name}`]" not in job_docs] == []


def test_options_are_parsed_to_parameter_types():
    args = build_parser().parse_args(
        "stream_sla_alerts in out --today 2026-01-31 --poll-seconds 5".split()
    )
    assert (args.out_dir, args.today, args.poll_seconds, args.sla_days) == (
        "out",
        date(2026, 1, 31),
        5,
        7,
    )


def test_today_option_resolves_now_to_current_utc_date():
    before = datetime.now(timezone.utc).date()
    args = build_parser().parse_args("live_wide_tables in out --today now".split())
    assert before <= args.today <= datetime.now(timezone.utc).date()


def test_job_runs_and_saves_result(spark, shop, out_dir):
    main(
        [
            "customer_age_band",
            shop.add(dim_customers=[customer()]),
            "--today",
            "2030-06-15",
            "--save",
            out_dir,
        ]
    )
    assert values(spark.read.parquet(out_dir), "customer_key", "age", "age_group") == {
        1: (40, "40-49")
    }
