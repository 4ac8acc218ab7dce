"""The command line runner lists the table-level queries and runs one."""

from __future__ import annotations

from tagmart.__main__ import available, main


def test_cli_lists_and_runs_a_query(spark, sf0001, capsys):
    names = available()
    assert {"top_hashtags", "dq_report", "run_daily", "backfill"} <= set(names)
    main(["table_counts", sf0001, "--show", "5"])
    out = capsys.readouterr().out
    assert "tag_feed" in out and "row_count" in out
