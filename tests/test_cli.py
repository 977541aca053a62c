"""The command line writes reports and jobs into new folders."""

import os

from ordermill.__main__ import main


def test_stream_commands_drain_once(spark, small_tables, tmp_path):
    from ordermill.plans.windows import window_average_final
    from ordermill.sources.tables import read_order_log
    from ordermill.streaming.windows import read_windows

    source = tmp_path / "landing"
    read_order_log(spark, os.path.join(small_tables, "order_log.parquet")).write.parquet(str(source))
    out, lines = str(tmp_path / "dashboard"), str(tmp_path / "lines")
    main(["stream", "window_average", "--source", str(source), "--out", out,
          "--checkpoint", str(tmp_path / "cp1"), "--once", "--memory-state"])
    main(["stream", "dashboard_lines", "--source", out, "--out", lines,
          "--checkpoint", str(tmp_path / "cp2"), "--once", "--memory-state"])
    expected = window_average_final(read_order_log(spark, str(source))).count()
    assert read_windows(spark, out).count() == expected
    assert spark.read.text(lines).count() == expected
