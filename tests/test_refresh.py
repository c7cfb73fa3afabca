"""The report refresh writes every table, each equal to its analysis run on the export."""

from __future__ import annotations

from cargolens import jobs
from cargolens.plans import refresh
from cargolens.sources.readers import read_order_lines
from cargolens.sources.tables import read_current

from helpers import same_rows


def test_refresh_writes_every_report_table(spark, odd, scratch_dir):
    raw = read_order_lines(spark, odd)
    summary = {r.table_name: r for r in refresh.refresh_dashboard(spark, raw, scratch_dir, parallel_jobs=4).collect()}
    assert set(summary) == {*refresh.REPORT_TABLES, *refresh.ROW_TABLES}
    for name, table in summary.items():
        written = read_current(spark, f"{scratch_dir}/{name}")
        assert table.rows == written.count()
        if name != "preview_rows":
            same_rows(written, getattr(jobs, name)(spark, odd))
