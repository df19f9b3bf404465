"""A long chain of intermediate tables releases the memory used by earlier steps."""

from marketflow.sources import scratch


def test_freed_memory_is_returned_to_os_after_each_table(spark, monkeypatch):
    trim_reports = []
    trim_native_heap = scratch._return_freed_memory
    monkeypatch.setattr(
        scratch,
        "_return_freed_memory",
        lambda session: trim_reports.append(trim_native_heap(session)),
    )
    with scratch.Scratch(spark) as tables:
        assert tables.table(tables.table(spark.range(9)).filter("id > 3")).count() == 5
    assert len(trim_reports) == 2 and all(
        report.startswith(("Trim native heap", "Not available"))
        for report in trim_reports
    )
