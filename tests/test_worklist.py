"""Worklist documents: nesting, round trip, corrupt and missing documents."""

from conciliar.plans import queries
from conciliar.sources import worklist as wl

from .conftest import data_dir


def test_nest_then_flatten_is_identity(spark):
    entries = queries.worklist_entries(spark, data_dir("odd")).select(*wl.ENTRY_COLUMNS)
    back = wl.worklist_flatten(wl.worklist_nest(queries.worklist_entries(spark, data_dir("odd"))))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, entries.collect()))


def test_written_documents_read_back_losslessly(spark, scratch):
    d = data_dir("odd")
    root = f"{scratch}/worklists"
    written = queries.worklist_write(spark, d, root=root)
    entries = queries.worklist_entries(spark, d).select(*wl.ENTRY_COLUMNS)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, entries.collect()))
    # a rerun replaces, never duplicates
    again = queries.worklist_write(spark, d, root=root)
    assert again.count() == entries.count()


def test_corrupt_and_missing_documents_are_reported(spark, scratch):
    d = data_dir("odd")
    root = f"{scratch}/worklists"
    queries.worklist_write(spark, d, root=root)
    # Made up for the test: a document cut off in the middle.
    spark.createDataFrame([('{"arquivo": "1.json", "lista_ucs": {"1": [',)], "value string").write.text(f"{root}/solto")
    expected = wl.fetch_keys(queries.worklist_entries(spark, d)).union(spark.createDataFrame([("20990101T000000000000", "123")], "busca string, doc string"))
    rows, report = wl.scan_worklists(spark, root, expected)
    assert rows.count() == queries.worklist_entries(spark, d).count()
    problems = sorted(r.problema for r in report.collect())
    assert problems == ["ausente", "corrompido"]


def test_stored_lines_hold_one_unit_each(spark, scratch):
    entries = queries.worklist_entries(spark, data_dir("odd"))
    lines = wl.worklist_lines(entries)
    assert {len(r.lista_ucs) for r in lines.collect()} == {1}
    wl.write_worklists(lines, f"{scratch}/wl")
    rows, report = wl.scan_worklists(spark, f"{scratch}/wl")
    assert report.count() == 0
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, entries.select(*wl.ENTRY_COLUMNS).collect()))
