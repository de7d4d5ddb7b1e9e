"""The wide-column cell operators on mutations built here."""

from flowlens.operators import cells as ops

SCHEMA = "row_key string, family string, qualifier string, ts long, seq long, op string, value string"


def test_mutations_apply_in_ts_then_seq_order(spark):
    m = spark.createDataFrame([
        ("r1", "info", "a", 1, 1, "put", "v1"),
        ("r1", "info", "a", 2, 2, "put", "v2"),
        ("r1", "info", "b", 5, 3, "put", "x"),
        ("r1", "info", "b", 5, 4, "delete_cell", None),   # same ts, later seq: deleted
        ("r2", "info", "a", 1, 5, "put", "old"),
        ("r2", "info", "", 3, 6, "put", ""),               # empty qualifier and value are ordinary
        ("r2", "info", "a", 2, 7, "delete_row", None),
        ("r3", "ext", "z", 9, 8, "put", "keep"),
        ("r3", "ext", "z", 9, 8, "put", "keep"),           # a copy
    ], SCHEMA)
    cur = {(r.row_key, r.qualifier): (r.value, r.ts) for r in ops.current_cells(m).collect()}
    assert cur == {("r1", "a"): ("v2", 2), ("r2", ""): ("", 3), ("r3", "z"): ("keep", 9)}
    twice = {(r.row_key, r.qualifier): (r.value, r.ts) for r in ops.current_cells(m.unionByName(m)).collect()}
    assert twice == cur
    versions = [(r.qualifier, r.version, r.value) for r in ops.get_cells(m, "info", 0, 10, 3).orderBy("row_key", "qualifier", "version").collect()]
    assert versions == [("a", 1, "v2"), ("a", 2, "v1"), ("", 1, "")]
    copies = ops.get_cells(m, "ext", 0, 10, 3).collect()
    assert len(copies) == 1


def test_scan_limit_counts_rows(spark):
    rows = [(f"k{i}", "info", q, 1, i * 10 + j, "put", "v") for i in range(5) for j, q in enumerate(["a", "b", "c"])]
    cells = ops.current_cells(spark.createDataFrame(rows, SCHEMA))
    got = ops.scan_cells(cells, "k1", "k9", 2, "info").collect()
    assert sorted({r.row_key for r in got}) == ["k1", "k2"] and len(got) == 6


def test_filter_and_pivot(spark):
    rows = [("r1", "info", "en", 1, 1, "put", "e_l"), ("r1", "info", "u_ud", 1, 2, "put", "u"), ("r1", "info", "tt", 1, 3, "put", "t"),
            ("r2", "info", "en", 1, 4, "put", "e_pv"), ("r3", "info", "u_ud", 1, 5, "put", "w"),
            ("r1", "info", "s_time", 1, 6, "put", "12x")]
    cells = ops.current_cells(spark.createDataFrame(rows, SCHEMA))
    kept = sorted((r.row_key, r.qualifier) for r in ops.filter_cells(cells, "info", "en", "e_l", ["u_", "s_time"]).collect())
    assert kept == [("r1", "s_time"), ("r1", "u_ud")]
    typed = {r.row_key: r for r in ops.cells_to_rows(cells, "info", {"u_ud": "string", "s_time": "bigint"}).collect()}
    assert set(typed) == {"r1", "r2", "r3"} and typed["r1"].s_time is None and typed["r3"].u_ud == "w"
