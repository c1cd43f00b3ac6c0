"""Properties of the merge over generated batches (codes, prices, areas and repeats drawn at random)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from domus import schemas as S
from domus.operators.merge import merge_listings
from tests.test_functions import T0, _line, _listing

CODES = ["A", "B", "C", "R", None]

line = st.tuples(
    st.sampled_from(CODES),
    st.sampled_from([None, 400000.0, 500000.0, 500004.0, 600000.0]),
    st.sampled_from([None, 0, 100, 125]),
    st.sampled_from(["2024-02-01", "2024-02-02"]),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, max_size=8))
def test_merge_properties(spark, drawn):
    # Invented stored listings: A and B active, R retired; C is unknown.
    listings = spark.createDataFrame(
        [_listing(1, "A", 500000.0, 100), _listing(2, "B", 400000.0, 80), _listing(3, "R", 300000.0, 50, retired=True)],
        S.LISTINGS_SCHEMA,
    )
    history = spark.createDataFrame([(i, i, 1.0, T0, None, None, None) for i in (1, 2, 3)], S.HISTORY_SCHEMA)
    schema = "load_date string, file_name string, line_no int, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in S.LISTINGS_SCHEMA.fields if f.name in S.CLEAN_COLUMNS
    )
    batch = spark.createDataFrame([_line(n + 2, c, p, a, d) for n, (c, p, a, d) in enumerate(drawn)], schema)
    first = merge_listings(listings, history, batch)
    report = first.report.collect()
    assert len(report) == len(drawn)
    counts = {k: sum(1 for r in report if r["action"] == k) for k in ("insert", "update", "unchanged", "rejected")}
    assert sum(counts.values()) == len(drawn)
    new_lst = first.listings.collect()
    ids = [r["id_vivienda"] for r in new_lst]
    assert len(ids) == len(set(ids)) == 3 + counts["insert"]
    logged = first.new_history.collect()
    assert len(logged) >= counts["insert"] + counts["update"]
    assert len({r["id_precio"] for r in logged}) == len(logged) and all(r["id_precio"] > 3 for r in logged)
    # Merging the same batch into the result changes nothing.
    again = merge_listings(
        spark.createDataFrame(new_lst, S.LISTINGS_SCHEMA),
        spark.createDataFrame(first.history.collect(), S.HISTORY_SCHEMA),
        batch,
    )
    assert {r["action"] for r in again.report.collect()} <= {"unchanged", "rejected"}
    assert again.new_history.count() == 0
