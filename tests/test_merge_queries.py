"""The landing and merge queries against their reference SQL, on the small and odd tables."""

from __future__ import annotations

import pytest

from domus.plans import landing, merging
from tests.conftest import assert_same_rows

CASES = [
    (landing.clean_listings, landing.CLEAN_LISTINGS_SQL),
    (landing.landing_scan, landing.LANDING_SCAN_SQL),
    (landing.yes_no_nullable_flags, landing.YES_NO_NULLABLE_FLAGS_SQL),
    (landing.infer_listing_schema, landing.INFER_LISTING_SCHEMA_SQL),
    (landing.profile_listings, landing.PROFILE_LISTINGS_SQL),
    (merging.merge_listings, merging.MERGE_LISTINGS_SQL),
    (merging.merged_listings_table, merging.MERGED_LISTINGS_TABLE_SQL),
    (merging.merged_price_history, merging.MERGED_PRICE_HISTORY_SQL),
    (merging.initial_load_listings, merging.INITIAL_LOAD_LISTINGS_SQL),
    (merging.reprice_listings, merging.REPRICE_LISTINGS_SQL),
    (merging.reprice_from_unit_price, merging.REPRICE_FROM_UNIT_PRICE_SQL),
    (merging.stored_matches, merging.STORED_MATCHES_SQL),
    (merging.known_rows, merging.KNOWN_ROWS_SQL),
    (merging.new_rows, merging.NEW_ROWS_SQL),
    (merging.unseen_rows, merging.UNSEEN_ROWS_SQL),
    (merging.price_changes, merging.PRICE_CHANGES_SQL),
    (merging.batch_counts, merging.BATCH_COUNTS_SQL),
    (merging.seed_history, merging.SEED_HISTORY_SQL),
    (merging.add_listings, merging.ADD_LISTINGS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf_dir, query, sql):
    assert_same_rows(query(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), sql, odd_dir)
