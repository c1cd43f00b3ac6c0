"""How the day-by-day replay reads its batch."""

from __future__ import annotations

import os
from domus.plans import merging
from tests.conftest import data_root


def test_the_result_needs_no_second_reading_of_the_landed_lines(spark):
    result = merging.merge_daily_batches(spark, os.path.join(data_root(), "odd"))
    assert not [path for path in result.inputFiles() if "raw_listings" in path]
