"""CSV round trips, discovery and the raw zone, on files written by the test."""

from __future__ import annotations

import os
import tempfile
from txnrisk.plans import ingest
from txnrisk.sources import tables


def test_raw_zone_is_replaced_not_appended(spark, sf001):
    raw = tempfile.mkdtemp(prefix="raw-") + "/zone"
    src = tables.transfers(spark, sf001)
    ingest.raw_stage(spark, src, raw)
    again = ingest.raw_stage(spark, src, raw)
    assert again.count() == src.count()
    profile = ingest.profile_with_missing(again).first()
    assert profile["n_rows"] == src.count() and profile["n_columns"] == 13
