"""Every folder of the report pack holds exactly what its report returns."""

from __future__ import annotations

from collections import Counter

from ledgerline.plans import jobs
from ledgerline.session import new_run_dir
from ledgerline.sources.tables import load_bank
from oracle import rows_of


def test_pack_round_trip(spark, sf0001):
    db = load_bank(spark, sf0001)
    out = new_run_dir(spark, "pack-test")
    listing = jobs.bank_report_pack(spark, db, jobs.AS_OF, out)
    written = {r.report: r.path for r in listing.collect()}
    assert set(written) == set(jobs.REPORT_PACK)
    for name, report in jobs.REPORT_PACK.items():
        direct = report(db, jobs.AS_OF)
        stored = spark.read.parquet(written[name])
        # Top-k reports break ties on keys, so they too are fully determined.
        assert Counter(rows_of(stored)) == Counter(rows_of(direct)), name
