"""Loading CSV files from a path into the catalogue table."""

from __future__ import annotations

from cadenza.plans import jobs
from cadenza.schema import TRACK_COLUMNS


def record(track_id: str, name: str, popularity: str = "50") -> str:
    """A made-up record for the test."""
    return ",".join([track_id, "Band", "Album", name, popularity] + ["1"] * 15)


def test_load_file_and_folder(spark, tmp_path):
    header = ",".join(TRACK_COLUMNS)
    first, second = tmp_path / "a +1%.csv", tmp_path / "b.csv"
    short, long = "t3,Band", record("t4", "Long") + ",more"
    first.write_bytes("\n".join(["﻿" + header, record("t1", '"One, ""two"""', "40.9"), "", short, long,
                                 record("t1", '"One, ""two"""', "40.9"), ""]).encode())
    second.write_bytes("\r\n".join([header, record("t2", "Plain", "n/a"), record("t5", '"open')]).encode())

    def loaded(path):
        rows = jobs.load_csv_files(spark, str(path)).collect()
        bad = spark.table(jobs.FILE_QUARANTINE_TABLE).collect()
        assert spark.table(jobs.CATALOG_TABLE).count() == len(rows)
        return (sorted((r.source_file, r.track_id, r.track_name, r.popularity) for r in rows),
                sorted((r.source_file, r.line, r.reason) for r in bad))

    one = [("a +1%.csv", "t1", 'One, "two"', 40)] * 2
    malformed = sorted([("a +1%.csv", short, "field_count"), ("a +1%.csv", long, "field_count")])
    assert loaded(first) == (one, malformed)
    assert loaded(tmp_path) == (one + [("b.csv", "t2", "Plain", None)],
                                malformed + [("b.csv", record("t5", '"open'), "unbalanced_quotes")])
