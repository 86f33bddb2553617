import datetime
import re

import pytest

from featurekit.plans import curation as C
from featurekit.storage import run_folder
from tests import csvref as R
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _expected_ingest(folder):
    acc, rej = {}, {}
    for key, (line, n, v) in R.records(folder).items():
        if n != 7:
            rej[key] = (line, "field_count")
        elif not R.is_int64(v["specimen_id"].strip(" ") if v["specimen_id"] is not None else None):
            rej[key] = (line, "bad_id")
        else:
            acc[key] = (
                int(v["specimen_id"].strip(" ")), v["lot"],
                *[R.plain_double(v[c]) for c in ("culm_len", "culm_wid", "bract_len", "bract_wid")],
                v["class"] if v["class"] != "" else None,
            )
    return acc, rej


def test_export_round_trip(spark, folder):
    assert_same(C.export_specimens_csv(spark, folder), duck(folder, C.EXPORT_SPECIMENS_SQL), ["specimen_id"], rel=0, abs_=0)


def test_merge_batches_restart_and_reapply(spark, folder):
    batches = C.daily_batches(spark, folder)
    root = run_folder(spark, "test_merge")
    assert C.apply_batches(batches, root, batches_per_commit=20, stop_after=2) == 2
    partial = C.curated_table(spark, root).count()
    assert 0 < partial
    C.apply_batches(batches, root, batches_per_commit=20)
    assert C.apply_batches(batches, root) == 0
    expected = duck(folder, C.MERGE_SPECIMEN_BATCHES_SQL)
    assert_same(C.curated_table(spark, root), expected, ["specimen_id"], rel=0, abs_=0)
    # Re-applying an early batch as a new commit changes nothing.
    first_day = C.batch_digests(batches, "batch_date")[0][0]
    again = run_folder(spark, "test_merge_again")
    C.apply_batches(batches, again)
    C.apply_batches(batches.where(batches.batch_date == first_day).withColumn("batch_date", batches.batch_date + 400), again)
    assert_same(C.curated_table(spark, again), expected, ["specimen_id"], rel=0, abs_=0)


def test_late_batch_enters_and_newer_days_win(spark):
    # Made-up specimens: the third day is committed before the first one arrives.
    row = lambda i, lot, day: (i, lot, None, 1.0, 1.0, 1.0, 1.0, "minor", day and datetime.date(2026, 1, day))
    batch = lambda *rows: spark.createDataFrame(rows, C.SPECIMEN_SCHEMA + ", batch_date date")
    root = run_folder(spark, "test_late")
    C.apply_batches(batch(row(1, "new", 5), row(2, "new", 5)), root)
    late = batch(row(2, "old", 3), row(3, "old", 3), row(4, "undated", None))
    assert C.apply_batches(late, root) == 1
    assert C.apply_batches(late, root) == 0
    got = {r.specimen_id: r.lot for r in C.curated_table(spark, root).collect()}
    assert got == {1: "new", 2: "new", 3: "old", 4: "undated"}


def test_late_rows_of_a_committed_day_enter_and_touch_one_bucket(spark):
    # Made-up specimens of one day, one of them delivered after the others.
    row = lambda i: (i, "a", None, 1.0, 1.0, 1.0, 1.0, "minor", datetime.date(2026, 1, 5))
    batch = lambda ids: spark.createDataFrame([row(i) for i in ids], C.SPECIMEN_SCHEMA + ", batch_date date")
    root = run_folder(spark, "test_late_rows")
    assert C.apply_batches(batch(range(50)), root) == 1
    assert C.apply_batches(batch(range(51)), root) == 1
    assert C.curated_table(spark, root).count() == 51
    assert C.apply_batches(batch(range(50)), root) == C.apply_batches(batch(range(51)), root) == 0
    root = run_folder(spark, "test_late_rows")
    C.apply_batches(batch(range(50)), root)
    files = set(C.curated_table(spark, root).inputFiles())
    assert C.apply_batches(batch([99]), root) == 1
    assert C.curated_table(spark, root).count() == 51
    assert len(files - set(C.curated_table(spark, root).inputFiles())) <= 1
