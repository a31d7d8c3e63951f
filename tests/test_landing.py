"""Typed ingest, re-runs, latest-version merge and de-duplication."""

import os
import tempfile

from pyspark.sql import functions as F

from plumage.operators import ingest as I
from plumage.operators import prepare as P
from plumage.plans import ingest as plans
from plumage.sources.tables import checklist_lines, read_text_lines
from records import lines_df, record


def test_ingest_twice_adds_nothing(spark, tables):
    folder = tempfile.mkdtemp(prefix="ingest-")
    first = plans.ingest_checklist_lines(spark, tables, folder).count()
    again = plans.ingest_checklist_lines(spark, tables, folder)
    assert again.count() == first
    assert again.select("line_id").distinct().count() == first
    q = I.read_quarantine(spark, f"{folder}/quarantine")
    assert q.select("line_id").distinct().count() == q.count()


def test_merge_is_order_free(spark, tables):
    lines = checklist_lines(spark, tables, "line_id", "source_file", "line_no", "received_at", "line")
    facts, _ = I.parse_checklist_facts(lines)
    parts = facts.randomSplit([0.3, 0.3, 0.4], seed=7)
    once = I.merge_latest(None, facts)

    def merged(order):
        table = None
        for i in order:
            table = I.merge_latest(table, parts[i])
        return table

    cols = list(I.MERGED_COLUMNS)
    a = sorted(tuple(r) for r in once.select(*cols).collect())
    for order in ([0, 1, 2], [2, 0, 1]):
        assert sorted(tuple(r) for r in merged(order).select(*cols).collect()) == a


def test_dedupe_keeps_first_arrival(spark):
    # Made-up arrival times and lines for the test.
    rows = [
        (1, "f", 0, "2015-01-02 00:00:00", "S1,a"),
        (2, "f", 1, "2015-01-01 00:00:00", "S1,a"),
        (3, "g", 0, "2015-01-01 00:00:00", "S1,A"),
        (4, "g", 1, "2015-01-01 00:00:00", "SAMPLING_EVENT_ID,x"),
    ]
    df = spark.createDataFrame(rows, "line_id bigint, source_file string, line_no int, received_at string, line string")
    df = df.withColumn("received_at", F.to_timestamp("received_at"))
    out = {r["line"]: (r["line_id"], r["copies"]) for r in I.dedupe_lines(df).collect()}
    assert out == {"S1,a": (2, 2), "S1,A": (3, 1)}


def test_text_folder_gives_the_same_records(spark, tables):
    lines = checklist_lines(spark, tables).where(F.col("source_file").endswith("part-000-000.csv"))
    ordered = [r["line"] for r in lines.orderBy("line_no").collect()]
    folder = tempfile.mkdtemp(prefix="text-")
    with open(os.path.join(folder, "part-000-000.csv"), "w") as fh:
        fh.write("\n".join(ordered) + "\n")
    back = read_text_lines(spark, folder)
    got = {r["line_no"]: r["line"] for r in back.collect()}
    assert got == dict(enumerate(ordered))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        split_read = read_text_lines(spark, folder)
        assert spark.read.text(folder).rdd.getNumPartitions() > 4
        assert {r["line_no"]: r["line"] for r in split_read.collect()} == got
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    a = sorted((r["n_fields"], tuple(r["fields"])) for r in P.scan_delimited(back).collect())
    b = sorted((r["n_fields"], tuple(r["fields"])) for r in P.scan_delimited(lines).collect())
    assert a == b


def test_numbers_that_name_no_date_leave_it_null(spark):
    # Made-up records: YEAR is field 4, DAY field 6.
    cases = [("2012", "100"), ("2012", "99999999999"), ("2012", "1e400"), ("2012", "-5"), ("0", "3"), ("20000", "3"), ("1e300", "3")]
    lines = lines_df(spark, [record({4: year, 6: day}) for year, day in cases]).withColumn("received_at", F.lit("2015-01-01").cast("timestamp"))
    facts, quarantine = I.parse_checklist_facts(lines)
    dates = {r["line_id"]: str(r["obs_date"]) for r in facts.collect()}
    assert dates[1] == "2012-04-09" and {v for k, v in dates.items() if k > 1} <= {"None"}
    assert len(dates) + quarantine.count() == len(cases)
