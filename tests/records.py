"""Builders for small, hand-made checklist lines used by the tests.

All records here are made up for the tests.
"""

from plumage.spec import FEATURES, FULL_FIELDS

BASE = {p: "1" for p, _ in FEATURES}
BASE.update({0: "S1", 1: "L1", 4: "2012", 5: "04", 6: "100", 11: "P21", 15: "obs1", 26: "3"})


def record(values=None, n_fields=FULL_FIELDS, base=BASE):
    """A comma-separated record of ``n_fields`` fields; unset fields are '0'."""
    fields = ["0"] * n_fields
    merged = dict(base)
    merged.update(values or {})
    for p, v in merged.items():
        if p < n_fields:
            fields[p] = v
    return ",".join(fields)


def lines_df(spark, lines, source_file="checklists/labeled/a.csv"):
    rows = [(i + 1, source_file, i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, source_file string, line_no int, line string")
