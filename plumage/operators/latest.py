"""Each checklist once: the facts and chosen fields of its latest line.

Checklists are delivered again and again.  Jobs that count checklists first cut
a line down to the few values that they need, then keep the values of the latest
line of each checklist, so no job moves the wide lines themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumage.functions.text import is_integer, is_positive_integer, trim_control
from plumage.operators.ingest import parse_checklist_facts
from plumage.spec import MISSING_MARKERS, SPECIES_FIRST, SPECIES_LAST

REPORTED, NOT_REPORTED, UNKNOWN = "r", "n", "u"


def latest_checklists(lines: DataFrame, last_position: int, **columns: Column) -> DataFrame:
    """``sampling_event_id``, ``loc_id``, ``obs_date`` and ``columns`` of each checklist's latest line.

    ``columns`` are expressions over ``_fields``, the line's fields up to
    ``last_position``.  The latest line has the largest (received_at, line_id)
    among the lines that the typed table takes.
    """
    facts, _ = parse_checklist_facts(lines, columns, last_position)
    kept = F.struct("loc_id", "obs_date", *columns)
    latest = facts.groupBy("sampling_event_id").agg(F.max_by(kept, F.struct("received_at", "line_id")).alias("latest"))
    return latest.select("sampling_event_id", "latest.*")


def field(position: int) -> Column:
    """One trimmed field."""
    return trim_control(F.get("_fields", F.lit(position)))


def species_marks() -> Column:
    """A string with one letter for each species: reported, not reported or unknown.

    An integer above 0 or an X (seen, not counted) is a report, any other
    integer is none, and everything else is unknown.
    """
    unknown, seen = MISSING_MARKERS

    def mark(token: Column) -> Column:
        token = trim_control(token)
        return (
            F.when(token == "0", NOT_REPORTED)
            .when(token == unknown, UNKNOWN)
            .when((token == seen) | is_positive_integer(token), REPORTED)
            .when(is_integer(token), NOT_REPORTED)
            .otherwise(UNKNOWN)
        )

    return F.array_join(F.transform(F.slice("_fields", SPECIES_FIRST + 1, SPECIES_LAST - SPECIES_FIRST + 1), mark), "")
