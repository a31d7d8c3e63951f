"""Companions, calendar, places and outings against their DuckDB statements."""

import pytest
from pyspark.sql import functions as F

from plumage.operators import companions, places
from plumage.plans import checklists
from oracle import assert_same
from records import lines_df, record

CASES = [
    (checklists.fill_place_covariates, checklists.FILL_PLACE_COVARIATES_SQL),
    (checklists.species_found_together, checklists.SPECIES_FOUND_TOGETHER_SQL),
    (checklists.species_calendar, checklists.SPECIES_CALENDAR_SQL),
    (checklists.outings_entered_twice, checklists.OUTINGS_ENTERED_TWICE_SQL),
    (checklists.last_known_covariates, checklists.LAST_KNOWN_COVARIATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), tables, sql)


def received(spark, lines):
    """Made-up lines that arrived one after the other."""
    return lines_df(spark, lines).withColumn("received_at", F.timestamp_seconds(F.lit(1_400_000_000) + F.col("line_id")))


def test_nearest_place_across_the_date_line_and_with_ties(spark):
    # Made-up places: P lacks POP00_SQMI (field 955), the others have it.
    def at(place, lat, lon, value):
        return record({0: f"S{place}", 1: place, 2: lat, 3: lon, 955: value})

    lines = [at("P", "0", "179.9", "?"), at("far", "0", "178", "1"), at("near", "0", "-179.9", "2"), at("Near", "0", "179.7", "3"),
             at("pole", "89.9", "0", "?"), at("over", "89.9", "180", "4"), at("lost", "?", "0", "?"), at("P", "95", "0", "X")]
    rows = {r["loc_id"]: r for r in places.fill_place_covariates(received(spark, lines)).where("covariate = 'pop00_sqmi'").collect()}
    assert (rows["P"]["donor"], rows["P"]["value"], rows["P"]["distance_m"]) == ("Near", 3.0, 22239)
    assert (rows["pole"]["donor"], rows["pole"]["distance_m"]) == ("over", 22239)
    assert rows["lost"]["donor"] is None and rows["lost"]["value"] is None
    assert (rows["far"]["donor"], rows["far"]["distance_m"]) == ("far", 0)


def test_outings_past_midnight_and_of_any_length(spark):
    # Made-up outings: DAY is field 6, TIME 7, EFFORT_HRS 12, OBSERVER_ID 15.
    def outing(event, day, time, hours, place="L1", observer="o"):
        return record({0: event, 1: place, 6: day, 7: time, 12: hours, 15: observer})

    lines = [outing("a", "10", "23.5", "1.0"), outing("b", "11", "0.25", "2", "L2"), outing("c", "11", "2.25", "1"), outing("d", "1", "0", "1000"),
             outing("e", "11", "0.25", "0.001"), outing("f", "11", "24", "1"), outing("g", "11", "1", "1", observer="O"), outing("h", "11", "1", "1", observer="?")]
    pairs = {(r["event_a"], r["event_b"]): (r["overlap_minutes"], r["same_place"]) for r in places.outings_entered_twice(received(spark, lines)).collect()}
    assert pairs == {("a", "b"): (15, False), ("a", "d"): (60, True), ("b", "d"): (120, False), ("c", "d"): (60, True)}


def test_reports_of_no_lines(spark, tables):
    none = received(spark, [record()]).limit(0)
    dictionary = spark.read.parquet(f"{tables}/field_dictionary.parquet")
    for found in (places.fill_place_covariates(none), places.last_known_covariates(none), places.outings_entered_twice(none), companions.found_together(none, dictionary), companions.calendar(none, dictionary)):
        assert found.count() == 0
