"""Covariates for places and dates that lack them, and outings that overlap."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumage.functions.text import is_decimal
from plumage.operators.latest import field, latest_checklists
from plumage.operators.prepare import is_data_line, with_fields
from plumage.sources.workspace import checkpoint_root
from plumage.spec import CHECKLIST_FIELDS, FEATURES

COVARIATES = tuple((position, name) for position, name in FEATURES if position >= CHECKLIST_FIELDS)
LAST_COVARIATE = max(position for position, _ in COVARIATES)
EARTH_METRES = 6_371_000.0

# Sides of the cubes searched in turn, as shares of the Earth's radius: about 3 km, then eight times as much
# each time, until one cube and its neighbours hold the whole Earth.
CUBES = tuple(0.0005 * 8**i for i in range(5))


def number(text: Column) -> Column:
    """A decimal number as a double, null for any other text."""
    return F.when(is_decimal(text), text.cast("double"))


def places(lines: DataFrame) -> DataFrame:
    """``loc_id``, ``spot`` (coordinates) and each covariate of every place, from its latest line that has them."""
    raw = lines.where(is_data_line("line")).select("line_id", "received_at", "line")
    split = with_fields(raw, LAST_COVARIATE + 2, keep=["line_id", "received_at"])
    values = split.select(
        F.get("_fields", F.lit(1)).alias("loc_id"), "line_id", "received_at",
        *[number(field(position)).alias(name) for position, name in (FEATURES[0], FEATURES[1], *COVARIATES)],
    )
    spot = F.when(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180), F.struct("latitude", "longitude"))
    known = {"spot": spot} | {name: F.col(name) for _, name in COVARIATES}
    latest = [F.max(F.when(value.isNotNull(), F.struct("received_at", "line_id", value.alias("value")))).alias(name) for name, value in known.items()]
    return values.where("loc_id IS NOT NULL").groupBy("loc_id").agg(*latest).select("loc_id", *[F.col(f"{name}.value").alias(name) for name in known])


def metres(one: str, other: str) -> Column:
    """Great-circle distance of two places in whole metres."""
    lat1, lon1, lat2, lon2 = (F.radians(F.col(f"{place}{axis}")) for place in (one, other) for axis in ("latitude", "longitude"))
    half = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    return F.round(2 * EARTH_METRES * F.asin(F.sqrt(F.least(F.lit(1.0), half)))).cast("long")


def in_space(rows: DataFrame) -> DataFrame:
    """Adds ``x``, ``y`` and ``z`` on a sphere of radius 1, where neither poles nor the date line are special."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return rows.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def cube(side: float) -> list[Column]:
    return [F.floor(F.col(axis) / side).alias(f"{axis}_cube") for axis in "xyz"]


def nearest(seekers: DataFrame, donors: DataFrame) -> DataFrame:
    """``loc_id``, ``covariate``, ``value``, ``donor`` and ``distance_m`` of the nearest donor of the same covariate.

    Both have ``loc_id``, ``covariate``, ``latitude`` and ``longitude``, donors
    also ``value``.  Of donors equally many metres away, the smallest id gives
    the value.

    Space is cut into cubes.  A seeker looks at the small cubes with donors in its
    own large cube and the 26 around it: each has one known donor, which bounds
    how far the nearest can be, and only small cubes that reach closer than that
    are opened.  What is found within the side of a large cube is the nearest;
    other seekers go on with larger cubes.
    """
    keys, inner = ["covariate", "x_cube", "y_cube", "z_cube"], ["x_inner", "y_inner", "z_inner"]
    seekers, donors = in_space(seekers).checkpoint(), in_space(donors).checkpoint()
    slack = 2 / EARTH_METRES
    found = []
    for side in CUBES:
        within = [F.floor(F.col(axis) / (side / 8)).alias(f"{axis}_inner") for axis in "xyz"]
        placed = donors.select("*", *cube(side), *within)
        boxes = placed.groupBy(*keys, *inner).agg(F.min(F.struct("x", "y", "z")).alias("known"), *[f(a).alias(f"{a}_{f.__name__}") for a in "xyz" for f in (F.min, F.max)])
        around = F.explode(F.array(*[F.struct(*[F.lit(step).alias(f"{axis}_step") for axis, step in zip("xyz", (a, b, c))]) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)]))
        looking = seekers.select("*", *cube(side), around.alias("step"))
        looking = looking.withColumns({f"{axis}_cube": F.col(f"{axis}_cube") + F.col(f"step.{axis}_step") for axis in "xyz"}).drop("step")
        to_known = F.sqrt(reduce(Column.__add__, [F.pow(F.col(a) - F.col(f"known.{a}"), 2) for a in "xyz"]))
        to_box = F.sqrt(reduce(Column.__add__, [F.pow(F.greatest(F.lit(0.0), F.col(f"{a}_min") - F.col(a), F.col(a) - F.col(f"{a}_max")), 2) for a in "xyz"]))
        seen = looking.join(boxes, keys).select("loc_id", "covariate", "latitude", "longitude", to_known.alias("reach"), F.struct(to_box.alias("from"), *inner).alias("box"))
        # At most 27 x 512 small cubes lie around a seeker, most of them off the Earth's surface.
        near = seen.groupBy("loc_id", "covariate", "latitude", "longitude").agg(F.min("reach").alias("reach"), F.collect_list("box").alias("boxes"))
        opened = near.select("loc_id", "covariate", "latitude", "longitude", F.explode(F.filter("boxes", lambda box: box["from"] <= F.col("reach") + slack)).alias("box")).select("*", "box.*")
        given = placed.select("covariate", *inner, "value", F.col("loc_id").alias("donor"), F.col("latitude").alias("d_latitude"), F.col("longitude").alias("d_longitude"))
        met = opened.join(given, ["covariate", *inner]).select("loc_id", "covariate", F.struct(metres("", "d_").alias("distance_m"), "donor", "value").alias("best"))
        best = met.groupBy("loc_id", "covariate").agg(F.min("best").alias("best"))
        # A chord is shorter than the way along the ground, so this stays on the safe side.
        sure = best.where((F.col("best.distance_m") + 1 < side * EARTH_METRES) | F.lit(side == CUBES[-1])).checkpoint()
        found.append(sure)
        seekers = seekers.join(sure.select("loc_id", "covariate"), ["loc_id", "covariate"], "left_anti").checkpoint()
        if seekers.isEmpty():
            break
    return reduce(DataFrame.union, found).select("loc_id", "covariate", "best.value", "best.donor", "best.distance_m")


def fill_place_covariates(lines: DataFrame) -> DataFrame:
    """Each place's covariates: its own, or those of the nearest place that has them."""
    checkpoint_root(lines.sparkSession)
    return filled_covariates(places(lines).checkpoint())


def filled_covariates(known: DataFrame) -> DataFrame:
    """``fill_place_covariates`` for what ``places`` found."""
    each = F.inline(F.array(*[F.struct(F.lit(name).alias("covariate"), F.col(name).alias("value")) for _, name in COVARIATES]))
    rows = known.select("loc_id", "spot", each)
    own = rows.where("value IS NOT NULL")
    lacking = rows.where("value IS NULL")
    columns = ["loc_id", "covariate", "spot.latitude", "spot.longitude"]
    filled = nearest(lacking.where("spot IS NOT NULL").select(*columns), own.where("spot IS NOT NULL").select(*columns, "value"))
    taken = lacking.select("loc_id", "covariate").join(filled, ["loc_id", "covariate"], "left")
    return own.select("loc_id", "covariate", "value", F.col("loc_id").alias("donor"), F.lit(0).cast("long").alias("distance_m")).union(taken)


def last_known_covariates(lines: DataFrame) -> DataFrame:
    """Each checklist's covariates: its own, or those last known for its place at its date.

    Of several checklists with a value on the last such date, the one with the
    largest id counts.  Places are gone through month by month, with what each
    month starts from, so that a place with very many checklists spreads over
    tasks.
    """
    names = [name for _, name in COVARIATES]
    own = latest_checklists(lines, LAST_COVARIATE, **{name: number(field(position)) for position, name in COVARIATES})
    rows = own.withColumn("month", F.trunc("obs_date", "month"))
    held = [F.when(F.col(name).isNotNull() & F.col("obs_date").isNotNull(), F.struct("obs_date", "sampling_event_id", F.col(name).alias("value"))).alias(name) for name in names]
    months = rows.where("month IS NOT NULL").select("loc_id", "month", *held).groupBy("loc_id", "month").agg(*[F.max(name).alias(name) for name in names])
    before = Window.partitionBy("loc_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    start = months.select(F.col("loc_id").alias("at"), F.col("month").alias("from"), *[F.max(name).over(before).alias(f"{name}_start") for name in names])
    so_far = Window.partitionBy("loc_id", "month").orderBy("obs_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    within = rows.select("*", *[F.max(held[i]).over(so_far).alias(f"{name}_within") for i, name in enumerate(names)])
    met = within.join(start, F.col("loc_id").eqNullSafe(F.col("at")) & (F.col("month") == F.col("from")), "left")
    dated = F.col("obs_date").isNotNull()
    value = {name: F.coalesce(name, F.when(dated, F.coalesce(F.col(f"{name}_within.value"), F.col(f"{name}_start.value")))) for name in names}
    carried = reduce(Column.__add__, [(F.col(name).isNull() & value[name].isNotNull()).cast("int") for name in names])
    return met.select("sampling_event_id", "loc_id", "obs_date", *[value[name].alias(name) for name in names], carried.alias("carried"))


TIME, EFFORT_HRS, OBSERVER_ID = 7, 12, 15


def minutes(hours: str) -> Column:
    """Hours written as a decimal number in whole minutes, halves rounded up; up to a billion years."""
    exact = F.expr(f"try_cast({hours} AS DECIMAL(30,15))")
    return F.coalesce(F.round(exact * 60).cast("long"), F.lit(10**15))


def outings_entered_twice(lines: DataFrame) -> DataFrame:
    """Pairs of checklists of one observer whose outings share at least a minute.

    Of two such outings, one begins while the other lasts.  Outings are sorted
    into classes by length, with time cut into slots as long as the longest of the
    class.  An outing covers at most two slots of its class, and a beginning lies
    in one slot of each class, so the join meets only outings close in time,
    however long some of them are.
    """
    texts = latest_checklists(lines, OBSERVER_ID, time=field(TIME), effort=field(EFFORT_HRS), observer=field(OBSERVER_ID))
    valid = number(F.col("time")).between(0, 24) & (number(F.col("time")) < 24) & (number(F.col("effort")) > 0)
    rows = texts.where(valid & ~F.col("observer").isin("", "?") & F.col("obs_date").isNotNull())
    start = F.datediff("obs_date", F.lit("1970-01-01").cast("date")).cast("long") * 1440 + minutes("time")
    outings = rows.select("sampling_event_id", "loc_id", F.col("observer").alias("observer_id"), start.alias("start"), minutes("effort").alias("lasts")).where("lasts > 0")
    checkpoint_root(lines.sparkSession)
    outings = outings.withColumn("slot_minutes", F.pow(F.lit(2.0), F.ceil(F.log2("lasts"))).cast("long")).checkpoint()
    # There are at most 50 classes, since a class is twice as long as the one before.
    classes = outings.agg(F.collect_set("slot_minutes")).scalar()
    slot = F.floor(F.col("start") / F.col("slot_minutes"))
    end_slot = F.floor((F.col("start") + F.col("lasts") - 1) / F.col("slot_minutes"))
    lasting = outings.withColumn("slot", F.explode(F.sequence(slot, end_slot)))
    beginning = outings.withColumn("slot_minutes", F.explode(classes)).withColumn("slot", slot)
    one, two = lasting.alias("one"), beginning.alias("two")
    same = (F.col("one.observer_id") == F.col("two.observer_id")) & (F.col("one.slot_minutes") == F.col("two.slot_minutes")) & (F.col("one.slot") == F.col("two.slot"))
    later = (F.col("one.start") < F.col("two.start")) | ((F.col("one.start") == F.col("two.start")) & (F.col("one.sampling_event_id") < F.col("two.sampling_event_id")))
    met = one.join(two, same & later & (F.col("two.start") < F.col("one.start") + F.col("one.lasts")))
    events = [F.col("one.sampling_event_id"), F.col("two.sampling_event_id")]
    shared = F.least(F.col("one.start") + F.col("one.lasts"), F.col("two.start") + F.col("two.lasts")) - F.col("two.start")
    return met.select(F.least(*events).alias("event_a"), F.greatest(*events).alias("event_b"), F.col("one.observer_id").alias("observer_id"), shared.alias("overlap_minutes"), (F.col("one.loc_id") == F.col("two.loc_id")).alias("same_place"))
