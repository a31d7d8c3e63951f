"""Replaying a landed table through a stream, in arrival order.

A stream job reads files as they land in a folder.  To backfill one from a
historical table, the table is cut into arrival windows by quantiles of its
arrival time and each window becomes a folder of the landing folder in turn, so
the file source sees the files in arrival order.  Every window is a parallel
Spark write; nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.sources.workspace import new_folder, path_exists, publish


def arrival_windows(df: DataFrame, time_col: str, windows: int) -> list[tuple]:
    """Boundaries (low, high) in epoch microseconds splitting the rows into ``windows`` parts."""
    micros = F.unix_micros(F.col(time_col)).cast("double")
    cuts = df.select(micros.alias("t")).approxQuantile("t", [i / windows for i in range(1, windows)], 0.001)
    edges = [None] + sorted(set(cuts)) + [None]
    return list(zip(edges[:-1], edges[1:]))


def recorded_windows(df: DataFrame, time_col: str, folder: str, windows: int) -> list[tuple]:
    """The windows of an earlier replay into ``folder``, or new ones, which are recorded beside it."""
    spark, path = df.sparkSession, f"{folder}-windows"
    if not path_exists(spark, path):
        bounds = [(number, low, high) for number, (low, high) in enumerate(arrival_windows(df, time_col, windows))]
        spark.createDataFrame(bounds, "number int, low double, high double").coalesce(1).write.parquet(path)
    return [(r["low"], r["high"]) for r in spark.read.parquet(path).orderBy("number").collect()]


def land_window(df: DataFrame, time_col: str, window: tuple, path: str) -> None:
    """Write the rows of one arrival window to ``path``, unless they are there; the folder appears when it is complete."""
    if path_exists(df.sparkSession, path):
        return
    lo, hi = window
    t = F.unix_micros(F.col(time_col)).cast("double")
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (t >= lo)
    if hi is not None:
        cond = cond & (t < hi)
    staged = new_folder(df.sparkSession, "arrival-window")
    df.where(cond).write.parquet(staged)
    publish(df.sparkSession, staged, path)


def replay(df: DataFrame, time_col: str, folder: str, windows: int = 4, upto: int | None = None) -> None:
    """Land the first ``upto`` windows of ``df`` (by default all) that ``folder`` lacks.

    A replay that is stopped or repeated thus lands every row once.
    """
    bounds = recorded_windows(df, time_col, folder, windows)
    for number, window in enumerate(bounds[:upto]):
        land_window(df, time_col, window, f"{folder}/window={number}")
