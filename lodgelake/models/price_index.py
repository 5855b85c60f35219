"""A like-for-like price index by check-in month.

Log price is modelled as a room fixed effect plus a month fixed effect, fitted by least squares. The room
effects, of which there may be billions, are eliminated in Spark. This leaves a linear system `A x = b` with
one equation per month, where `A` is the graph Laplacian of the months, weighted by the rooms they share.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    log,
    struct,
)

from lodgelake.functions.columns import all_not_null
from lodgelake.functions.dates import month_number, month_start
from lodgelake.functions.numbers import is_positive
from lodgelake.operators.frames import create_local_dataframe
from lodgelake.sources.scratch import materialize

_TOLERANCE = 1e-13

MatVec = Callable[[np.ndarray], np.ndarray]


def price_index(offers: DataFrame) -> DataFrame:
    """Return `bookings` and `price_index` per month.

    The month with the most bookings is the base (100). The index is null for months that are not
    connected to it through shared rooms.
    """
    rooms = materialize(_aggregate_room_months(offers), "room-calendars")
    per_month = (
        rooms.select("room_mean", inline("cells"))
        .groupBy("month")
        .agg(F.sum("bookings"), expr("sum(log_total - bookings * room_mean)"))
    )
    totals = sorted(per_month.collect())
    rows = []
    if totals:
        months, bookings, demeaned_totals = (list(values) for values in zip(*totals))
        effects = _solve_month_effects(
            _build_matvec(rooms, months), np.array(demeaned_totals), np.array(bookings)
        )
        index = [
            None if np.isnan(effect) else float(100 * np.exp(effect))
            for effect in effects
        ]
        rows = zip(months, bookings, index)
    result = create_local_dataframe(
        offers.sparkSession, rows, "month int, bookings bigint, price_index double"
    )
    return result.select(
        month_start(col("month")).alias("month_start"), "bookings", "price_index"
    )


def _aggregate_room_months(offers: DataFrame) -> DataFrame:
    """Return one row per room with its totals and a `cells` array of per-month aggregates."""
    price = col("room_type_price")
    return (
        offers.where(
            all_not_null(["checkin_date", "room_type_name"]) & is_positive(price)
        )
        .groupBy(
            "hotel_id",
            "room_type_name",
            month_number(col("checkin_date")).alias("month"),
        )
        .agg(count("*").alias("bookings"), F.sum(log(price)).alias("log_total"))
        .groupBy("hotel_id", "room_type_name")
        .agg(
            F.sum("bookings").alias("room_bookings"),
            (F.sum("log_total") / F.sum("bookings")).alias("room_mean"),
            collect_list(struct("month", "bookings", "log_total")).alias("cells"),
        )
        .drop("hotel_id", "room_type_name")
    )


def _build_matvec(rooms: DataFrame, months: list[int]) -> MatVec:
    """Build the matrix-vector product for `A` from a single aggregation over month pairs that share a room."""
    edges_df = (
        rooms.select("room_bookings", "cells", explode("cells").alias("a"))
        .select("room_bookings", "a", explode("cells").alias("b"))
        .where("a.month < b.month")
        .groupBy("a.month", "b.month")
        .agg(expr("sum(a.bookings / room_bookings * b.bookings)"))
    )
    edges = np.array(edges_df.collect(), float).reshape(-1, 3)
    (src, dst), weights = np.searchsorted(months, edges[:, :2]).T, edges[:, 2]

    def matvec(vector: np.ndarray) -> np.ndarray:
        weighted_diffs = weights * (vector[src] - vector[dst])
        return np.bincount(src, weighted_diffs, len(months)) - np.bincount(
            dst, weighted_diffs, len(months)
        )

    return matvec


def _solve_month_effects(
    matvec: MatVec, rhs: np.ndarray, bookings: np.ndarray
) -> np.ndarray:
    """Solve for the month effects with the preconditioned conjugate gradient method.

    The month with the most bookings is fixed at zero. Months not connected to it get NaN.
    """
    is_base = np.arange(len(bookings)) == bookings.argmax()
    is_connected = is_base
    while (frontier := ~is_connected & (matvec(is_connected.astype(float)) < 0)).any():
        is_connected = is_connected | frontier
    is_free = is_connected & ~is_base

    effects = np.zeros(len(bookings))
    residual = rhs * is_free
    direction = residual / bookings
    sq_norm = initial_sq_norm = residual @ direction
    for _ in range(20 * len(bookings)):
        if sq_norm <= initial_sq_norm * _TOLERANCE**2:
            return np.where(is_connected, effects, np.nan)
        a_direction = matvec(direction) * is_free
        step_size = sq_norm / (direction @ a_direction)
        effects += step_size * direction
        residual = residual - step_size * a_direction
        prev_sq_norm = sq_norm
        sq_norm = residual @ (residual / bookings)
        direction = residual / bookings + sq_norm / prev_sq_norm * direction
    raise ArithmeticError("the month effects did not converge")
