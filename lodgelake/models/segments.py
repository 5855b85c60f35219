"""Cluster hotels into peer segments by price level, lead time and occupancy using k-means."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    lit,
    log,
    stddev_pop,
    struct,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from lodgelake.functions.columns import all_not_null
from lodgelake.functions.dates import lead_days
from lodgelake.functions.numbers import is_positive
from lodgelake.operators.frames import create_local_dataframe
from lodgelake.sources.scratch import materialize
from lodgelake.sources.tables import Table, TableSpec

FEATURES = ("log_price", "lead_days", "persons")

# Features are standardized as (value - mean) * scale, and `centre` is in standardized units.
SEGMENT_CENTRES = TableSpec(
    "segment_centres",
    StructType(
        [
            StructField("segment", IntegerType()),
            StructField("feature", StringType()),
            StructField("centre", DoubleType()),
            StructField("mean", DoubleType()),
            StructField("scale", DoubleType()),
        ]
    ),
    ("segment", "feature"),
)


def build_hotel_profiles(offers: DataFrame) -> DataFrame:
    """Compute each hotel's mean log price, lead time and occupancy."""
    is_valid = all_not_null(
        ["checkin_date", "crawled_date", "room_type_occupancy"]
    ) & is_positive(col("room_type_price"))
    values = log("room_type_price"), lead_days(), col("room_type_occupancy")
    means = [avg(value).alias(feature) for feature, value in zip(FEATURES, values)]
    return offers.where(is_valid).groupBy("hotel_id").agg(*means)


def segment_hotels(
    offers: DataFrame, centres_table: Table, segments: int = 5, seed: int = 7
) -> DataFrame:
    """Fit k-means, save the cluster centres and scaling parameters, and return hotel profiles with their `segment`."""
    profiles = materialize(build_hotel_profiles(offers), "profiles")
    hotel_count, *moments = profiles.agg(
        count("*"), *(array(avg(f), stddev_pop(f)) for f in FEATURES)
    ).first()
    if not hotel_count:
        return profiles.withColumn("segment", lit(None).cast("int"))
    scaling = {
        feature: (mean, _scaling_factor(mean, stddev))
        for feature, (mean, stddev) in zip(FEATURES, moments)
    }
    scaled = array(
        *((col(feature) - mean) * scale for feature, (mean, scale) in scaling.items())
    )
    # The default solver fails if there are fewer distinct profiles than segments.
    kmeans = KMeans(k=segments, seed=seed, maxIter=100, tol=0.01, solver="row")
    centres = kmeans.fit(
        profiles.select(array_to_vector(scaled).alias("features"))
    ).clusterCenters()
    rows = [
        (segment, feature, float(coordinate), *scaling[feature])
        for segment, centre in enumerate(sorted(centres, key=tuple))
        for feature, coordinate in zip(FEATURES, centre)
    ]
    centres_table.overwrite(
        create_local_dataframe(offers.sparkSession, rows, SEGMENT_CENTRES.schema)
    )
    return _fill_empty_segments(assign_segments(profiles, centres_table), segments)


def assign_segments(profiles: DataFrame, centres_table: Table) -> DataFrame:
    """Add the `segment` of the nearest stored centre. Also works for hotels not seen during training."""
    distances = {}
    for row in centres_table.read().collect():
        offset = (col(row.feature) - row.mean) * row.scale - row.centre
        distances[row.segment] = distances.get(row.segment, 0) + F.pow(offset, 2)
    candidates = [
        struct(distance.alias("distance"), lit(n).alias("segment"))
        for n, distance in distances.items()
    ]
    return profiles.withColumn("segment", array_min(array(*candidates))["segment"])


def _scaling_factor(mean: float, stddev: float) -> float:
    """Return 1 / stddev, or zero if the feature is constant within floating-point tolerance."""
    return (
        0.0
        if math.isclose(mean + stddev, mean, rel_tol=1e-12, abs_tol=1e-12)
        else 1 / stddev
    )


def _fill_empty_segments(assignments: DataFrame, segments: int) -> DataFrame:
    """Reassign one hotel from the largest segment to each empty segment.

    Empty segments occur when there are fewer distinct profiles than segments.
    """
    sizes = dict(assignments.groupBy("segment").count().collect())
    largest_id = max(sorted(sizes), key=sizes.get)
    empty_ids = [segment for segment in range(segments) if segment not in sizes][
        : sizes[largest_id] - 1
    ]
    if not empty_ids:
        return assignments
    segment = col("segment")
    for new_id, hotel in zip(
        empty_ids,
        assignments.where(segment == largest_id)
        .orderBy("hotel_id")
        .take(len(empty_ids)),
    ):
        segment = when(col("hotel_id") == hotel.hotel_id, new_id).otherwise(segment)
    return assignments.withColumn("segment", segment)
