"""Geospatial expressions for coordinate validation and distances."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lat: Column, lng: Column) -> Column:
    """Check that a coordinate is in range and is not (0, 0), which indicates failed geocoding."""
    return lat.between(-90, 90) & lng.between(-180, 180) & ((lat != 0) | (lng != 0))


def great_circle_km(origin: Column, destination: Column) -> Column:
    """Compute the haversine distance between two structs of `lat` and `lng` in degrees.

    Returns null if either point is null.
    """

    def haversine(axis: str) -> Column:
        return sin(radians(destination[axis] - origin[axis]) / 2) ** 2

    cos_lat_product = cos(radians(origin["lat"])) * cos(radians(destination["lat"]))
    hav_angle = haversine("lat") + cos_lat_product * haversine("lng")
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(hav_angle > 1, 1.0).otherwise(hav_angle)))
    )
