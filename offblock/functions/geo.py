"""Geospatial expressions for a spherical Earth, with latitude and longitude in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.8


def great_circle_miles(start: Column, end: Column) -> Column:
    """Compute the haversine distance between two (lat, long) structs; null if either is null."""
    sin_half_dlat = F.sin(F.radians(end["lat"] - start["lat"]) / 2)
    sin_half_dlong = F.sin(F.radians(end["long"] - start["long"]) / 2)
    cos_lat_product = F.cos(F.radians(start["lat"])) * F.cos(F.radians(end["lat"]))
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos_lat_product * sin_half_dlong * sin_half_dlong
    )
    return (
        2
        * EARTH_RADIUS_MILES
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def grid_cell(position: Column, cell_size_miles: float) -> list[Column]:
    """Return the indices of the 3D Cartesian grid cell containing a position.

    Positions at most ``cell_size_miles`` apart fall in the same or adjacent cells. Unlike with a
    latitude/longitude grid, this also holds at the poles and across the antimeridian.
    """
    lat = F.radians(position["lat"])
    long = F.radians(position["long"])
    unit_vector = (F.cos(lat) * F.cos(long), F.cos(lat) * F.sin(long), F.sin(lat))
    return [
        F.floor(coord * (EARTH_RADIUS_MILES / cell_size_miles)) for coord in unit_vector
    ]
