"""Distances on a spherical Earth, and a spatial grid that turns distance joins into equi-joins.

Grid cells are 3D cubes, so the poles and the antimeridian need no special handling.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(
    lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str
) -> Column:
    """Return the great-circle distance between two points given in degrees, or null if any coordinate is null."""
    lat1, lon1, lat2, lon2 = (
        F.radians(degrees) for degrees in (lat1, lon1, lat2, lon2)
    )
    hav_theta = _haversine(lat2 - lat1) + F.cos(lat1) * F.cos(lat2) * _haversine(
        lon2 - lon1
    )
    # Rounding can push the term slightly outside [0, 1]; abs() keeps both square roots real and preserves nulls.
    return (
        2
        * EARTH_RADIUS_KM
        * F.atan2(F.sqrt(F.abs(hav_theta)), F.sqrt(F.abs(1 - hav_theta)))
    )


def _haversine(angle: Column) -> Column:
    return F.pow(F.sin(angle / 2), 2)


def to_cartesian_km(lat: Column | str, lon: Column | str) -> Column:
    """Convert latitude and longitude to Earth-centred 3D Cartesian coordinates."""
    lat, lon = F.radians(lat), F.radians(lon)
    unit_vector = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return F.array(*[EARTH_RADIUS_KM * coord for coord in unit_vector])


def chord_distance_km(left: Column, right: Column) -> Column:
    """Return the Euclidean distance between two positions. It ranks surface points the same as ``haversine_km``."""
    return F.sqrt(sum(F.pow(left[axis] - right[axis], 2) for axis in range(3)))


def grid_cell(position: Column, cell_size_km: float) -> Column:
    """Return the grid cell that contains ``position``."""
    return F.transform(position, lambda coord: F.floor(coord / cell_size_km))


def cell_centre(cell: Column, cell_size_km: float) -> Column:
    """Return the Cartesian coordinates of a grid cell's centre."""
    return F.transform(cell, lambda index: (index + 0.5) * cell_size_km)


def neighbouring_cells(cell: Column) -> Column:
    """Return the cell and its 26 neighbours, which cover every point less than one cell width from it."""
    indices = F.sequence(F.lit(0), F.lit(26))
    return F.transform(
        indices,
        lambda i: F.array(
            *[cell[axis] + F.floor(i / 3**axis) % 3 - 1 for axis in range(3)]
        ),
    )
