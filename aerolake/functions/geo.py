"""Bounding boxes, regions and distances. Predicates read the ``latitude`` and ``longitude`` columns, in degrees."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    cos,
    floor,
    lit,
    nanvl,
    pi,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_KM = 6371.0


@dataclass(frozen=True)
class Box:
    """A latitude/longitude bounding box with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float

    def __post_init__(self) -> None:
        if self.south > self.north or self.west > self.east:
            raise ValueError(f"{self} has its edges the wrong way around")

    def holds(self, *position: Column) -> Column:
        """Check whether the box contains a position (the row's by default). Supports Parquet predicate pushdown."""
        latitude, longitude = position or (col("latitude"), col("longitude"))
        return latitude.between(self.south, self.north) & longitude.between(
            self.west, self.east
        )


@dataclass(frozen=True)
class RegionMap:
    """Named bounding boxes in priority order, with a fallback label for unmatched positions."""

    boxes: Mapping[str, Box]
    fallback: str

    @property
    def labels(self) -> list[str]:
        """All distinct region labels, including the fallback."""
        return list(dict.fromkeys([*self.boxes, self.fallback]))

    def label(self) -> Column:
        """Return the name of the first box containing the row's position, or the fallback label."""
        choices = [when(box.holds(), name) for name, box in self.boxes.items()]
        return coalesce(*choices, lit(self.fallback))

    def matches(self) -> Column:
        """Count the boxes that contain the row's position."""
        return sum((box.holds().cast("int") for box in self.boxes.values()), lit(0))


GLOBE = Box(south=-90.0, north=90.0, west=-180.0, east=180.0)

# Bounding boxes for the ingested airspace and, approximately, Brazil's five macro-regions.
COLLECTION_BOX = Box(south=-34.0, north=6.0, west=-74.0, east=-34.0)
MACRO_REGIONS = RegionMap(
    boxes={
        "Norte": Box(south=-5.5, north=6.0, west=-74.0, east=-46.0),
        "Nordeste": Box(south=-18.0, north=-1.0, west=-48.0, east=-34.0),
        "Centro-Oeste": Box(south=-25.0, north=-14.0, west=-61.0, east=-50.0),
        "Sudeste": Box(south=-25.5, north=-14.0, west=-50.0, east=-39.0),
        "Sul": Box(south=-34.0, north=-22.0, west=-58.0, east=-48.0),
    },
    fallback="Fora/Indefinido",
)


def has_position() -> Column:
    """Check that both coordinates are non-null, without validating their ranges."""
    return col("latitude").isNotNull() & col("longitude").isNotNull()


def grid_index(degrees: Column, cells_per_degree: Column | float) -> Column:
    """Return the grid row or column index for a valid coordinate."""
    return floor(degrees * cells_per_degree).cast("int")


def haversine_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the haversine distance between two points in km, or null if any coordinate is null."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    half_angle = asin(
        sqrt(lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term)
    )
    # For antipodal points, rounding error can push the square root above 1, making asin return NaN.
    return nanvl(half_angle, pi() / 2) * (2 * EARTH_RADIUS_KM)


def to_ecef_km(latitude: Column, longitude: Column) -> tuple[Column, Column, Column]:
    """Convert a position to spherical ECEF (x, y, z) in km, avoiding edge cases at the poles and antimeridian."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    axis_distance = cos(lat_rad) * EARTH_RADIUS_KM
    return (
        axis_distance * cos(lon_rad),
        axis_distance * sin(lon_rad),
        sin(lat_rad) * EARTH_RADIUS_KM,
    )
