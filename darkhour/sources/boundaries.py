"""Read county boundaries from Parquet or from GeoJSON with longitude/latitude coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from darkhour.functions.text import county_code, zero_pad
from darkhour.sources import files, schemas

# Property names match the US Census cartographic boundary files.
_FEATURE_SCHEMA = """
    properties STRUCT<GEOID: STRING, STATEFP: STRING, STUSPS: STRING, NAME: STRING>,
    geometry STRUCT<type: STRING, coordinates: STRING>
"""


def read_counties(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per county with its codes, name and polygon rings."""
    files.require_path(spark, path, "county boundaries")
    if path.endswith(".geojson"):
        feature_collection = spark.read.schema(
            f"features ARRAY<STRUCT<{_FEATURE_SCHEMA}>>"
        ).json(path, multiLine=True)
        return _from_features(
            feature_collection.selectExpr("posexplode(features) AS (file_row, feature)")
        )
    return spark.read.schema(schemas.COUNTIES).parquet(path)


def _from_features(features: DataFrame) -> DataFrame:
    """Convert features to county rows. Shells and holes share one array, as the even-odd rule distinguishes them."""
    rings_expr = """
        transform(
            IF(feature.geometry.type = 'MultiPolygon',
               flatten(from_json(feature.geometry.coordinates, 'ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>')),
               from_json(feature.geometry.coordinates, 'ARRAY<ARRAY<ARRAY<DOUBLE>>>')),
            ring -> transform(ring, vertex -> named_struct('x', vertex[0], 'y', vertex[1])))
    """
    return features.select(
        county_code("feature.properties.GEOID").alias("fips"),
        col("file_row").cast("bigint"),
        zero_pad("feature.properties.STATEFP", 2).alias("state_fp"),
        col("feature.properties.STUSPS").alias("state_postal"),
        col("feature.properties.NAME").alias("county_name"),
        expr(rings_expr).alias("rings"),
    )
