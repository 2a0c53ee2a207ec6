"""One reader per outage map platform. To add a platform, subclass Platform and register it in PLATFORMS."""

from darkhour.operators.platforms.base import Platform
from darkhour.operators.platforms.county_feed import CountyFeed
from darkhour.operators.platforms.feature_layer import FeatureLayer
from darkhour.operators.platforms.tiled_map import TiledMap

PLATFORMS: tuple[type[Platform], ...] = (TiledMap, FeatureLayer, CountyFeed)

__all__ = ["PLATFORMS", "CountyFeed", "FeatureLayer", "Platform", "TiledMap"]
