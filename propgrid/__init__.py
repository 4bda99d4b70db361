"""propgrid: property-condition ratings turned into area scorecards, on Spark.

The package profiles and cleans assessor property records, places them in
census polygons with a tiled point-in-polygon join, draws reproducible
stratified training splits, fits and calibrates a six-class boosted-tree
model with MLlib, fills missing ratings and aggregates the completed ratings
over a hexagon grid or any polygon layer.

Every operator is a ``DataFrame -> DataFrame`` function; nothing is collected
to the driver except summaries bounded by classes, columns, buckets or trials.
"""

__version__ = "0.1.0"
