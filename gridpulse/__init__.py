"""gridpulse: activity zoning and air-quality reporting on a city grid, on Spark.

The library reads mobile-network activity per grid cell, air-quality sensor
readings, the sensor registry and GeoJSON grid cells; labels every cell a
living or working zone; converts readings to a common unit; matches sensors
to nearby cells with a bucketed spatial join; and reports pollution and
activity per cell.

Sub-packages:

* ``sources``   -- declared schemas, table and file readers, sinks, stage store
* ``functions`` -- column expressions (time bands, units, geometry, parsing)
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``plans``     -- named jobs that read the input tables and return results
* ``streaming`` -- Structured Streaming versions of the ingest and rollup jobs
"""

from gridpulse.config import CORRECTED, LITERAL, JobConfig

__all__ = ["JobConfig", "CORRECTED", "LITERAL"]
