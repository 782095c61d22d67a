"""ridemart: a Spark-native daily data mart for ride pickups and weather.

Raw CSV feeds are landed as Parquet snapshots, enriched with parsed days,
weekday names and humidity bands, joined on the day (an unknown day matches
an unknown day) and counted per band.  Every operator is a DataFrame
expression, so Catalyst plans and distributes the whole job.

Subpackages:

* ``functions``  column expressions (date parsing, lenient casts, bands, codes)
* ``sources``    CSV feeds, Parquet tables, dated snapshots, single-file export
* ``operators``  table operators (header cleaning, enrichment, the day join,
                 ranking with ties, de-duplication)
* ``plans``      the jobs and reports built from those operators
* ``streaming``  Structured Streaming versions of the landing and mart jobs
"""

__version__ = "0.1.0"
