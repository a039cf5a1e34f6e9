"""wearlytics: Spark jobs for a wearable-sensor platform.

Phones upload heartbeat (RR-interval), accelerometer and gyroscope files.
This package turns those uploads into stored signal points, derives motion
energy, keeps daily coverage and out-of-range rollups, and analyses the
platform's own metrics and logs.  Every operator is a function from
DataFrames to a DataFrame that handles all users at once.

Layout:
  functions/  column expressions (time parsing, number checks, range rules)
  sources/    readers for stored tables and landed files
  operators/  the DataFrame operators
  plans/      end-to-end jobs and named reports over a folder of tables
  streaming/  Structured Streaming versions of the ingestion and rollup jobs
"""

__version__ = "0.1.0"
