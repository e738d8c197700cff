"""limnos: water-quality analytics on Spark DataFrames and Structured Streaming.

The package turns raw water-sensor data (data-logger history, landed telemetry
polls, laboratory and disease reports) into cleaned readings, three-hourly
series, water quality index scores, model training tables, fitted MLlib models,
evaluation tables and alerts.

Layout:

* ``limnos.sources``    declared-schema readers and table writers
* ``limnos.functions``  Column builders (WQI, parsing, hashed draws, text)
* ``limnos.operators``  DataFrame -> DataFrame steps
* ``limnos.models``     MLlib training, persistence and scoring
* ``limnos.plans``      end-to-end jobs, one per published query
* ``limnos.streaming``  Structured Streaming jobs over landed polls
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
