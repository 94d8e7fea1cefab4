"""Spark-native batch, geospatial and streaming analytics over taxi trips, ride
events, fares, click feeds and payment feeds.

Every job is a plain ``DataFrame -> DataFrame`` transform built from Spark SQL
expressions, wrapped by a small function that reads the input tables from a
folder and, where the job publishes something, writes it to a sink.
"""

__version__ = "0.1.0"
