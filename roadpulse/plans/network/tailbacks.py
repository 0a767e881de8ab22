"""Congestion analysis across adjacent segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators.jams import detect_jams, detect_queues
from roadpulse.operators.slots import find_congested_slots
from roadpulse.plans import views
from roadpulse.sources.tables import InputSource


def jam_clusters(spark: SparkSession, data: InputSource) -> DataFrame:
    """Cluster congested slots adjacent in space and time into jams, with extent and duration."""
    return detect_jams(find_congested_slots(views.read_car_readings(spark, data)))


def queue_lengths(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find the head and upstream length of each queue in each five-minute slot."""
    return detect_queues(find_congested_slots(views.read_car_readings(spark, data)))
