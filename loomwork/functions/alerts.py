"""A table function for SQL that limits how often each key raises an alert."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql.functions import AnalyzeArgument, AnalyzeResult, OrderingColumn, PartitioningColumn, udtf
from pyspark.sql.types import LongType, StructType


class ThrottledAlerts:
    """``throttled_alerts(TABLE(events), keys, time, id, hours)``: the events that raise an alert.

    ``keys`` names one or more columns, separated by commas.  Each key's events are taken by
    ``time`` and then ``id``; one raises an alert if it is the first, or at least ``hours``
    after the last that did.  Returns the key columns, the alert's time and id, and how many
    events it ``suppressed``.  Spark brings each key's events together in order, and only the
    last alert is kept in memory.
    """

    def __init__(self):
        self.alert, self.suppressed = None, 0

    @staticmethod
    def analyze(events: AnalyzeArgument, keys: AnalyzeArgument, time: AnalyzeArgument, id: AnalyzeArgument, hours: AnalyzeArgument) -> AnalyzeResult:
        names = [k.strip() for k in keys.value.split(",")]
        schema = StructType([events.dataType[n] for n in (*names, time.value, id.value)]).add("suppressed", LongType())
        return AnalyzeResult(schema, partitionBy=[PartitioningColumn(n) for n in names], orderBy=[OrderingColumn(time.value), OrderingColumn(id.value)])

    def eval(self, event, keys, time, id, hours):
        moment = event[time]
        if self.alert and moment - self.alert[-2] < dt.timedelta(hours=float(hours)):
            self.suppressed += 1
            return
        if self.alert:
            yield (*self.alert, self.suppressed)
        self.alert, self.suppressed = (*(event[k.strip()] for k in keys.split(",")), moment, event[id]), 0

    def terminate(self):
        if self.alert:
            yield (*self.alert, self.suppressed)


def register_throttled_alerts(spark: SparkSession) -> None:
    """Make ``throttled_alerts`` known to the session's SQL."""
    spark.udtf.register("throttled_alerts", udtf(ThrottledAlerts))
