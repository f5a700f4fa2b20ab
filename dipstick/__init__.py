"""Spark jobs over the gauge readings, alarms and limits of a fleet of fuel tanks."""

__version__ = "0.1.0"
