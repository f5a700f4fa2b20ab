"""Modelling jobs built on the reading log: forecasts, risks, charts, clustering and anomaly detection."""
