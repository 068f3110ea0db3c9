"""Feed monitoring: failed API calls, volume anomalies and late-arriving data."""
