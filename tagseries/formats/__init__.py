"""File-format codecs used inside Spark tasks."""
