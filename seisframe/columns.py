"""Column names shared across the library."""

EVENT_FEATURES = ("epoch_seconds", "latitude", "longitude")
EVENT_TARGETS = ("magnitude", "depth")
EVENT_COLUMNS = EVENT_FEATURES + EVENT_TARGETS
EVENT_NUMERIC_COLUMNS = ("latitude", "longitude", "magnitude", "depth")

REPORT_KEY = ("row_id",)
RECORD_KEY = ("file_id", "record_no")
CHUNK_KEY = ("run_id", "first_idx")
SEGMENT_KEY = ("run_id", "segment_id")

SEGMENT_FEATURES = ("mean", "std", "max", "min", "median", "p01", "p99")
AMPLITUDE = "acoustic_data"
LABEL = "time_to_failure"
