"""Source table readers and dataset storage for any file system accessible to Spark."""
