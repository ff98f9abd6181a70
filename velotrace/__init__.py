"""velotrace: fleet telemetry analytics on Spark."""
