"""Spark session settings tuned for this library's workload of many small, similar queries."""

SETTINGS = {
    # A build generates far more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # No job adds JARs to its session, so per-session class loaders are unnecessary.
    "spark.sql.artifact.isolation.enabled": "false",
    # Avoid sending the Python call site of every column expression to the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
