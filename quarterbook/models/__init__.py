"""Statistical models of the panel. Row-level work runs in Spark; only small, fixed-size results reach the driver."""
