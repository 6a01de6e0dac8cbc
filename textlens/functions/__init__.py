"""Column expressions. All are built from Spark SQL functions and do not trigger a job."""
