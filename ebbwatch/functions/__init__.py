"""Value-level rules implemented as column expressions. Nothing here triggers a Spark job."""
