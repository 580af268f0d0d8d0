"""Row-level and simple aggregate column expressions that run in the JVM."""
