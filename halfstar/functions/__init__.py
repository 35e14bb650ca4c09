"""Row-level and aggregate column expressions. All run in the JVM and are safe under ANSI mode."""
