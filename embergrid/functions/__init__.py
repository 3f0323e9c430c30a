"""Column expressions. All run in the JVM and work in any session time zone or ANSI mode."""
