"""Business rules as native Spark column expressions. All of them run in the JVM."""
