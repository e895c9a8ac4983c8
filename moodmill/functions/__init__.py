"""Column helpers: pure ``Column -> Column`` functions evaluated in the JVM."""
