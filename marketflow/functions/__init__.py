"""Column expressions for wire formats and UTC time. All of them run inside the JVM."""
