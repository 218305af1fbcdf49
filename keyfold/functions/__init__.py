"""Column expressions used by every job; all run inside the JVM."""
