"""Helpers that take column names and return ``Column`` expressions evaluated in the JVM."""
