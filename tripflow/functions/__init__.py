"""Helpers that build native Column expressions, evaluated in the JVM."""
