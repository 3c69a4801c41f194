"""Column expressions shared by the jobs; all run inside the JVM."""

from pyspark.sql import Column


def try_cast(c: Column, to: str) -> Column:
    """Cast that gives null instead of failing under ANSI mode."""
    return c.try_cast(to)
