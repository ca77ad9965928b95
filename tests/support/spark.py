"""Helpers for overriding Spark session config and inspecting query plans."""

from contextlib import contextmanager


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df, capsys):
    """Execute a DataFrame and return its final physical plan as text."""
    df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.rpartition("== Initial Plan ==")[0]
