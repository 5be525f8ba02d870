"""Helper for temporarily setting Spark session configuration in tests."""

from contextlib import contextmanager


@contextmanager
def configured(spark, settings: dict[str, str]):
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)
