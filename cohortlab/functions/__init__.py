"""Column-level helpers (JVM-side expressions, no Python UDFs)."""

from cohortlab.functions.text import python_float_text
from cohortlab.functions.timefuncs import (
    duration_seconds,
    epoch_micros,
    epoch_seconds,
    ntz_literal,
    parse_study_time,
    rounded_age,
)
from cohortlab.functions.paths import image_path

__all__ = [
    "duration_seconds",
    "epoch_micros",
    "epoch_seconds",
    "image_path",
    "ntz_literal",
    "parse_study_time",
    "python_float_text",
    "rounded_age",
]
