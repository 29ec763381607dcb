"""Storage paths of X-ray image files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def image_path(subject: Column | str, study: Column | str, image: Column | str, prefix: str = "files") -> Column:
    """``files/p{first two digits of subject}/p{subject}/s{study}/{image}.jpg``.

    Ids are written in plain decimal; the folder fan-out uses the first two
    characters of the subject id.
    """
    subj = _col(subject).cast("bigint").cast("string")
    return F.concat(
        F.lit(prefix + "/p"),
        F.substring(subj, 1, 2),
        F.lit("/p"),
        subj,
        F.lit("/s"),
        _col(study).cast("bigint").cast("string"),
        F.lit("/"),
        _col(image).cast("string"),
        F.lit(".jpg"),
    )
