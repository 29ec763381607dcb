"""Decoding image files of any format that Spark reads, JPEG among them, without an image library in Python.

Spark's ``image`` source reads files. Images that are rows of a table are
therefore laid out as files below the shared work folder first, one file for
each chosen row, and nothing else is written or read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.images import MissingReader


def require_reader(spark: SparkSession, image_format: str) -> None:
    """Raise ``MissingReader`` when Spark can't decode ``image_format`` here, so that sound files aren't taken for broken ones."""
    if not spark.sparkContext._jvm.javax.imageio.ImageIO.getImageReadersByFormatName(image_format).hasNext():
        raise MissingReader(f"this Java installation has no reader for {image_format} images")


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", re.sub("^file:/*", "/", folder)))


def lay_out(rows: DataFrame, key: str, content: str, folder: str) -> int:
    """Write the ``content`` of each row to a file below ``folder`` that is named by its ``key``; return their number.

    A task that is repeated writes the same files again.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = _file_system(folder)
        system.create_dir(path)
        for batch in batches:
            for name, data in zip(batch[key], batch[content]):
                with system.open_output_stream(f"{path}/{name}.image") as out:
                    out.write(data)
            yield pd.DataFrame({"files": [len(batch)]})

    return rows.select(key, content).mapInPandas(write, "files bigint").agg(F.coalesce(F.sum("files"), F.lit(0))).first()[0]


def _mean(data: pd.Series) -> pd.Series:
    return pd.Series([float(np.frombuffer(d, np.uint8).mean()) if len(d) else None for d in data], dtype="float64")


def decoded_files(spark: SparkSession, folder: str) -> DataFrame:
    """``name``, ``height``, ``width`` and ``mean_grey`` (0 to 255, over all pixels and channels) of the files that decode.

    Files that aren't images, or are cut off, are missing from the result.
    """
    images = spark.read.format("image").option("dropInvalid", True).option("ignoreCorruptFiles", True).load(folder).select("image.*")
    name = F.regexp_extract("origin", r"([^/]*)\.image$", 1).alias("name")
    return images.filter("height > 0").select(name, "height", "width", F.pandas_udf(_mean, "double")("data").alias("mean_grey"))
