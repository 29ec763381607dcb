"""A text-quality score from compression.

One zstandard dictionary is built from good and one from bad labelled texts.
A text that compresses better with the good dictionary than with the bad one
is written like the good texts. The difference of the two compressed sizes, as
a part of the text's size, and the size with the good dictionary (next to
nothing for endless repetition) are calibrated to a probability on labelled
texts that the dictionaries have not seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.common import documents, labels
from cohortlab.llm.learning import fit_logistic, fold, labelled_sample, logistic

DICTIONARY_BYTES = 65_536
LEVEL = 3
FOLDS = 5
PASS_SCORE = 0.3


def _compressor(dictionary: bytes, kind: int) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=kind)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False)


def _dictionary(texts: list[bytes]) -> tuple[bytes, int]:
    """A trained dictionary, or the texts themselves where they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts, level=LEVEL).as_bytes(), zstandard.DICT_TYPE_FULLDICT
    except zstandard.ZstdError:
        return (b" ".join(texts) + b" " * 8)[:DICTIONARY_BYTES], zstandard.DICT_TYPE_RAWCONTENT


def relative_sizes(texts: pd.Series, good: tuple[bytes, int], bad: tuple[bytes, int]) -> pd.DataFrame:
    """Per text ``difference`` (size with the bad less that with the good dictionary) and ``size`` (with the good), per byte."""
    with_good, with_bad = _compressor(*good), _compressor(*bad)
    rows = []
    for text in texts:
        raw = (text or "").encode("utf-8", "replace")
        a, b = len(with_good.compress(raw)), len(with_bad.compress(raw))
        rows.append(((b - a) / (len(raw) + 1), a / (len(raw) + 1)))
    return pd.DataFrame(rows, columns=["difference", "size"], dtype=float)


@dataclass
class QualityModel:
    good: tuple[bytes, int]
    bad: tuple[bytes, int]
    weights: list[float]

    def score(self, text: Column) -> Column:
        """The probability that a text is good, from the whole text; null counts as empty."""
        good, bad = self.good, self.bad

        @F.pandas_udf("difference double, size double")
        def sizes(texts: pd.Series) -> pd.DataFrame:
            return relative_sizes(texts, good, bad)

        found = sizes(text)
        return logistic(self.weights, found["difference"], found["size"])


def fit_quality(docs: DataFrame, known: DataFrame, label: str = "quality") -> QualityModel:
    """Fit on a bounded sample of the labelled documents (see ``labelled_sample``).

    Every other text builds the dictionaries and the rest calibrate the score.
    Where a label is missing altogether, the score is the same for all texts.
    """
    sample = labelled_sample(docs, known, label)
    build, check = sample[::2], sample[1::2]
    good, bad = (_dictionary([t.encode("utf-8", "replace") for t in build.text[build.label == y]]) for y in (1, 0))
    sizes = relative_sizes(check.text, good, bad).to_numpy().reshape(-1, 2)
    if check.label.nunique() < 2:
        sizes = sizes * 0
    return QualityModel(good, bad, fit_logistic(sizes, check.label.to_numpy(), penalty=1e-3))


def fitted(docs: DataFrame, known: DataFrame) -> QualityModel:
    """The model of the jobs: fold 0 is held out to measure it."""
    return fit_quality(docs, known.filter(fold("doc_id", FOLDS) != 0))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """The quality score of every document and whether its label was held out."""
    docs = documents(spark, source)
    scored = docs.select("doc_id", (fold("doc_id", FOLDS) == 0).alias("held_out"), fitted(docs, labels(spark, source)).score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= PASS_SCORE).cast("int"))
