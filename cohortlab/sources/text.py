"""Loading deliveries whose columns are all text, such as CSV exports.

The tables get the types that the warehouse export has, so that every job runs
on them as on typed tables. What can't be read as its column's type is null:
an empty or impossible time never becomes 1970, an unreadable number never 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.cleaning import coerce_numeric, coerce_timestamps, is_time_name
from cohortlab.sources.tables import Sources

# Columns that hold whole numbers, decimal numbers and true or false, by their names in the export.
WHOLE_NUMBERS = (
    "subject_id", "hadm_id", "stay_id", "caregiver_id", "itemid", "orderid", "linkorderid", "study_id", "Study_ID",
    "hospital_expire_flag", "hospstay_seq", "icustay_seq", "isopenbag", "continueinnextdept", "warning", "Rows", "Columns", "StudyDate",
)
NUMBERS = (
    "los", "los_icu", "los_hospital", "admission_age", "valuenum", "patientweight", "originalamount", "originalrate", "lownormalvalue", "highnormalvalue", "StudyTime",
    "Atelectasis", "Cardiomegaly", "Consolidation", "Edema", "Enlarged_Cardiomediastinum", "Fracture", "Lung_Lesion", "Lung_Opacity", "Pleural_Effusion",
    "Pneumonia", "Pneumothorax", "Pleural_Other", "Support_Devices", "No_Finding",
)
FLAGS = ("first_hosp_stay", "first_icu_stay")
# The charts' value is text; that of procedures is a number.
NUMBERS_OF_TABLE = {"procedureevents": ("value",)}
TIMES_WITHOUT_TIME_NAME = ("dod",)


def typed_table(text: DataFrame, name: str) -> DataFrame:
    """The table ``name`` of a text delivery with the export's types; columns that the export lacks stay text.

    Text columns keep their white space; an empty text is null.
    """
    numbers = (*NUMBERS, *NUMBERS_OF_TABLE.get(name, ()))
    whole = text.select(*[F.col(c).try_cast("bigint").alias(c) if c in WHOLE_NUMBERS else F.col(c).try_cast("boolean").alias(c) if c in FLAGS else F.col(c) for c in text.columns])
    parsed = coerce_numeric(whole, [c for c in text.columns if c in numbers])
    timed = coerce_timestamps(parsed, [c for c, t in parsed.dtypes if t == "string" and (is_time_name(c) or c in TIMES_WITHOUT_TIME_NAME)])
    return timed.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else F.col(c) for c, t in timed.dtypes])


class TextSources(Sources):
    """The tables of a text delivery by name, typed: ``{source}/{name}.parquet``, or ``{source}/{name}.csv`` with a header line."""

    def __init__(self, spark: SparkSession, source: str, file_format: str = "parquet"):
        super().__init__(spark, source)
        self.file_format = file_format

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            if self.file_format == "csv":
                keep = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
                text = self.spark.read.csv(f"{self.source}/{name}.csv", header=True, multiLine=True, escape='"', **keep)
            else:
                text = self.spark.read.parquet(f"{self.source}/{name}.parquet")
            self._cache[name] = typed_table(text, name)
        return self._cache[name]
