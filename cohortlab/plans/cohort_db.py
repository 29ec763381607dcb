"""The cohort database: select a cohort and cut every related table down to it.

``select_cohort`` picks one first ICU stay per adult subject with a chest
X-ray; ``cohort_icustays`` re-derives the stay, subject and admission id lists
that scope every other table; each ``cohort_*`` function then applies the
membership tests, drop list and type clean-up of one table. All of it is lazy:
the id lists stay DataFrames and reach the other tables as semi joins.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame

from cohortlab.functions.timefuncs import parse_study_time, rounded_age
from cohortlab.operators.cleaning import canonicalize_keys, drop_columns, filter_numeric_events, normalize_types
from cohortlab.operators.cohort import (
    distinct_keys,
    earliest_per_key,
    enforce_foreign_key,
    enrich_stays,
    filter_eligible_stays,
    latest_per_key,
    limit_cohort,
    require_related,
    scope_to_cohort,
)

# Tables the database is built from, in build order.
DEFAULT_TABLES = (
    "patients",
    "admissions",
    "icustays",
    "chartevents",
    "procedureevents",
    "d_items",
    "metadata",
    "chexpert",
)

# Columns dropped from each built table by default.
DEFAULT_DROP_COLUMNS = {
    "admissions": (
        "admittime",
        "dischtime",
        "deathtime",
        "edouttime",
        "edregtime",
        "hospital_expire_flag",
        "discharge_location",
        "race",
    ),
    "chartevents": ("storetime",),
    "procedureevents": (
        "storetime",
        "endtime",
        "location",
        "location_category",
        "locationcategory",
        "linkorderid",
        "originalamount",
        "originalrate",
    ),
    "d_items": ("abbreviation",),
    "metadata": ("ViewPosition", "Rows", "Columns"),
}

# Primary key of each built table (None: the table has no key).
PRIMARY_KEYS = {
    "patients": "subject_id",
    "admissions": "hadm_id",
    "icustays": "stay_id",
    "chartevents": None,
    "procedureevents": "orderid",
    "d_items": "itemid",
    "metadata": "study_id",
    "chexpert": None,
}

ID_KEYS = ("subject_id", "stay_id", "hadm_id")


@dataclass(frozen=True)
class CohortConfig:
    """Parameters of a cohort database build.

    ``patients_limit``: ``0`` (default) keeps every eligible subject, ``-1``
    means the default cap of 20,000 smallest subject ids, any positive number
    caps at that many. ``drop_columns``, when given, replaces the default drop
    lists whole.
    """

    min_age: float = 15
    min_dur: float = 36
    max_dur: float = 240
    patients_limit: int = 0
    tables: tuple[str, ...] = DEFAULT_TABLES
    drop_columns: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: dict(DEFAULT_DROP_COLUMNS))

    def fingerprint(self) -> str:
        """A short stable hash of every parameter, used to name stored results."""
        payload = asdict(self)
        payload["drop_columns"] = {k: list(v) for k, v in sorted(dict(self.drop_columns).items())}
        payload["tables"] = list(self.tables)
        text = json.dumps(payload, sort_keys=True, default=str)
        return hashlib.sha256(text.encode()).hexdigest()[:16]

    def drops(self, table: str) -> tuple[str, ...]:
        return tuple(dict(self.drop_columns).get(table, ()))


def select_cohort(detail: DataFrame, metadata: DataFrame, config: CohortConfig = CohortConfig()) -> DataFrame:
    """One eligible stay per subject with at least one X-ray at any time.

    Columns: ``subject_id, hadm_id, stay_id, gender, age, race``; ``age`` is
    the admission age rounded half away from zero, null strings become "None".
    Among a subject's eligible rows the highest ``icustay_seq`` wins, ties
    going to the smallest ``stay_id``.
    """
    eligible = filter_eligible_stays(detail, config.min_age, config.min_dur, config.max_dur)
    with_xray = require_related(eligible, metadata, "subject_id")
    one = latest_per_key(with_xray, "subject_id", "icustay_seq", "stay_id")
    cohort = one.select(
        "subject_id",
        "hadm_id",
        "stay_id",
        "gender",
        rounded_age("admission_age").alias("age"),
        "race",
    )
    cohort = normalize_types(cohort)
    if config.patients_limit != 0:
        cohort = limit_cohort(cohort, "subject_id", config.patients_limit)
    return cohort


def cohort_icustays(icustays: DataFrame, detail: DataFrame, cohort: DataFrame) -> DataFrame:
    """ICU stays of the cohort with ``los_icu``; their ids scope all other tables."""
    scoped = scope_to_cohort(icustays, cohort_ids(cohort))
    enriched = enrich_stays(scoped.select("subject_id", "hadm_id", "stay_id", "intime", "first_careunit"), detail)
    out = enriched.select("subject_id", "hadm_id", "stay_id", "intime", "first_careunit", "los_icu")
    return normalize_types(out, keep_nulls=ID_KEYS)


def cohort_ids(scope: DataFrame) -> dict[str, DataFrame]:
    """Distinct subject, stay and admission ids of a scoping table, as frames."""
    return {k: distinct_keys(scope, k) for k in ID_KEYS if k in scope.columns}


def cohort_admissions(admissions: DataFrame, ids: Mapping[str, DataFrame], config: CohortConfig = CohortConfig()) -> DataFrame:
    scoped = scope_to_cohort(admissions, ids)
    return normalize_types(drop_columns(scoped, config.drops("admissions")), keep_nulls=ID_KEYS)


def cohort_procedureevents(procedures: DataFrame, ids: Mapping[str, DataFrame], config: CohortConfig = CohortConfig()) -> DataFrame:
    scoped = scope_to_cohort(procedures, ids)
    return normalize_types(drop_columns(scoped, config.drops("procedureevents")), keep_nulls=ID_KEYS)


def cohort_chartevents(charts: DataFrame, ids: Mapping[str, DataFrame], config: CohortConfig = CohortConfig()) -> DataFrame:
    """Chart rows of the cohort stays whose text value is exactly their number."""
    scoped = scope_to_cohort(charts, ids)
    numeric = filter_numeric_events(scoped, "value", "valuenum", mode="text")
    return normalize_types(drop_columns(numeric, config.drops("chartevents")), keep_nulls=ID_KEYS)


def cohort_item_dictionary(d_items: DataFrame, config: CohortConfig = CohortConfig()) -> DataFrame:
    """The item dictionary, whole: it has no subject, stay or admission column."""
    return normalize_types(drop_columns(d_items, config.drops("d_items")))


def first_image_per_study(metadata: DataFrame) -> DataFrame:
    """Each study's first image by ``StudyDate, StudyTime`` (nulls first), ties by ``dicom_id``."""
    return earliest_per_key(metadata, "study_id", ["StudyDate", "StudyTime"], "dicom_id")


def with_study_time(df: DataFrame, date_col: str = "StudyDate", time_col: str = "StudyTime", keep_parts: bool = False) -> DataFrame:
    """Add ``study_time`` parsed from the date and time columns; drop those unless ``keep_parts``."""
    out = df.withColumn("study_time", parse_study_time(date_col, time_col))
    return out if keep_parts else out.drop(date_col, time_col)


def cohort_xray_studies(metadata: DataFrame, ids: Mapping[str, DataFrame], config: CohortConfig = CohortConfig()) -> DataFrame:
    """One row per cohort study: its first image, with a parsed ``study_time``."""
    scoped = scope_to_cohort(metadata, ids)
    studies = with_study_time(first_image_per_study(scoped))
    return normalize_types(drop_columns(studies, config.drops("metadata")), keep_nulls=ID_KEYS)


def cohort_chexpert(chexpert: DataFrame, ids: Mapping[str, DataFrame], studies: DataFrame, config: CohortConfig = CohortConfig()) -> DataFrame:
    """Finding labels of the cohort whose study has an image row; key re-emitted as ``study_id``."""
    scoped = scope_to_cohort(chexpert, {k: v for k, v in ids.items() if k == "subject_id"})
    keyed = canonicalize_keys(scoped, "study_id")
    return drop_columns(enforce_foreign_key(keyed, studies, "study_id"), config.drops("chexpert"))
