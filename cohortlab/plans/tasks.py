"""The three prediction tasks built on a cohort database.

Each task anchors on X-ray study times and labels what happens in a window
after them:

* ventilation: does an invasive or mechanical ventilation procedure start
  within 24 hours?
* pneumonia progression: does a later study of the same patient within seven
  days show pneumonia (uncertain findings count as positive)?
* procedure link: which dictionary items start as procedures within 24 hours?

Anchors keep the study times; splitting by time happens afterwards.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.cleaning import lookup_codes, recode_labels, valid_anchors
from cohortlab.operators.cohort import attach_labels
from cohortlab.operators.ordering import dense_index
from cohortlab.operators.temporal import collect_targets, forward_window_join, label_event_within, label_recurrence_within, map_to_index

# Item labels that mark a ventilation procedure, matched exactly.
VENTILATION_LABELS = ("Invasive Ventilation", "Mechanical Ventilation")

VENTILATION_HORIZON = dt.timedelta(hours=24)
PNEUMONIA_HORIZON = dt.timedelta(days=7)
LINK_HORIZON = dt.timedelta(hours=24)


def ventilation_task(
    studies: DataFrame,
    procedures: DataFrame,
    d_items: DataFrame,
    horizon: dt.timedelta = VENTILATION_HORIZON,
    labels: Sequence[str] = VENTILATION_LABELS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """``(study_time, subject_id, ventilation_24h)`` per study with a time and subject.

    1 when a procedure of the same subject whose item label is one of
    ``labels`` starts in ``(study_time, study_time + horizon]``. A dictionary
    with no matching label gives all zeros. ``keep`` adds study columns such
    as ``study_id`` in front.
    """
    anchors = valid_anchors(studies.select(*keep, "study_time", "subject_id"), ["study_time", "subject_id"])
    codes = lookup_codes(d_items, labels).select("itemid")
    vents = procedures.select("subject_id", "starttime", "itemid").join(codes, "itemid", "left_semi")
    return label_event_within(anchors, vents, "subject_id", "study_time", "starttime", horizon, "ventilation_24h")


def pneumonia_labels(chexpert: DataFrame, key: str = "study_id") -> DataFrame:
    """``(study_id, Pneumonia)`` with uncertain recoded positive and missing negative."""
    return recode_labels(chexpert.select(key, "Pneumonia"), "Pneumonia")


def pneumonia_task(
    studies: DataFrame,
    chexpert: DataFrame,
    horizon: dt.timedelta = PNEUMONIA_HORIZON,
    keep: Sequence[str] = (),
) -> DataFrame:
    """``(study_time, subject_id, pneumonia_next_7d)`` per labelled study row.

    Studies are joined to every label row of their study (a study read twice
    gives two rows, an unlabelled study none). The label is 1 when a strictly
    later joined row of the same subject within ``horizon`` is positive; the
    anchor's own finding never counts.
    """
    joined = attach_labels(studies.select(*dict.fromkeys([*keep, "study_id"]), "study_time", "subject_id"), pneumonia_labels(chexpert), "study_id")
    anchors = joined.filter(F.col("study_time").isNotNull())
    labelled = label_recurrence_within(anchors, "subject_id", "study_time", "Pneumonia", horizon, "pneumonia_next_7d")
    return labelled.select(*keep, "study_time", "subject_id", "pneumonia_next_7d")


def procedure_pairs(studies: DataFrame, procedures: DataFrame, horizon: dt.timedelta = LINK_HORIZON) -> DataFrame:
    """Pairs of a study and a procedure of the same subject starting within ``horizon`` after it."""
    anchors = studies.select("study_id", "subject_id", "study_time")
    events = procedures.select("subject_id", "orderid", "itemid", "starttime")
    return forward_window_join(anchors, events, "subject_id", "study_time", "starttime", horizon)


def procedure_link_task(
    studies: DataFrame,
    procedures: DataFrame,
    d_items: DataFrame,
    horizon: dt.timedelta = LINK_HORIZON,
    distinct: bool = False,
) -> DataFrame:
    """``(study_time, subject_id, itemid)``: sorted dictionary indices of procedures in the window.

    Indices number the dictionary's item ids from 0 in ascending order; items
    absent from the dictionary are dropped. Studies sharing a time and subject
    pool their pairs; repeats are kept unless ``distinct``.
    """
    pairs = procedure_pairs(studies, procedures, horizon).select("study_time", "subject_id", "itemid")
    indexed = map_to_index(pairs, dense_index(d_items, "itemid"), "itemid")
    return collect_targets(indexed, ["study_time", "subject_id"], "itemid", distinct=distinct)
