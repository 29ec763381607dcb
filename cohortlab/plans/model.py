"""Tables with key metadata, and a database of them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# Candidate time columns, in order of preference: the first present is a table's time column.
TIME_COLUMN_CANDIDATES = (
    "admittime",
    "startdate",
    "chartdate",
    "transfertime",
    "charttime",
    "intime",
    "starttime",
    "study_time",
)


def find_time_col(columns: Sequence[str]) -> str | None:
    """The first candidate time column present among ``columns``."""
    return next((c for c in TIME_COLUMN_CANDIDATES if c in columns), None)


@dataclass(frozen=True)
class Table:
    """A lazy DataFrame with its primary key, foreign keys and time column."""

    df: DataFrame
    pkey_col: str | None = None
    fkey_col_to_pkey_table: dict[str, str] = field(default_factory=dict)
    time_col: str | None = None


@dataclass
class Database:
    """Named tables plus the chronological cut-offs of the split."""

    tables: dict[str, Table]
    val_timestamp: dt.datetime | None = None
    test_timestamp: dt.datetime | None = None

    def __getitem__(self, name: str) -> Table:
        return self.tables[name]

    def df(self, name: str) -> DataFrame:
        return self.tables[name].df


def foreign_keys(columns: Sequence[str], pkeys: dict[str, str | None], own_table: str) -> dict[str, str]:
    """Each column named like another table's primary key refers to that table."""
    out = {}
    for table, pk in pkeys.items():
        if pk and table != own_table and pk in columns:
            out[pk] = table
    return out
