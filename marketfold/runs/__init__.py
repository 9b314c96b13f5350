"""Runnable jobs over a landed snapshot folder: each takes ``(spark, base)``.

``base`` is a folder of Parquet tables as exported by the landing process
(``equity_quotes``, ``kline_payloads``, ``instrument_catalog``,
``watch_targets``, ``trade_labels``, the three feature tables,
``prediction_results`` and ``model_registry``).  Jobs that change a table
first seed a fresh :class:`~marketfold.plans.warehouse.Warehouse` under the
shared checkpoint folder from the snapshot, run there, and return the result
as a DataFrame; the snapshot itself is only read.

Replaying a snapshot runs "as of" :data:`SNAPSHOT_DATE` unless a run date is given
(live runs use :func:`marketfold.profiles.default_run_date`).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import SparkSession

from marketfold.plans.warehouse import Warehouse
from marketfold.profiles import as_date
from marketfold.session import workspace


# The last equity session of the landed snapshots that these jobs replay.
SNAPSHOT_DATE = _dt.date(2024, 12, 31)


def resolve_run_date(run_date=None) -> _dt.date:
    """The run date as a date; the snapshot's if none is given."""
    return as_date(run_date) if run_date is not None else SNAPSHOT_DATE


def seeded_warehouse(spark: SparkSession, base: str, job: str, names) -> Warehouse:
    """A fresh warehouse for one run of ``job``; ``names`` are the tables that it changes."""
    return Warehouse(spark, workspace(spark, job)).seed(base, names)
