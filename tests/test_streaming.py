"""Streaming jobs against their batch counterparts, across batches and restarts."""

import datetime as dt
import uuid
from pathlib import Path

import pytest

from panel_analytics.plans import  vaccination
from panel_analytics.session import stable_path
from panel_analytics.streaming import epidemic as stream_epi
from tests.fixtures import RETAIL_ROWS, cases_df, vacc_df


def _folders(spark):
    root = stable_path(spark, "tests", f"stream-{uuid.uuid4().hex}")
    return f"{root}/landing", f"{root}/table", f"{root}/checkpoint"


def _drop(spark, df, landing, n):
    df.coalesce(1).write.mode("errorifexists").parquet(f"{landing}/part-{n}")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: [(v is not None, v) for v in t])


# Later-dated copies arrive first and the earliest copy of A1/S1/2 arrives last.
BATCHES = [
    [RETAIL_ROWS[9], RETAIL_ROWS[2], RETAIL_ROWS[4], RETAIL_ROWS[12]],
    [RETAIL_ROWS[i] for i in (3, 5, 6, 7, 10, 11, 13, 14, 15)],
    [RETAIL_ROWS[0], RETAIL_ROWS[1], RETAIL_ROWS[8]],
]


def test_stream_rolling_vaccinations_late_report_raises_later_totals(spark):
    landing, folder, checkpoint = _folders(spark)
    vacc = vacc_df(spark).collect()
    late_first = [vacc[5], vacc[6], vacc[8]], [vacc[2], vacc[3]], [vacc[0], vacc[1], vacc[4], vacc[7]]
    for n, rows in enumerate(late_first):
        _drop(spark, vacc_df(spark, rows), landing, n)
        out = stream_epi.stream_rolling_vaccinations(
            spark, cases_df(spark), f"{landing}/*", folder, checkpoint, place="India"
        )
    expected = vaccination.rolling_vaccinations(cases_df(spark), vacc_df(spark), "India")
    assert _rows(out) == _rows(expected)


def _keeps_state(checkpoint):
    """Whether a stream keeps a value for every key beside its tables."""
    return any(path.is_dir() for path in Path(checkpoint.removeprefix("file:")).rglob("state"))
