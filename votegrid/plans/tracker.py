"""The canvass tracker refresh: three reports recomputed and each stored
copy replaced whole."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from votegrid.plans import canvass
from votegrid.sources.sinks import publish_report

# Report tab names of the tracker.
SATURATION_TAB = "data"
PASSES_TAB = "passes-data"
UNIVERSES_TAB = "Canvassable Universes by State"


def refresh_turf_tracker(universe: DataFrame, precincts: DataFrame, attempts: DataFrame,
                         plan: DataFrame, target: str,
                         as_of: str | dt.date | None = None,
                         fmt: str = "parquet") -> dict[str, int]:
    """Recompute the saturation report, the passes summary and the universe
    list, and replace each tab under ``target``. Values are stored as
    computed. ``as_of`` (default today) bounds the knock counts. Returns
    the row count of each tab; each tab's count and first rows are logged."""
    reports = {
        SATURATION_TAB: canvass.turf_saturation(universe, precincts, attempts, as_of=as_of),
        PASSES_TAB: canvass.turf_passes(attempts),
        UNIVERSES_TAB: canvass.universes_by_state(universe, plan),
    }
    return {tab: publish_report(df, target, tab, fmt=fmt) for tab, df in reports.items()}
