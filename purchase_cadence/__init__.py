"""Analyze the intervals between repeat purchases and whether their distribution is unimodal or multimodal."""

from purchase_cadence.operators.charts import (
    density_comparison,
    grouped_raincloud,
    raincloud,
    summary_bars,
)
from purchase_cadence.operators.gaps import purchase_gaps
from purchase_cadence.operators.report import ReportOptions, analyze_distribution
from purchase_cadence.operators.summary import summarize_intervals
from purchase_cadence.session import build_session
from purchase_cadence.sources.store import Store

__all__ = [
    "ReportOptions",
    "Store",
    "analyze_distribution",
    "build_session",
    "density_comparison",
    "grouped_raincloud",
    "purchase_gaps",
    "raincloud",
    "summarize_intervals",
    "summary_bars",
]
