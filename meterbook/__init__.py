"""Usage and cost analytics for cloud data-warehouse accounts, on Spark."""

from meterbook.jobs.cost_report import run_cost_report
from meterbook.jobs.ratio_refresh import RatioRefresh
from meterbook.session import build_session
from meterbook.settings import Period, Prices, RunSettings
from meterbook.sinks.ratio_store import RatioStore
from meterbook.sources.inputs import Inputs

__all__ = [
    "Inputs",
    "Period",
    "Prices",
    "RatioRefresh",
    "RatioStore",
    "RunSettings",
    "build_session",
    "run_cost_report",
]
