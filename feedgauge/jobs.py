"""Job registry. A job is a public function in a job module whose first two parameters are `spark` and `location`."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from feedgauge.plans import (
    ab_studies,
    alerts,
    campaigns,
    experiments,
    forecasts,
    ingest,
    metrics,
    reports,
    retention,
    schedule,
)
from feedgauge.streaming import exports, intraday, users
from feedgauge.streaming import reports as streaming_reports

Job = Callable[..., DataFrame]

BATCH_MODULES = (
    retention,
    experiments,
    ab_studies,
    reports,
    metrics,
    alerts,
    campaigns,
    forecasts,
    ingest,
    schedule,
)
STREAMING_MODULES = (intraday, streaming_reports, users, exports)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in `modules`, keyed by name in definition order."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "location"]
    }


JOBS = discover_jobs(*BATCH_MODULES, *STREAMING_MODULES)
# Recurring jobs triggered by a scheduler. The CLI defaults their run date and time to the current UTC time.
SCHEDULED_JOBS = (
    reports.daily_report_load,
    metrics.daily_digest,
    metrics.segment_digests,
    alerts.anomaly_alert_run,
    forecasts.forecast_with_models,
    schedule.scheduled_jobs_today,
)
