"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fieldlake.plans.anomalies import queries as anomalies
from fieldlake.plans.consent import queries as consent
from fieldlake.plans.forms import queries as forms
from fieldlake.plans.reports import queries as reports
from fieldlake.plans.runs import queries as runs
from fieldlake.plans.scheduled import queries as scheduled
from fieldlake.plans.submissions import queries as submissions
from fieldlake.plans.visits import queries as visits

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        consent,
        forms,
        submissions,
        anomalies,
        visits,
        runs,
        reports,
        scheduled,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
