"""Shared test helpers and data builders. All billing data in the tests is synthetic."""

import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal

from tallyward.schema import FEED_HEADERS, FEED_SCHEMA, STAGED_SCHEMA, STORED_SCHEMA
from tallyward.sources.tables import create_local_table

CSV_HEADER = ",".join(FEED_HEADERS.values())
EARLIER = datetime(2025, 1, 1, 2, 3, 4, 567890)
NOW = datetime(2026, 4, 1)

_DEFAULT_RAW_ROW = {
    "seq": None,
    "file_path": "sistema/a.csv",
    "received_at": datetime(2024, 3, 1),
    "data_atend": "2024-01-10",
    "cliente_id": "1",
    "operadora": "OpA",
    "procedimento": "P1",
    "categoria": "A",
    "qtde": "1",
    "preco_unitario": "10",
    "uf": "SP",
    "receita": "10",
}


def make_raw_feed(spark, *row_overrides):
    """Build a raw feed by applying each dict of overrides to a valid row. ``seq`` defaults to 1, 2, ..."""
    rows = [
        {**_DEFAULT_RAW_ROW, "seq": seq, **overrides}.values()
        for seq, overrides in enumerate(row_overrides, 1)
    ]
    return create_local_table(spark, rows, FEED_SCHEMA)


def visit(customer, revenue=10, day=date(2024, 1, 10), insurer="OpA", procedure="P1"):
    amount = None if revenue is None else Decimal(revenue)
    return (day, customer, insurer, procedure, "A", 1, amount, amount)


def make_stored_visits(spark, *visits):
    """Build a DataFrame of stored visits with IDs 10, 20, ..."""
    rows = [(10 * index, *row, EARLIER) for index, row in enumerate(visits, 1)]
    return create_local_table(spark, rows, STORED_SCHEMA)


def make_staged_visits(spark, *batches):
    """Build a DataFrame of staged visits with one batch per list and ``batch_id`` starting at 1."""
    rows = [
        (batch_id, *row) for batch_id, batch in enumerate(batches, 1) for row in batch
    ]
    return create_local_table(spark, rows, STAGED_SCHEMA)


def write_files(root, files):
    for name, content in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(root)


def collect_row_counts(df):
    """Collect a DataFrame into a Counter of row tuples."""
    return Counter(map(tuple, df.collect()))


def collect_sorted_tuples(df, *columns):
    """Collect the given columns as tuples, sorted by those columns."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def get_query_plan(df):
    """Get the formatted plan from the JVM, because capturing ``explain`` output is not thread-safe."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


@contextmanager
def executed_plans(spark):
    """Yield a list that is filled on exit with the physical plan of each query or write in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def list_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList()

    prior_executions = list_executions()
    first_id = (
        prior_executions.last().executionId() + 1 if prior_executions.nonEmpty() else 0
    )
    yield plans
    for execution_id in range(first_id, list_executions().last().executionId() + 1):
        plans.append(
            status_store.execution(execution_id).get().physicalPlanDescription()
        )


@contextmanager
def shuffled_records(spark):
    """Yield a list that is filled on exit with the shuffle write record count of each stage in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    record_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield record_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        record_counts.append(
            status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        )


class Stopped(Exception):
    """Raised to simulate the job being killed."""


def inject_commit_failure(monkeypatch, table):
    """Make the next commit of a versioned table fail, after its data has been written."""

    def fail_commit(*_):
        raise Stopped

    monkeypatch.setattr(table, "_commit", fail_commit)
