"""Queries that load the visit store, validate batches and maintain load metadata."""

from __future__ import annotations

import uuid
from dataclasses import astuple
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.dates import timestamp_literal
from tallyward.operators import merge, validation
from tallyward.plans import bulk_load as loader
from tallyward.plans.backfill import Backfill
from tallyward.plans.monthly_table import MonthlyTotalsTable
from tallyward.plans.recode_history import recode_store
from tallyward.plans.table_setup import create_table, migrate
from tallyward.queries import sql_rules as sql
from tallyward.queries.standard import (
    CLOCK,
    load_standard_recodings,
    create_populated_store,
    create_inbox_and_store,
    new_reports,
    create_scratch_store,
    restore_inbox,
)
from tallyward.reports.kpis import insurer_months
from tallyward.schema import (
    INBOX_FOLDERS,
    INSURER_FOLDER,
    MONEY_SUM_TYPE,
    PROVIDER_FOLDER,
    VISIT_KEY,
)
from tallyward.settings import LoadMode, Settings
from tallyward.sources.tables import create_local_table, read_feed, read_table
from tallyward.storage.database import embedded_database
from tallyward.storage.database_visits import DatabaseVisits
from tallyward.storage.load_log import LoadLog, build_batch_entries
from tallyward.storage.sql_views import MONTHLY_REVENUE_SUFFIX
from tallyward.storage.versioned import VersionedTable
from tallyward.storage.visit_store import VisitStore
from tallyward.workspace import materialize, run_concurrently, new_scratch_path

_LOADABLE = (
    f"{sql.file_records_cte('written_names')}, {sql.loader_cleaning_ctes('records')}"
)


def _read_staged_and_stored(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    staged = read_table(spark, data_dir, "staged_visits")
    return staged, read_table(spark, data_dir, "stored_visits")


def bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load the inbox files into an empty table and return the load report."""
    report = loader.bulk_load(
        restore_inbox(spark, data_dir), create_scratch_store(spark), CLOCK
    )
    columns = (
        "mode string, rows_read bigint, rows_considered bigint, rows_persisted bigint"
    )
    return create_local_table(
        spark, [astuple(report)], f"{columns}, rejection string"
    ).drop("rejection")


BULK_LOAD_SQL = f"""
WITH {_LOADABLE}
SELECT 'append' AS mode, count(*) AS rows_read, (SELECT count(*) FROM loadable) AS rows_considered,
    (SELECT count(*) FROM {sql.select_if_valid("loadable")}) AS rows_persisted
FROM records"""


def bulk_load_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a new table after three daily append loads: one per folder, then both folders."""
    inbox = restore_inbox(spark, data_dir)
    store = create_scratch_store(spark)
    for day, folders in enumerate(
        [(PROVIDER_FOLDER,), (INSURER_FOLDER,), INBOX_FOLDERS]
    ):
        load_time = CLOCK + timedelta(days=day)
        loader.bulk_load(inbox, store, load_time, settings=Settings(folders=folders))
    return store.read()


BULK_LOAD_APPEND_SQL = f"""
WITH {_LOADABLE},
provider AS (SELECT 0 AS day, * FROM loadable WHERE {sql.FOLDER} = 'sistema'),
insurers AS (SELECT 1 AS day, * FROM loadable WHERE {sql.FOLDER} = 'operadoras'),
first_run AS {sql.select_if_valid("provider")},
loaded AS (
    FROM first_run UNION ALL FROM {sql.select_if_valid("insurers")}
    WHERE NOT EXISTS (FROM first_run f JOIN insurers i ON {sql.key_join_condition("f", "i")}))
{sql.inserted("loaded", "0", f"day, {sql.KEY_ORDER}", f"{sql.NOW} + to_days(day)")}"""


def bulk_load_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored visits after a truncate-and-load of the inbox files."""
    inbox, store = create_inbox_and_store(spark, data_dir)
    loader.bulk_load(inbox, store, CLOCK, LoadMode.TRUNCATE)
    return store.read()


BULK_LOAD_TRUNCATE_SQL = f"""
WITH {_LOADABLE}, batch AS {sql.select_if_valid("loadable")} {sql.select_after_replace("batch")}"""


def bulk_load_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored visits after upserting the inbox files."""
    inbox, store = create_inbox_and_store(spark, data_dir)
    loader.bulk_load(inbox, store, CLOCK, LoadMode.MERGE)
    return store.read()


BULK_LOAD_MERGE_SQL = f"""
WITH {_LOADABLE}, batch AS {sql.select_if_valid("loadable")} {sql.select_after_upsert("batch")}"""


def _load_staged_batches(
    spark: SparkSession, data_dir: str, mode: LoadMode
) -> VisitStore:
    store = create_populated_store(spark, data_dir)
    store.load_batches(read_table(spark, data_dir, "staged_visits"), mode, CLOCK)
    return store


def load_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored visits after upserting each staged batch atomically."""
    return _load_staged_batches(spark, data_dir, LoadMode.MERGE).read()


LOAD_UPSERT_SQL = f"""
WITH {sql.BATCH_CTES},
changes AS (
    SELECT *, min(batch_id) OVER visit AS first_batch FROM accepted
    WINDOW visit AS (PARTITION BY {sql.KEY_COLUMNS}) QUALIFY batch_id = max(batch_id) OVER visit)
{sql.select_after_upsert("changes", f"first_batch, {sql.KEY_ORDER}")}"""


def load_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored visits after appending the staged batches that have no key conflicts."""
    return _load_staged_batches(spark, data_dir, LoadMode.APPEND).read()


LOAD_APPEND_SQL = f"""
WITH RECURSIVE {sql.BATCH_CTES},
turns AS (
    SELECT row_number() OVER (ORDER BY a.batch_id) AS turn, a.batch_id,
        list(DISTINCT b.batch_id) AS shares_keys_with
    FROM accepted a JOIN accepted b ON {sql.key_join_condition("a", "b")}
    LEFT JOIN stored_visits s ON {sql.key_join_condition("a", "s")}
    GROUP BY a.batch_id HAVING count(s.id) = 0),
progress AS (
    SELECT 0::BIGINT AS done, []::BIGINT[] AS appended
    UNION ALL
    SELECT turn, if(list_has_any(appended, shares_keys_with), appended, appended || [batch_id])
    FROM progress JOIN turns ON turn = done + 1),
added AS (FROM accepted WHERE batch_id IN (SELECT unnest(appended) FROM progress))
SELECT * FROM stored_visits
UNION ALL {sql.inserted("added", sql.MAX_STORED_ID, f"batch_id, {sql.KEY_ORDER}")}"""


def load_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt an overwrite with each staged batch, then an empty one, and return the table."""
    store = _load_staged_batches(spark, data_dir, LoadMode.TRUNCATE)
    store.load(store.read(months=()), LoadMode.TRUNCATE, CLOCK)
    return store.read()


LOAD_REPLACE_SQL = f"""
WITH {sql.BATCH_CTES}, batch AS (FROM accepted QUALIFY batch_id = max(batch_id) OVER ())
{sql.select_after_replace("batch")}"""


def load_jdbc_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged batches into an embedded database and return its totals after each."""
    staged, stored = _read_staged_and_stored(spark, data_dir)
    outcomes = []
    with embedded_database(spark) as database:
        table = DatabaseVisits(database)
        table.create(stored)
        for result in table.load_in_turn(staged, LoadMode.MERGE, CLOCK):
            outcome = "committed" if result.accepted else "rolled_back"
            outcomes.append(
                (result.batch_id, outcome, result.persisted, *table.totals())
            )
    columns = (
        "batch_id bigint, outcome string, linhas_persistidas bigint, table_rows bigint"
    )
    return create_local_table(
        spark, outcomes, f"{columns}, table_receita {MONEY_SUM_TYPE}"
    )


_EFFECTS = f"""
{sql.BATCH_CTES},
timeline AS (
    SELECT batch_id, {sql.KEY_COLUMNS}, count(*) AS copies, sum(coalesce(receita, 0)) AS amount
    FROM (FROM stored_visits UNION ALL BY NAME FROM accepted) GROUP BY ALL),
held AS (
    SELECT *, amount * if(batch_id IS NULL, 1, max(copies) OVER (PARTITION BY {sql.KEY_COLUMNS})) AS worth
    FROM timeline),
effects AS (
    SELECT batch_id, {sql.MONTH_START} AS mes,
        if(lag(worth) OVER visit IS NULL, copies, 0) AS added,
        worth - coalesce(lag(worth) OVER visit, 0) AS change
    FROM held WINDOW visit AS (PARTITION BY {sql.KEY_COLUMNS} ORDER BY batch_id NULLS FIRST))"""

LOAD_JDBC_STAGED_SQL = f"""
WITH {_EFFECTS}
SELECT batch_id, if(valid, 'committed', 'rolled_back') AS outcome,
    if(valid, batch_rows, 0) AS linhas_persistidas,
    coalesce(sum(added) OVER so_far, 0)::BIGINT AS table_rows,
    coalesce(sum(change) OVER so_far, 0)::DECIMAL(28, 2) AS table_receita
FROM batches FULL JOIN (
    SELECT batch_id, sum(added) AS added, sum(change) AS change FROM effects GROUP BY ALL)
    USING (batch_id)
WINDOW so_far AS (ORDER BY batch_id NULLS FIRST) QUALIFY batch_id IS NOT NULL"""


def scan_stored_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by month and insurer from a parallel read of an embedded database."""
    with embedded_database(spark) as database:
        table = DatabaseVisits(database)
        table.create(read_table(spark, data_dir, "stored_visits"))
        return materialize(insurer_months(table.read()), "insurer-months")


SCAN_STORED_FACT_SQL = f"""
SELECT {sql.MONTH_START} AS mes, operadora, count(*) AS row_count, {sql.sum_revenue(2)} AS receita,
    max(load_date) AS last_load
FROM stored_visits GROUP BY ALL"""


def create_and_seed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table with the initial schema and seed it with visits within its length limits."""
    store = create_scratch_store(spark)
    create_table(store, read_table(spark, data_dir, "stored_visits"))
    return store.read()


CREATE_AND_SEED_TABLE_SQL = (
    f"SELECT id, {sql.VISIT} FROM stored_visits WHERE NOT {sql.EXCEEDS_LENGTH_LIMITS}"
)


def create_and_migrate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a table and migrate it on two consecutive days; the second migration is a no-op."""
    store = create_scratch_store(spark)
    load_log = LoadLog(spark, new_scratch_path(spark, "load-log"))
    create_table(store, read_table(spark, data_dir, "stored_visits"))
    for migration_time in (CLOCK, CLOCK + timedelta(days=1)):
        migrate(store, load_log, migration_time)
    return store.read()


CREATE_AND_MIGRATE_TABLE_SQL = (
    f"SELECT *, {sql.NOW} AS load_date FROM ({CREATE_AND_SEED_TABLE_SQL})"
)


def stamp_load_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits whose load_date the staged upserts set: all inserted or matched rows."""
    upserted = load_upsert(spark, data_dir).filter(
        F.col("load_date") == timestamp_literal(CLOCK)
    )
    return upserted.select("id", *VISIT_KEY, "load_date")


STAMP_LOAD_DATE_SQL = f"""
SELECT id, {sql.KEY_COLUMNS}, load_date FROM ({LOAD_UPSERT_SQL}) WHERE load_date = {sql.NOW}"""


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a backfill interrupted between a write and its journal entry; return the journal."""
    feed = read_feed(spark, data_dir)
    path = new_scratch_path(spark, "backfill")
    next(Backfill(spark, path).steps(feed), None)
    return Backfill(spark, path).run(feed)


RESUME_INTERRUPTED_LOAD_SQL = f"""
WITH {sql.FEED_CTES},
runs AS (
    SELECT date_trunc('quarter', received_at)::DATE AS quarter_start, {sql.KEY_COLUMNS}, count(*) AS n
    FROM typed GROUP BY ALL),
marked AS (
    SELECT *, quarter_start = min(quarter_start) OVER (PARTITION BY {sql.KEY_COLUMNS}) AS is_new FROM runs),
journal AS (
    SELECT quarter_start, sum(n)::BIGINT AS linhas_lidas,
        count(data_atend) FILTER (WHERE is_new) AS inserted_keys,
        count(data_atend) FILTER (WHERE NOT is_new) AS updated_keys
    FROM marked GROUP BY quarter_start)
SELECT *, (sum(inserted_keys) OVER (ORDER BY quarter_start))::BIGINT AS table_rows FROM journal"""


def assign_surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate ids to new staged visits, starting after the max stored id."""
    staged, stored = _read_staged_and_stored(spark, data_dir)
    keys = staged.groupBy(*VISIT_KEY).agg(F.min("batch_id").alias("first_batch"))
    max_id = stored.agg(F.max("id")).first()[0] or 0
    numbered = merge.assign_ids(merge.anti_join_visits(keys, stored), max_id)
    return numbered.rows.select("id", *VISIT_KEY, "first_batch")


ASSIGN_SURROGATE_IDS_SQL = f"""
SELECT {sql.MAX_STORED_ID} + row_number() OVER (ORDER BY first_batch, {sql.KEY_ORDER}) AS id, *
FROM (SELECT {sql.KEY_COLUMNS}, min(batch_id) AS first_batch FROM staged_visits GROUP BY ALL) k
ANTI JOIN stored_visits s ON {sql.key_join_condition("k", "s")}"""


def _run_sample_lookups(store: VisitStore, start: date, end: date) -> DataFrame:
    """Union three visit lookups: by date range, most frequent insurer, most frequent procedure."""
    visits = store.read()
    lookup_columns = ("operadora", "procedimento")

    def get_most_frequent(column: str) -> str | None:
        counts = visits.filter(F.col(column).isNotNull()).groupBy(column).count()
        top_row = counts.orderBy(F.desc("count"), column).first()
        return top_row and top_row[column]

    top_values = run_concurrently(
        store.spark, *(partial(get_most_frequent, column) for column in lookup_columns)
    )
    lookups = {"data": store.read_period(start, end)}
    lookups |= {
        name: visits.filter(F.col(name) == value)
        for name, value in zip(lookup_columns, top_values)
    }
    results = (
        df.select(F.lit(name).alias("lookup"), "*") for name, df in lookups.items()
    )
    return reduce(DataFrame.unionByName, results)


def _build_sample_lookups_sql(table: str, columns: str, start: str, end: str) -> str:
    conditions = {"data": f"data_atend BETWEEN DATE '{start}' AND DATE '{end}'"} | {
        column: f"""{column} = (
            SELECT {column} FROM {table} GROUP BY 1 ORDER BY count({column}) DESC, 1 LIMIT 1)"""
        for column in ("operadora", "procedimento")
    }
    return " UNION ALL ".join(
        f"SELECT '{lookup}' AS lookup, {columns} FROM {table} WHERE {condition}"
        for lookup, condition in conditions.items()
    )


def write_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored visits, then run the sample date, insurer and procedure lookups."""
    store = create_scratch_store(spark)
    store.adopt(read_table(spark, data_dir, "stored_visits"), clustered=True)
    results = _run_sample_lookups(store, date(2025, 3, 20), date(2025, 4, 10))
    return results.select(
        "lookup", "id", "data_atend", "operadora", "procedimento", "receita"
    )


WRITE_CLUSTERED_SQL = _build_sample_lookups_sql(
    "stored_visits",
    "id, data_atend, operadora, procedimento, receita",
    "2025-03-20",
    "2025-04-10",
)


def maintain_store_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged batches into a clustered table, vacuum it and run the sample lookups."""
    (staged, stored), store = _read_staged_and_stored(
        spark, data_dir
    ), create_scratch_store(spark)
    store.adopt(stored, clustered=True)
    store.load_batches(staged, LoadMode.MERGE, CLOCK)
    store.table.free_space()
    return _run_sample_lookups(store, date(2025, 12, 20), date(2026, 1, 10)).drop("id")


MAINTAIN_STORE_LAYOUT_SQL = f"""
WITH loaded AS ({LOAD_UPSERT_SQL})
{_build_sample_lookups_sql("loaded", f"{sql.VISIT}, load_date", "2025-12-20", "2026-01-10")}"""


def serve_store_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the monthly view from a separate session, before loading and after each batch."""
    staged = read_table(spark, data_dir, "staged_visits")
    store = create_populated_store(spark, data_dir)
    view_name = f"visits_{uuid.uuid4().hex}"
    other_session = spark.newSession()
    store.serve(view_name)

    def read_snapshot(after_batch: int | None) -> list[tuple]:
        monthly_rows = other_session.sql(
            f"SELECT * FROM {view_name}{MONTHLY_REVENUE_SUFFIX}"
        ).collect()
        return [(after_batch, *row) for row in monthly_rows]

    snapshot_rows = read_snapshot(None)
    for result in store.validate(staged, LoadMode.MERGE):
        store.apply(staged, [result], LoadMode.MERGE, CLOCK)
        snapshot_rows += read_snapshot(result.batch_id)
    return create_local_table(
        spark,
        snapshot_rows,
        f"after_batch bigint, mes date, receita_total {MONEY_SUM_TYPE}",
    )


SERVE_STORE_VIEWS_SQL = f"""
WITH {sql.BATCH_CTES},
readings AS (SELECT batch_id AS after_batch FROM batches UNION ALL SELECT NULL),
versions AS (
    SELECT batch_id, {sql.KEY_COLUMNS}, count(*) AS copies, sum(receita) AS amount
    FROM (FROM stored_visits UNION ALL BY NAME FROM accepted) GROUP BY ALL),
current AS (
    SELECT *, amount * if(batch_id IS NULL, 1, max(copies) OVER visit) AS worth
    FROM readings JOIN versions ON batch_id IS NULL OR batch_id <= after_batch
    WINDOW visit AS (PARTITION BY after_batch, {sql.KEY_COLUMNS})
    QUALIFY batch_id IS NOT DISTINCT FROM max(batch_id) OVER visit)
SELECT after_batch, {sql.MONTH_START} AS mes, sum(worth)::DECIMAL(28, 2) AS receita_total
FROM current GROUP BY ALL"""


def recode_stored_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode stored insurers and procedures; return each visit with its removed duplicate count."""
    store = create_populated_store(spark, data_dir)
    removed_counts = recode_store(
        store, load_standard_recodings(spark, data_dir), new_reports(spark), CLOCK
    )
    return store.read().join(removed_counts, "id", "left").fillna(0, ["removed_rows"])


RECODE_STORED_VISITS_SQL = f"""
WITH {sql.INSURER_MAPPING_CTES},
recoded AS (
    SELECT * REPLACE (if(length(target) <= 50, target, operadora) AS operadora,
            {sql.RECODED_PROCEDURE} AS procedimento),
        [s.operadora, s.procedimento] AS old_labels, load_date AS written
    FROM stored_visits s LEFT JOIN targets ON lower({sql.trim("operadora")}) = spelling)
SELECT id, {sql.VISIT},
    if([operadora, procedimento] IS DISTINCT FROM old_labels, {sql.NOW}, written) AS load_date,
    count(*) OVER (PARTITION BY {sql.KEY_COLUMNS}) - 1 AS removed_rows
FROM recoded
QUALIFY row_number() OVER (PARTITION BY {sql.KEY_COLUMNS} ORDER BY written DESC, id DESC) = 1"""


def append_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load log after appending one entry per staged batch."""
    staged = read_table(spark, data_dir, "staged_visits")
    load_log = LoadLog(spark, new_scratch_path(spark, "load-log"))
    _, entries = run_concurrently(
        spark,
        lambda: load_log.adopt(read_table(spark, data_dir, "load_log")),
        lambda: build_batch_entries(staged, validation.validate_batches(staged)),
    )
    load_log.append(entries, CLOCK)
    return load_log.read()


APPEND_LOAD_LOG_SQL = f"""
WITH {sql.BATCH_CTES}
SELECT * FROM load_log
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM load_log) + row_number() OVER (ORDER BY batch_id),
    {sql.NOW}, batch_rows, if(valid, batch_rows, 0), round(p90, 2)::DECIMAL(18, 2),
    'batch ' || batch_id || if(valid, ' ok', ' rejected')
FROM batches LEFT JOIN (SELECT batch_id, {sql.percentile_90()} AS p90 FROM accepted GROUP BY batch_id)
    USING (batch_id)"""


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unique key violations that appending each staged batch would cause."""
    return validation.find_key_violations(*_read_staged_and_stored(spark, data_dir))


CHECK_UNIQUE_KEY_SQL = f"""
SELECT k.*, s.id AS stored_id
FROM (SELECT batch_id, {sql.KEY_COLUMNS}, count(*) AS batch_rows FROM staged_visits GROUP BY ALL) k
LEFT JOIN stored_visits s ON {sql.key_join_condition("k", "s")}
WHERE batch_rows > 1 OR s.id IS NOT NULL"""


def join_merge_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge of all staged rows, classifying visits as insert, update or untouched."""
    return merge.preview_merge(*_read_staged_and_stored(spark, data_dir))


JOIN_MERGE_MATCH_SQL = f"""
SELECT {sql.apply_to_columns(lambda column: f"coalesce(g.{column}, s.{column})", sql.KEY_COLUMNS)},
    CASE WHEN s.id IS NULL THEN 'insert' WHEN batch_id IS NULL THEN 'untouched'
        ELSE 'update' END AS merge_action,
    s.id AS stored_id, count(batch_id) AS staged_rows,
    bool_or(g.held IS DISTINCT FROM s.held) FILTER (WHERE s.id + batch_id IS NOT NULL) AS changed
FROM (SELECT *, ({sql.VALUE_COLUMNS}) AS held FROM staged_visits) g
FULL JOIN (SELECT *, ({sql.VALUE_COLUMNS}) AS held FROM stored_visits) s ON {sql.key_join_condition("g", "s")}
GROUP BY ALL"""


def incremental_monthly_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updated totals for the months affected by each accepted batch."""
    monthly_totals = MonthlyTotalsTable(
        create_populated_store(spark, data_dir), new_scratch_path(spark, "monthly")
    )
    return monthly_totals.upsert(read_table(spark, data_dir, "staged_visits"), CLOCK)


INCREMENTAL_MONTHLY_VIEW_SQL = f"""
WITH {_EFFECTS}
SELECT batch_id, mes, (sum(sum(added)) OVER so_far)::BIGINT AS row_count,
    (sum(sum(change)) OVER so_far)::DECIMAL(28, 2) AS receita_total,
    sum(change)::DECIMAL(28, 2) AS receita_change
FROM effects GROUP BY batch_id, mes
WINDOW so_far AS (PARTITION BY mes ORDER BY batch_id NULLS FIRST) QUALIFY batch_id IS NOT NULL"""


def upsert_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 visit history that the staged upserts would produce."""
    staged, stored = _read_staged_and_stored(spark, data_dir)
    accepted = validation.filter_accepted_rows(
        staged, validation.validate_batches(staged)
    )
    history = VersionedTable(spark, new_scratch_path(spark, "history"))
    history.replace(merge.build_version_history(stored, accepted))
    return history.read()


UPSERT_CHANGE_HISTORY_SQL = f"""
WITH {sql.BATCH_CTES},
versions AS (
    FROM (FROM stored_visits UNION ALL BY NAME FROM accepted)
    QUALIFY ({sql.VALUE_COLUMNS}) IS DISTINCT FROM
        lag(({sql.VALUE_COLUMNS})) OVER (PARTITION BY {sql.KEY_COLUMNS} ORDER BY batch_id NULLS FIRST, id))
SELECT {sql.VISIT}, (row_number() OVER visit)::INT AS version_no, batch_id AS from_batch,
    lead(batch_id) OVER visit AS to_batch
FROM versions WINDOW visit AS (PARTITION BY {sql.KEY_COLUMNS} ORDER BY batch_id NULLS FIRST, id)"""
