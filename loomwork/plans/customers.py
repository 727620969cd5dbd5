"""Customer and employee change feeds: cleaning, history, current tables, merges.

``customer_cdc`` is a change feed keyed by ``customer_id`` with operation
NEW / UPDATE / DELETE and sequence ``timestamp`` (epoch seconds).  Changes
can arrive in a later file than their sequence, files can be replayed, and
deletes carry NULL attributes.  Every job orders a key's changes by the
sequence, never by arrival.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomwork.functions.columns import CUSTOMER_EMAIL, epoch_seconds, rule_holds
from loomwork.operators import cdc
from loomwork.operators import governance as G
from loomwork.operators import quality as Q
from loomwork.operators.fuzzy import best_matches
from loomwork.session import work_dir
from loomwork.sources.files import load_checked_files
from loomwork.sources.tables import table

ATTRS = ["name", "email", "address", "city", "state", "zip_code"]
KEY = "customer_id"
SEQ = "timestamp"

RAW_CUSTOMER_SCHEMA = (
    "customer_id bigint, name string, email string, address string, city string, state string, "
    "zip_code string, operation string, timestamp bigint, source_file string, file_modified timestamp"
)

# Split point between the loaded customer table and later changes merged into it.
MERGE_CUTOFF = "2022-04-01 00:00:00"


def _is_delete():
    return F.col("operation") == "DELETE"


def customer_rules() -> list[Q.Rule]:
    """Validation of customer changes (NULL counts as broken)."""
    not_delete = F.coalesce(F.col("operation") != "DELETE", F.lit(True))
    return [
        Q.Rule("valid_id", F.col(KEY).isNotNull(), Q.FAIL),
        Q.Rule("valid_operation", F.col("operation").isNotNull(), Q.DROP),
        Q.Rule("valid_name", ~(F.col("name").isNull() & not_delete), Q.WARN),
        Q.Rule(
            "valid_address",
            ~((F.col("address").isNull() | F.col("city").isNull() | F.col("state").isNull()
               | F.col("zip_code").isNull()) & not_delete),
            Q.WARN,
        ),
        Q.Rule("valid_email", _is_delete() | F.col("email").rlike(CUSTOMER_EMAIL), Q.DROP),
    ]


def clean_changes(changes: DataFrame) -> DataFrame:
    """Drop NULL operations and non-delete rows whose email breaks the rule."""
    keep = rule_holds(F.col("operation").isNotNull()) & rule_holds(
        _is_delete() | F.col("email").rlike(CUSTOMER_EMAIL)
    )
    return changes.filter(keep)


def collapsed(changes: DataFrame) -> DataFrame:
    """One clean change per (customer_id, timestamp), with its time as a timestamp."""
    one = cdc.collapse_changes(changes, [KEY], SEQ, ["operation", *ATTRS])
    return one.withColumn("timestamp_datetime", epoch_seconds(SEQ))


def history(changes: DataFrame) -> DataFrame:
    """Type 2 history of already-clean changes."""
    one = collapsed(changes)
    h = cdc.scd2_apply(one, [KEY], "timestamp_datetime", ATTRS, _is_delete())
    return h.select(KEY, *ATTRS, F.col("__START_AT").alias("timestamp_datetime"), "__START_AT", "__END_AT")


def _current(changes: DataFrame) -> DataFrame:
    """Type 1 state of clean changes: latest per key unless it deletes."""
    s = cdc.scd1_apply(changes, [KEY], SEQ, ["operation", *ATTRS], _is_delete())
    return s.select(KEY, *ATTRS, epoch_seconds(SEQ).alias("timestamp_datetime"))


def _cdc(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "customer_cdc")


# --------------------------------------------------------------------------
# Pipeline: JSON drops to bronze, cleaned changes and history


def run_customers_pipeline(spark: SparkSession, landing: str, root: str) -> dict:
    """Load new change files to bronze, keep their clean rows in silver, and rebuild the history.

    Only new rows are checked.  A NULL customer_id among them leaves all tables as they were.
    """
    counts = load_checked_files(
        spark, landing, "json", RAW_CUSTOMER_SCHEMA, root, lambda raw: raw.drop("processing_time"), customer_rules()
    )
    cleaned_path, history_path = os.path.join(root, "silver"), os.path.join(root, "history")
    history(spark.read.parquet(cleaned_path)).write.mode("overwrite").parquet(history_path)
    return {
        "bronze": os.path.join(root, "bronze"),
        "cleaned": cleaned_path,
        "history": history_path,
        "rows_added": counts["__rows"],
        "warned_name": counts["valid_name"],
        "warned_address": counts["valid_address"],
        "dropped_operation": counts["valid_operation"],
        "dropped_email": counts["valid_email"],
    }


# --------------------------------------------------------------------------
# Jobs over the change table


def customers_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 history built directly from the change table."""
    changes = Q.expect_fail(_cdc(spark, data_dir), [Q.Rule("valid_id", F.col(KEY).isNotNull())])
    return history(clean_changes(changes))


def customers_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open history versions: every live customer, stamped with the run time."""
    h = customers_history(spark, data_dir)
    return cdc.scd2_current(h).select(
        KEY, *ATTRS, "timestamp_datetime", "__START_AT", F.current_timestamp().alias("updated_at")
    )


def customers_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose latest version is closed: their last change was a delete."""
    h = customers_history(spark, data_dir)
    latest = h.groupBy(KEY).agg(F.max(F.struct("__START_AT", "name", "email", "__END_AT")).alias("__v"))
    return latest.filter(F.col("__v.__END_AT").isNotNull()).select(
        KEY, F.col("__v.name").alias("name"), F.col("__v.email").alias("email"),
        F.col("__v.__START_AT").alias("__START_AT"), F.col("__v.__END_AT").alias("deleted_at"),
    )


def customers_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per customer; a final delete removes the key."""
    changes = Q.expect_fail(_cdc(spark, data_dir), [Q.Rule("valid_id", F.col(KEY).isNotNull())])
    return _current(clean_changes(changes))


def customer_state_as_of(spark: SparkSession, data_dir: str, point: str = "2022-03-31 23:59:59",
                         root: str | None = None) -> DataFrame:
    """The customer table as it stood at ``point``, restored as a new table."""
    root = root or work_dir(spark, "customer_state_as_of")
    changes = clean_changes(_cdc(spark, data_dir))
    state = _current(changes.filter(epoch_seconds(SEQ) <= F.lit(point).cast("timestamp")))
    path = os.path.join(root, "restored")
    state.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def customer_changes_between(spark: SparkSession, data_dir: str, v1: str = "2022-02-28 23:59:59",
                             v2: str = "2022-04-30 23:59:59") -> DataFrame:
    """Customers inserted, updated or deleted between two points of the history."""
    changes = clean_changes(_cdc(spark, data_dir))

    def at(point: str) -> DataFrame:
        return _current(changes.filter(epoch_seconds(SEQ) <= F.lit(point).cast("timestamp")))

    return cdc.changes_between(at(v1), at(v2), [KEY], ATTRS)


def customer_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each load (file) of the change feed: version number and rows per operation.

    Versions are numbered over the file list, one small row per file.
    """
    raw = _cdc(spark, data_dir)
    files = raw.groupBy("source_file").agg(F.max("file_modified").alias("file_modified"))
    versions = files.withColumn(
        "version", F.row_number().over(Window.orderBy("file_modified", "source_file")).cast("bigint")
    )
    counts = raw.groupBy("source_file", "operation").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.join(versions, "source_file").select(
        "version", "source_file", "file_modified", "operation", "row_count"
    )


def _merge_sides(spark: SparkSession, data_dir: str, source_deletes: bool) -> tuple[DataFrame, DataFrame]:
    changes = clean_changes(_cdc(spark, data_dir))
    early = F.col("file_modified") < F.lit(MERGE_CUTOFF).cast("timestamp")
    target = _current(changes.filter(early))
    later = changes.filter(~early)
    if not source_deletes:
        later = later.filter(~_is_delete())
    src = cdc.collapse_changes(later, [KEY], SEQ, ["operation", *ATTRS])
    latest = src.groupBy(KEY).agg(F.max(F.struct(SEQ, "operation", *ATTRS)).alias("__w"))
    source = latest.select(
        KEY, *[F.col(f"__w.{c}").alias(c) for c in ATTRS], epoch_seconds(F.col(f"__w.{SEQ}")).alias("timestamp_datetime"),
        F.col("__w.operation").alias("operation"),
    )
    return target, source


def _customer_clauses() -> list[cdc.Clause]:
    updates = {c: F.col(f"s.{c}") for c in [*ATTRS, "timestamp_datetime"]}
    return [
        cdc.Clause("update", F.col("s.operation") == "UPDATE", updates),
        cdc.Clause("delete", F.col("s.operation") == "DELETE"),
        cdc.Clause("keep"),
        cdc.Clause("insert", F.col("s.operation") != "DELETE"),
    ]


def customer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later changes merged into the customer table: update, delete, else insert."""
    target, source = _merge_sides(spark, data_dir, source_deletes=True)
    return cdc.merge(target, source, [KEY], _customer_clauses())


def customer_merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the customer merge updated, deleted and inserted."""
    target, source = _merge_sides(spark, data_dir, source_deletes=True)
    return cdc.merge_metrics(target, source, [KEY], _customer_clauses())


def customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later customer records replace matching keys; the rest are inserted."""
    target, source = _merge_sides(spark, data_dir, source_deletes=False)
    return cdc.upsert(target, source.drop("operation"), [KEY])


def customer_change_quarantine(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every change row with the rules it breaks; valid and quarantined rows
    are written to separate tables and returned together."""
    root = root or work_dir(spark, "customer_change_quarantine")
    not_delete = F.coalesce(F.col("operation") != "DELETE", F.lit(True))
    rules = [
        Q.Rule("valid_id", F.col(KEY).isNotNull()),
        Q.Rule("valid_operation", F.col("operation").isNotNull()),
        Q.Rule("valid_name", F.col("name").isNotNull() | ~not_delete),
        Q.Rule(
            "valid_address",
            (F.col("address").isNotNull() & F.col("city").isNotNull() & F.col("state").isNotNull()
             & F.col("zip_code").isNotNull()) | ~not_delete,
        ),
        Q.Rule("valid_email", _is_delete() | F.col("email").rlike(CUSTOMER_EMAIL)),
    ]
    valid, bad = Q.quarantine(_cdc(spark, data_dir), rules)
    valid.write.mode("overwrite").parquet(os.path.join(root, "valid"))
    bad.write.mode("overwrite").parquet(os.path.join(root, "quarantine"))
    return spark.read.parquet(os.path.join(root, "valid")).unionByName(
        spark.read.parquet(os.path.join(root, "quarantine"))
    )


def customer_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense surrogate keys 1, 2, ... in customer_id order, with first-seen time."""
    ids = (
        _cdc(spark, data_dir)
        .filter(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(epoch_seconds(F.min(SEQ)).alias("first_seen"))
    )
    keyed = cdc.assign_dense_keys(ids, KEY, "customer_sk")
    return keyed.select(KEY, "customer_sk", "first_seen")


def customer_secure_view(spark: SparkSession, data_dir: str, groups: frozenset = frozenset({"internal_users"})
                         ) -> DataFrame:
    """Current customers as a viewer in ``groups`` sees them: row filter plus masks."""
    current = customers_scd1_clean(spark, data_dir)
    policy = {"internal_users": F.col("state").isin("CA", "TX", "NY")}
    masks = {
        "email": [
            ("data_protection_team", F.col("email")),
            ("internal_users", G.partial_email("email", 2)),
            (None, F.lit("***@***")),
        ],
        "zip_code": [(None, G.keep_prefix("zip_code", 3, "XX"))],
    }
    visible = G.filter_by_policy(current, policy, set(groups))
    return G.mask_columns(visible, masks, set(groups)).select(KEY, "name", "email", "city", "state", "zip_code")


def customers_scd1_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers from clean changes, without the NULL-key check."""
    return _current(clean_changes(_cdc(spark, data_dir)))


def customer_people_fuzzy_match(spark: SparkSession, data_dir: str, cutoff: float = 90.0) -> DataFrame:
    """Each current customer's most similar person name in the same city."""
    changes = _cdc(spark, data_dir).filter(F.col("operation").isNotNull() & F.col(KEY).isNotNull())
    latest = changes.groupBy(KEY).agg(F.max(F.struct(SEQ, "operation", "name", "city")).alias("__w"))
    customers = latest.filter(F.col("__w.operation") != "DELETE").select(
        KEY, F.col("__w.name").alias("name"), F.col("__w.city").alias("city")
    )
    people = table(spark, data_dir, "people").select("id", "name", "city")
    best = best_matches(customers, people, KEY, "id", "name", "name", "city", cutoff)
    return (
        best.join(customers.select(KEY, F.col("name").alias("customer_name")), KEY)
        .join(people.select(F.col("id"), F.col("name").alias("person_name")), "id")
        .select(KEY, "customer_name", F.col("id").alias("person_id"), "person_name", "similarity")
    )


# --------------------------------------------------------------------------
# Employees: three loads, type 1


EMP_ATTRS = ["FirstName", "Country", "Department", "Salary", "HireDate"]


def employees_scd1(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Apply the employee loads in order, keeping the current table after each.

    Each load's cleaned rows are written as a table, and a metrics table
    records per load the rows read, rows dropped for a NULL EmployeeID and
    rows warned for a country other than US or GR.

    The state keeps deletes as tombstones with their ProcessDate, so a change
    that arrives in a later load but is sequenced earlier can never revive a
    deleted employee; the published table leaves tombstones out.
    """
    root = root or work_dir(spark, "employees_scd1")
    raw = table(spark, data_dir, "employee_cdc").withColumn(
        "__load", F.regexp_extract("source_file", r"^([^-]*)", 1)
    )
    rules = [
        Q.Rule("valid_id", F.col("EmployeeID").isNotNull(), Q.DROP),
        Q.Rule("valid_country", F.upper("Country").isin("US", "GR"), Q.WARN),
    ]
    loads = [r[0] for r in raw.select("__load").distinct().orderBy("__load").collect()]
    state_path = None
    metrics = []
    for i, load in enumerate(loads):
        batch = raw.filter(F.col("__load") == load).withColumn("Country", F.upper("Country"))
        cleaned, counts = Q.apply_expectations(batch, rules)
        metrics.append((load, counts["__rows"], counts["valid_id"], counts["valid_country"]))
        cleaned_path = os.path.join(root, "cleaned", f"load={load}")
        cleaned.drop("__load").write.mode("overwrite").parquet(cleaned_path)
        incoming = spark.read.parquet(cleaned_path).select("EmployeeID", "ProcessDate", "Operation", *EMP_ATTRS)
        if state_path is not None:
            incoming = spark.read.parquet(state_path).unionByName(incoming)
        best = incoming.groupBy("EmployeeID").agg(
            F.max(F.struct("ProcessDate", "Operation", *EMP_ATTRS)).alias("__w")
        )
        state = best.select(
            "EmployeeID", F.col("__w.ProcessDate").alias("ProcessDate"), F.col("__w.Operation").alias("Operation"),
            *[F.col(f"__w.{c}").alias(c) for c in EMP_ATTRS],
        )
        state_path = os.path.join(root, f"state_{i:04d}")
        state.write.mode("overwrite").parquet(state_path)
        current = spark.read.parquet(state_path).filter(~rule_holds(F.col("Operation") == "delete"))
        current.drop("Operation").write.mode("overwrite").parquet(os.path.join(root, f"current_{i:04d}"))
    spark.createDataFrame(
        metrics, "load string, rows bigint, dropped_null_id bigint, warned_country bigint"
    ).write.mode("overwrite").parquet(os.path.join(root, "load_metrics"))
    out = spark.read.parquet(os.path.join(root, f"current_{len(loads) - 1:04d}"))
    return out.select("EmployeeID", *EMP_ATTRS, "ProcessDate")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.  Differing rows tied on key and
# sequence resolve the same way as the jobs: greatest (operation, attributes).

_TIE = ", ".join(f"{c} DESC NULLS LAST" for c in ["operation", *ATTRS])

_CLEAN = f"""
clean AS (SELECT * FROM customer_cdc WHERE operation IS NOT NULL
          AND (operation = 'DELETE' OR regexp_matches(email, '{CUSTOMER_EMAIL}')))"""

_ONE = f"""
one AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (
          PARTITION BY customer_id, timestamp ORDER BY {_TIE}) AS rn FROM clean) WHERE rn = 1)"""

_HIST = f"""
h AS (SELECT *, lead(timestamp) OVER (PARTITION BY customer_id ORDER BY timestamp) AS nxt FROM one)"""

CUSTOMERS_HISTORY_SQL = f"""
WITH {_CLEAN}, {_ONE}, {_HIST}
SELECT customer_id, name, email, address, city, state, zip_code, to_timestamp(timestamp) AS timestamp_datetime,
       to_timestamp(timestamp) AS __START_AT, to_timestamp(nxt) AS __END_AT
FROM h WHERE operation <> 'DELETE'
"""

CUSTOMERS_DELETED_SQL = f"""
WITH {_CLEAN}, {_ONE}, {_HIST},
v AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY timestamp DESC) AS rn
      FROM h WHERE operation <> 'DELETE')
SELECT customer_id, name, email, to_timestamp(timestamp) AS __START_AT, to_timestamp(nxt) AS deleted_at
FROM v WHERE rn = 1 AND nxt IS NOT NULL
"""


def _latest_sql(where: str = "TRUE", source: str = "clean") -> str:
    return f"""
SELECT customer_id, name, email, address, city, state, zip_code, to_timestamp(timestamp) AS timestamp_datetime,
       operation
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY timestamp DESC, {_TIE}) AS rn
      FROM {source} WHERE {where}) WHERE rn = 1"""


CUSTOMERS_SCD1_SQL = f"""
WITH {_CLEAN}
SELECT * EXCLUDE (operation) FROM ({_latest_sql()}) WHERE operation <> 'DELETE'
"""

CUSTOMER_STATE_AS_OF_SQL = f"""
WITH {_CLEAN}
SELECT * EXCLUDE (operation) FROM ({_latest_sql("to_timestamp(timestamp) <= TIMESTAMPTZ '2022-03-31 23:59:59+00'")})
WHERE operation <> 'DELETE'
"""

CUSTOMER_CHANGES_BETWEEN_SQL = f"""
WITH {_CLEAN},
a AS (SELECT *, true AS present FROM ({_latest_sql("to_timestamp(timestamp) <= TIMESTAMPTZ '2022-02-28 23:59:59+00'")})
      WHERE operation <> 'DELETE'),
b AS (SELECT *, true AS present FROM ({_latest_sql("to_timestamp(timestamp) <= TIMESTAMPTZ '2022-04-30 23:59:59+00'")})
      WHERE operation <> 'DELETE')
SELECT CASE WHEN b.present THEN b.customer_id ELSE a.customer_id END AS customer_id,
  CASE WHEN a.present IS NULL THEN 'insert' WHEN b.present IS NULL THEN 'delete' ELSE 'update' END AS change_type,
  {", ".join(f"CASE WHEN b.present THEN b.{c} ELSE a.{c} END AS {c}" for c in ATTRS)}
FROM a FULL JOIN b ON a.customer_id IS NOT DISTINCT FROM b.customer_id
WHERE a.present IS NULL OR b.present IS NULL
   OR {" OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in ATTRS)}
"""

CUSTOMER_HISTORY_SUMMARY_SQL = """
WITH f AS (SELECT source_file, max(file_modified) AS file_modified FROM customer_cdc GROUP BY 1),
v AS (SELECT *, row_number() OVER (ORDER BY file_modified, source_file) AS version FROM f)
SELECT v.version, c.source_file, v.file_modified, c.operation, count(*) AS row_count
FROM customer_cdc c JOIN v USING (source_file)
GROUP BY v.version, c.source_file, v.file_modified, c.operation
"""

_SIDES = f"""
{_CLEAN},
t AS (SELECT * EXCLUDE (operation) FROM ({_latest_sql("file_modified < TIMESTAMPTZ '2022-04-01 00:00:00+00'")})
      WHERE operation <> 'DELETE'),
s AS ({_latest_sql("file_modified >= TIMESTAMPTZ '2022-04-01 00:00:00+00'")})"""

CUSTOMER_MERGE_SQL = f"""
WITH {_SIDES}
SELECT t.* FROM t LEFT JOIN s USING (customer_id)
WHERE s.customer_id IS NULL OR s.operation NOT IN ('UPDATE', 'DELETE')
UNION ALL
SELECT s.* EXCLUDE (operation) FROM s JOIN t USING (customer_id) WHERE s.operation = 'UPDATE'
UNION ALL
SELECT s.* EXCLUDE (operation) FROM s ANTI JOIN t USING (customer_id) WHERE s.operation <> 'DELETE'
"""

CUSTOMER_MERGE_METRICS_SQL = f"""
WITH {_SIDES},
m AS (SELECT
  count(*) FILTER (WHERE t.customer_id IS NOT NULL AND s.operation = 'UPDATE') AS u,
  count(*) FILTER (WHERE t.customer_id IS NOT NULL AND s.operation = 'DELETE') AS d,
  count(*) FILTER (WHERE t.customer_id IS NULL AND s.operation <> 'DELETE') AS i
  FROM s LEFT JOIN t USING (customer_id))
SELECT u + d + i AS num_affected_rows, u AS num_updated_rows, d AS num_deleted_rows, i AS num_inserted_rows FROM m
"""

CUSTOMER_UPSERT_SQL = f"""
WITH {_CLEAN},
t AS (SELECT * EXCLUDE (operation) FROM ({_latest_sql("file_modified < TIMESTAMPTZ '2022-04-01 00:00:00+00'")})
      WHERE operation <> 'DELETE'),
s AS (SELECT * EXCLUDE (operation) FROM ({_latest_sql(
    "file_modified >= TIMESTAMPTZ '2022-04-01 00:00:00+00' AND operation <> 'DELETE'")}))
SELECT * FROM t ANTI JOIN s USING (customer_id)
UNION ALL SELECT * FROM s
"""

CUSTOMER_CHANGE_QUARANTINE_SQL = f"""
WITH r AS (SELECT *, list_filter([
    CASE WHEN customer_id IS NULL THEN 'valid_id' END,
    CASE WHEN operation IS NULL THEN 'valid_operation' END,
    CASE WHEN NOT coalesce(name IS NOT NULL OR operation = 'DELETE', false) THEN 'valid_name' END,
    CASE WHEN NOT coalesce((address IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
                           AND zip_code IS NOT NULL) OR operation = 'DELETE', false) THEN 'valid_address' END,
    CASE WHEN NOT coalesce(operation = 'DELETE' OR regexp_matches(email, '{CUSTOMER_EMAIL}'), false)
         THEN 'valid_email' END], lambda x: x IS NOT NULL) AS failed_rules FROM customer_cdc)
SELECT *, len(failed_rules) = 0 AS is_valid FROM r
"""

CUSTOMER_SURROGATE_KEYS_SQL = """
SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS customer_sk, to_timestamp(min(timestamp)) AS first_seen
FROM customer_cdc WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_SECURE_VIEW_SQL = f"""
WITH {_CLEAN},
cur AS (SELECT * FROM ({_latest_sql()}) WHERE operation <> 'DELETE')
SELECT customer_id, name,
       substring(email, 1, 2) || '***@' || coalesce(regexp_extract(email, '^[^@]*@(.*)$', 1), '') AS email,
       city, state, substring(zip_code, 1, 3) || 'XX' AS zip_code
FROM cur WHERE state IN ('CA', 'TX', 'NY')
"""

CUSTOMER_PEOPLE_FUZZY_MATCH_SQL = f"""
WITH c AS (SELECT customer_id, name, city, operation FROM (
             SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY timestamp DESC, operation DESC NULLS LAST,
                                          name DESC NULLS LAST, city DESC NULLS LAST) AS rn
             FROM customer_cdc WHERE operation IS NOT NULL AND customer_id IS NOT NULL) WHERE rn = 1
           AND operation <> 'DELETE'),
p AS (SELECT c.customer_id, c.name AS customer_name, p.id AS person_id, p.name AS person_name,
        CASE WHEN greatest(length(lower(trim(c.name))), length(lower(trim(p.name)))) = 0 THEN 100.0
             ELSE 100.0 * (1 - levenshtein(lower(trim(c.name)), lower(trim(p.name)))
                  / greatest(length(lower(trim(c.name))), length(lower(trim(p.name))))) END AS similarity
      FROM c JOIN people p ON c.city = p.city),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY similarity DESC, person_id) AS rn
      FROM p WHERE similarity >= 90)
SELECT customer_id, customer_name, person_id, person_name, similarity FROM r WHERE rn = 1
"""

EMPLOYEES_SCD1_SQL = """
WITH c AS (SELECT EmployeeID, FirstName, upper(Country) AS Country, Department, Salary, HireDate, Operation,
                  ProcessDate FROM employee_cdc WHERE EmployeeID IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY EmployeeID ORDER BY ProcessDate DESC, Operation DESC NULLS LAST,
        FirstName DESC NULLS LAST, Country DESC NULLS LAST, Department DESC NULLS LAST, Salary DESC NULLS LAST,
        HireDate DESC NULLS LAST) AS rn FROM c)
SELECT EmployeeID, FirstName, Country, Department, Salary, HireDate, ProcessDate FROM r
WHERE rn = 1 AND Operation IS DISTINCT FROM 'delete'
"""
