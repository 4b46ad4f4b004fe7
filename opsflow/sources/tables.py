"""Declared schemas of the operational tables and a typed Parquet reader.

Reading with a declared schema (instead of inferring one) keeps column types stable from run to run and lets
the scan prune columns and push filters. :func:`read_table` fails when the stored file lacks a declared
column or stores it with another type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _I, _B, _D = T.LongType(), T.StringType(), T.IntegerType(), T.BooleanType(), T.DoubleType()
_NTZ, _TS, _MONEY = T.TimestampNTZType(), T.TimestampType(), T.DecimalType(18, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


LEDGER = _schema(
    ("id", _L), ("cpr_trx_subscriber_id", _L), ("adm_mst_site_id", _L), ("wsc_trx_payment_id", _L),
    ("vou_trx_wibo_voucher_id", _L), ("amount", _MONEY), ("end_balance", _MONEY), ("trn_date", _NTZ),
    ("date_created", _NTZ), ("date_modified", _NTZ), ("payment_method", _S), ("saldo_type", _S),
    ("invoice_number", _S), ("trn_code", _S), ("trn_no", _S), ("kd_db_kr", _S), ("description", _S),
    ("created_by", _S), ("modified_by", _S), ("remarks", _S), ("currency", _S), ("reff_number", _S),
    ("acc_payment_gateway", _S),
)
PAYMENTS = _schema(
    ("id", _L), ("payment_date", _NTZ), ("subscriber_id", _L), ("amount", _MONEY), ("channel", _S),
    ("status", _S), ("gateway_ref", _S), ("date_created", _NTZ),
)
ACCESS_LOG = _schema(
    ("id", _L), ("adm_mst_user_id", _L), ("cpr_trx_subscriber_id", _L), ("date_created", _NTZ),
    ("ip_address", _S), ("useragent", _S), ("browser_type", _S), ("browser_version", _S), ("os_type", _S),
    ("os_version", _S), ("app_type", _S), ("remarks", _S), ("created_by", _S), ("url", _S), ("sapi_name", _S),
    ("emp_id", _S), ("accessed_from", _S),
)
SYNC_CURSORS = _schema(
    ("id", _I), ("database_name", _S), ("table_name", _S), ("is_exists_id", _B), ("max_id", _L),
    ("column_identifier", _S), ("values", _NTZ), ("list_of_column", _S), ("last_sync_at", _NTZ),
)
SESSIONS = _schema(
    ("server", _S), ("snapshot_ts", _NTZ), ("id", _L), ("user_name", _S), ("host", _S), ("db", _S),
    ("command", _S), ("time_s", _L), ("state", _S), ("query_id", _L), ("progress", _D), ("info", _S),
)
HOST_OUTPUT = _schema(
    ("conn_id", _S), ("address", _S), ("snapshot_ts", _NTZ), ("command", _S), ("line_no", _I), ("line", _S),
    ("encoding", _S),
)
WALLET_LEDGER = _schema(
    ("id", _L), ("subscriber_id", _L), ("posted_at", _NTZ), ("kd_db_kr", _S), ("amount", _MONEY),
    ("end_balance", _MONEY), ("gateway_ref", _S),
)
PROBES = _schema(("db", _S), ("probe_ts", _NTZ), ("ip", _S), ("errno", _I), ("error", _S))
WORKFLOWS = _schema(
    ("dag_id", _S), ("is_paused", _B), ("is_active", _B), ("last_parsed_time", _TS), ("fileloc", _S),
    ("owners", _S), ("tags", T.ArrayType(_S)),
)
DAG_RUNS = _schema(
    ("id", _L), ("dag_id", _S), ("run_id", _S), ("execution_date", _TS), ("start_date", _TS), ("end_date", _TS),
    ("state", _S), ("external_trigger", _B),
)
FILE_INVENTORY = _schema(("host", _S), ("path", _S), ("is_dir", _B), ("size", _L), ("mtime", _NTZ))
DATASET = _schema(("platform", _S), ("name", _S), ("env", _S), ("platform_instance", _S), ("urn", _S))
JOB_LINEAGE = _schema(
    ("job", _S), ("declared_at", _NTZ), ("inlets", T.ArrayType(DATASET)), ("outlets", T.ArrayType(DATASET)),
)
FEED_RESPONSES = _schema(("response_id", _L), ("fetched_at", _NTZ), ("feed", _S), ("body", _S))

SCHEMAS: dict[str, T.StructType] = {
    "ledger": LEDGER,
    "payments": PAYMENTS,
    "access_log": ACCESS_LOG,
    "sync_cursors": SYNC_CURSORS,
    "sessions": SESSIONS,
    "host_output": HOST_OUTPUT,
    "probes": PROBES,
    "workflows": WORKFLOWS,
    "dag_runs": DAG_RUNS,
    "wallet_ledger": WALLET_LEDGER,
    "file_inventory": FILE_INVENTORY,
    "job_lineage": JOB_LINEAGE,
    "feed_responses": FEED_RESPONSES,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan ``<base_dir>/<name>.parquet`` with its declared schema.

    The stored schema is checked against the declared one by name and type first (a footer read, no data scan),
    so a renamed, missing or retyped column fails the job instead of reading as nulls.
    """
    schema = schema or SCHEMAS[name]
    path = table_path(base_dir, name)
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    for field in schema.fields:
        if field.name not in stored:
            raise ValueError(f"{path}: column {field.name} is missing")
        if stored[field.name] != field.dataType:
            raise ValueError(f"{path}: column {field.name} is {stored[field.name]}, expected {field.dataType}")
    return spark.read.schema(schema).parquet(path)
