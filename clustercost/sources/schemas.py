"""Explicit schemas, as column names mapped to SQL types. Readers never use schema inference."""

Schema = dict[str, str]

LOG_LINE = {"line_id": "bigint", "cluster_name": "string", "log_date": "date"}
# Record time, record type, job id and attributes.
LOG_FIELDS = {"col0": "string", "col1": "string", "col2": "string", "col3": "string"}
TORQUE_LOG = LOG_LINE | LOG_FIELDS
SGE_LOG = LOG_LINE | {"raw_line": "string"}

SACCT_FIELDS = {
    "jobid": "string",
    "elapsed": "string",
    "ncpus": "bigint",
    "job_state": "string",
    "user_name": "string",
    "partition_name": "string",
    "elapsedraw": "bigint",
}
SLURM_SACCT = {
    "line_id": "bigint",
    "cluster_name": "string",
    "export_date": "date",
} | SACCT_FIELDS

DATE_PARTITIONS = ("log_year", "log_month", "log_day")
JOBS = {
    "id": "bigint",
    "cluster_name": "string",
    "source_job_id": "string",
    "job_status": "string",
    "log_year": "int",
    "log_month": "int",
    "log_day": "int",
    "log_hour": "int",
    "user_name": "string",
    "group_name": "string",
    "owner_name": "string",
    "job_name": "string",
    "queue": "string",
    "exit_status": "int",
    "node_ct": "int",
    "num_cpus": "int",
    "num_gpus": "int",
    "gpu_type": "string",
    "num_cores": "bigint",
    "mem_gb": "bigint",
    "walltime_secs": "bigint",
    "cpu_time": "bigint",
    "walltime_hrs": "float",
    "cpu_time_hrs": "float",
    "created_time": "bigint",
    "queued_time": "bigint",
    "start_time": "bigint",
    "end_time": "bigint",
}
NORMALIZED_JOBS = {"line_id": "bigint"} | JOBS
JOB_HISTORY = JOBS | {"account": "string", "depend": "string"}

PRICE_LIST = {"entry_id": "bigint", "product_json": "string"}
SPOT_QUOTES = {
    "instancetype": "string",
    "availabilityzone": "string",
    "productdescription": "string",
    "spotprice": "string",
    "quoted_at": "timestamp",
}
CLOUD_REGIONS = {"region_code": "string", "location_name": "string"}
CLOUD_ZONES = {"zone_name": "string", "region_code": "string"}

OFFER_TERMS = {
    "instancetype": "string",
    "vcpu": "bigint",
    "memory": "bigint",
    "gpu": "bigint",
    "ondemandprice": "double",
    "spotprice": "double",
    "discount": "bigint",
}
OFFERS = {"offer_id": "bigint", "region_code": "string"} | OFFER_TERMS
PRICE_SHEET = dict(sorted(OFFER_TERMS.items()))

# ``etime`` and ``rank`` are declared for readers that expect them, and are always null.
ESTIMATE = JOBS | OFFER_TERMS | {"job_cost": "float", "etime": "bigint", "rank": "int"}

TABLES = {
    "torque_log": TORQUE_LOG,
    "sge_log": SGE_LOG,
    "slurm_sacct": SLURM_SACCT,
    "job_history": JOB_HISTORY,
    "price_list": PRICE_LIST,
    "spot_quotes": SPOT_QUOTES,
    "offers": OFFERS,
    "cloud_regions": CLOUD_REGIONS,
    "cloud_zones": CLOUD_ZONES,
}


def quoted(name: str) -> str:
    """Quote a name as an SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers and ``CREATE TABLE``."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in schema.items())
