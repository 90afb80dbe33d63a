"""End-to-end tests for batch jobs, from synthetic text files to output and catalog tables."""

import pytest
from py4j.protocol import Py4JJavaError

from clustercost import cli
from clustercost.costs.queries import instance_mix
from clustercost.defaults import HOME_REGION
from clustercost.plans.estimate import run_estimate, run_estimate_of_logs
from clustercost.plans.normalize import run_normalize
from clustercost.plans.workflow import run_workflow
from clustercost.registry import get_all_queries
from clustercost.session import default_settings
from clustercost.sources import catalog, schemas
from clustercost.sources.tables import read_price_sources
from tests import exports
from tests.comparing import assert_same_rows, collect_rows
from tests.exports import make_end_record, product, quote, write_lines


@pytest.fixture
def log(tmp_path):
    write_lines(
        tmp_path / "tarn" / "20240116",
        "01/15/2024 07:55:01;Q;1.head;queue=batch",
        make_end_record(
            "1.head", "2:ppn=2", more="account=lab session=7 exec_host=n1/0 etime=5"
        ),
        make_end_record("2.head", "1:ppn=4:gpus=1", day=16),
        make_end_record("3.head", "1:ppn=128", day=99),
    )
    return str(tmp_path / "tarn")


@pytest.fixture
def sheet(tmp_path):
    return write_lines(tmp_path / "sheet.csv", exports.PRICE_SHEET_CSV)


@pytest.fixture
def prices(spark, tmp_path):
    products = [product("c25.large"), product("m25.large", location="Brae")]
    quotes = [quote("c25.large", "0.05"), quote("m25.large", "0.07", zone="brae-1a")]
    return read_price_sources(
        spark, exports.write_price_folder(tmp_path / "p", products, quotes)
    )


def test_normalize_then_estimate(spark, tmp_path, log, sheet):
    jobs = run_normalize(spark, "Torque", log, str(tmp_path / "jobs"))
    assert (
        jobs.report["input_rows"] == 4 and "col3:string" in jobs.report["input_schema"]
    )
    assert set(jobs.table.columns) == {"line_id", "account", *schemas.JOBS}
    partitions = {
        path.split("/")[2] for path in exports.get_data_file_mtimes(tmp_path / "jobs")
    }
    assert partitions == {
        "log_day=15",
        "log_day=16",
        "log_day=__HIVE_DEFAULT_PARTITION__",
    }

    output = str(tmp_path / "estimate")
    report = run_estimate(spark, str(tmp_path / "jobs"), sheet, output).report
    assert report == {"cpu_jobs": 2, "gpu_jobs": 1, "offers": 3, "estimated_jobs": 2}
    stored = spark.read.parquet(output)
    assert dict(stored.dtypes) == schemas.ESTIMATE | {
        "line_id": "bigint",
        "account": "string",
    }
    actual = stored.orderBy("id").select(
        "instancetype", "job_cost", "account", "etime", "rank"
    )
    assert collect_rows(actual) == [
        ("c25.large", pytest.approx(0.6), "lab", None, None),
        ("p22.xlarge", pytest.approx(2.8), None, None, None),
    ]


def test_append_assigns_unique_ids_to_new_jobs(spark, tmp_path, log):
    line = make_end_record("4.head", more="project=x")
    second_log = write_lines(tmp_path / "later" / "20240117", line, line)
    run_normalize(spark, "torque", log, str(tmp_path / "jobs"))
    jobs = run_normalize(
        spark, "torque", second_log, str(tmp_path / "jobs"), append=True
    ).table
    counts = jobs.selectExpr(
        "count(*)", "count(DISTINCT id)", "count(account)", "count(project)"
    )
    assert collect_rows(counts) == [(5, 5, 1, 2)]


def test_queries_use_region_and_product_from_session_config(spark, small_data):
    queries = get_all_queries()
    settings = {
        "spark.clustercost.region": "nowhere-1",
        "spark.clustercost.product": "none",
    }
    with default_settings(spark, settings):
        estimate = queries["estimate_all_schedulers"](spark, small_data)
        assert collect_rows(estimate.select("job_cost").distinct()) == [(None,)]
        assert queries["recent_quotes"](spark, small_data).isEmpty()
        assert queries["lowest_spot_prices"](spark, small_data).isEmpty()


def test_log_without_finished_jobs_produces_empty_estimate(spark, tmp_path, prices):
    log = write_lines(
        tmp_path / "tarn" / "20240115", "01/15/2024 07:55:01;Q;1.head;queue=batch"
    )
    output = str(tmp_path / "out")
    result = run_workflow(spark, "idle", "torque", log, HOME_REGION, prices, output)
    assert result.table.count() == spark.table("idle_db.p_hpc").count() == 0


def test_estimate_combines_logs_from_all_schedulers(spark, tmp_path, log, sheet):
    sacct = write_lines(
        tmp_path / "sacct.txt", exports.SACCT_HEADER, "9|02:00:00|8|FAILED|bo|b|"
    )
    logs = {"TORQUE": log, "sge": log, "Slurm": sacct}
    result = run_estimate_of_logs(spark, logs, sheet, str(tmp_path / "estimate"))
    assert result.report == {"jobs": 7, "unmatched_jobs": 2}
    assert result.table.filter("account = 'lab'").count() == 2
    slurm_job = result.table.filter("scheduler = 'slurm'").first()
    assert (slurm_job.instancetype, slurm_job.job_cost) == (
        "c25.2xlarge",
        pytest.approx(0.26),
    )
    with pytest.raises(ValueError, match="unknown scheduler 'lsf'"):
        run_estimate_of_logs(spark, {"lsf": log}, sheet, str(tmp_path / "other"))


def test_workflow_can_be_rerun_and_output_is_queryable(spark, tmp_path, log, prices):
    output = str(tmp_path / "out")
    cost_sql = "SELECT instancetype, job_cost FROM acme_db.p_estimate"
    run_workflow(spark, "Acme", "torque", log, HOME_REGION, prices, output)
    assert collect_rows(spark.sql(cost_sql)) == [("c25.large", 1.0)]
    run_workflow(spark, "Acme", "torque", log, "brae-1", prices, output)
    assert collect_rows(spark.sql(cost_sql)) == [("m25.large", pytest.approx(1.4))]

    assert instance_mix(spark, output).first().spot_cost == 1.0
    with default_settings(spark, {"spark.clustercost.region": "brae-1"}):
        assert instance_mix(spark, output).first().spot_cost == 1.4

    paths = (f"{output}/{name}" for name in ("pricing/brae-1", "jobs", "estimate"))
    catalog.register_tables(
        spark, "acme", "torque", catalog.CustomerFolders(output, log, *paths)
    )
    assert_same_rows(
        catalog.describe_tables(spark, "acme_db"),
        [
            ("o_raw", "csv", False, 4),
            ("o_pricing", "csv", False, 1),
            ("p_hpc", "parquet", True, 3),
            ("p_estimate", "parquet", False, 1),
        ],
    )


def test_workflow_skips_estimate_when_pricing_fails(spark, tmp_path, log, prices):
    write_lines(tmp_path / "p" / "spot_quotes.parquet", "no Parquet file")
    bad_prices = read_price_sources(spark, str(tmp_path / "p"))
    with pytest.raises(Py4JJavaError):
        run_workflow(
            spark,
            "broken",
            "torque",
            log,
            HOME_REGION,
            bad_prices,
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out" / "estimate").exists()
    assert not spark.catalog.databaseExists("broken_db")


@pytest.mark.parametrize(
    "change, message",
    [
        ({"customer": "", "region": None}, "missing customer, region"),
        ({"customer": "a; DROP"}, "only letters"),
        ({"scheduler": "lsf"}, "unknown scheduler"),
        ({"region": "nowhere-1"}, "unknown region"),
        ({"log_path": "/no/such/log"}, "there is no log"),
    ],
)
def test_workflow_rejects_invalid_arguments(
    spark, tmp_path, log, prices, change, message
):
    arguments = {
        "customer": "acme",
        "scheduler": "torque",
        "log_path": log,
        "region": HOME_REGION,
    }
    with pytest.raises((ValueError, FileNotFoundError), match=message):
        run_workflow(
            spark, **arguments | change, prices=prices, output=str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda command_line: cli.main(command_line.split())


def test_cli_quarantines_invalid_records_and_estimates_jobs(
    spark, tmp_path, log, sheet, command
):
    command(f"quarantine --logs {log} --output {tmp_path}/checked")
    clean_dir = f"{tmp_path}/checked/verdict=clean"
    command(
        f"normalize --scheduler torque --logs {clean_dir} --output {tmp_path}/jobs --extra-keys"
    )
    command(
        f"estimate --jobs {tmp_path}/jobs --sheets {sheet} --output {tmp_path}/estimate"
    )
    estimate = spark.read.parquet(f"{tmp_path}/estimate")
    assert_same_rows(estimate.select("source_job_id"), [("1.head",), ("2.head",)])
    assert "account" not in estimate.columns
    rejected = spark.read.parquet(f"{tmp_path}/checked/verdict=quarantine")
    assert collect_rows(rejected.select("col2", "reason")) == [("3.head", "bad_time")]


def test_cli_estimate_accepts_long_column_names(spark, tmp_path, log, sheet, command):
    command(
        f"normalize --scheduler sge --logs {log} --output {tmp_path}/jobs --long-names"
    )
    assert (
        "resources_used_walltime_hrs" in spark.read.parquet(f"{tmp_path}/jobs").columns
    )
    command(
        f"estimate --jobs {tmp_path}/jobs --sheets {sheet} --output {tmp_path}/estimate"
    )
    estimate = spark.read.parquet(f"{tmp_path}/estimate")
    assert_same_rows(estimate.select("instancetype"), [("c25.large",), ("p22.xlarge",)])


def test_cli_streams_estimates_using_csv_price_sheet(
    tmp_path, log, sheet, command, capsys
):
    def sink_args(name: str) -> str:
        return f"--output {tmp_path}/{name} --checkpoint {tmp_path}/{name}-progress"

    command(f"ingest --scheduler torque --source {log} {sink_args('jobs')}")
    command(
        f"stream-costs --job estimates --source {tmp_path}/jobs --sheets {sheet} {sink_args('out')}"
    )
    assert "p22.xlarge" in capsys.readouterr().out


def test_cli_lists_and_runs_queries(command, small_data, capsys):
    command("list")
    assert set(get_all_queries()) <= set(capsys.readouterr().out.split())
    command(f"query --name instance_mix --data {small_data}")
    assert "spot_cost" in capsys.readouterr().out
    with pytest.raises(SystemExit) as exc_info:
        command(f"query --name nothing --data {small_data}")
    assert exc_info.value.code == 2 and "unknown query" in capsys.readouterr().err
