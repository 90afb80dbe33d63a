"""Tests for parsing accounting records. All log lines, including malformed ones, are synthetic."""

import datetime
import random

import pytest

from clustercost.operators import normalize, widening
from clustercost.sources import schemas
from clustercost.sources.jobs import read_jobs, write_jobs
from tests import building
from tests.comparing import assert_same_rows, collect_rows

# Node request -> (CPUs per node, GPU flag, GPU type).
NODE_REQUEST_CASES = {
    "2:ppn=8": (8, 0, None),
    "3": (12, 0, None),
    "3:bigmem": (12, 0, None),
    "1:ppn=4:gpus=2": (4, 1, "gpus=2"),
    "1:ppn=8:ib": (8, 1, "ib"),
    "1:ppn=8:": (8, 1, ""),
    "1:gpus=2": (2, 0, None),
    "1:ppn=4+2:ppn=8": (None, 1, "ppn=8"),
    "1:ppn=": (None, 0, None),
    "n017": (None, 0, None),
    "536870912": (None, 0, None),
}
# Duration string -> (seconds, hours).
DURATION_CASES = {
    "02:30:00": (9000, 2.5),
    "100:00:00": (360000, 100.0),
    "95:10": (5710, 1.586),
    "00:00:09": (9, 0.003),
    "1:02:00:00": (7200, 2.0),
    "0.1:0.1:0.9": (366, 0.102),
    "": (0, 0.0),
    "1-02:00:00": (None, None),
    "1::0": (None, None),
    "9223372036854775808": (None, None),
}
MEMORY_CASES = {
    "0kb": 0,
    "1000000kb": 1,
    "1000001kb": 2,
    "4gb": 1,
    "0.5kb": 1,
    "": 1,
    "0b": None,
}
# Record timestamp -> (year, month, day, hour).
TIMESTAMP_CASES = {
    "02/29/2024 23:59:59": (2024, 2, 29, 23),
    "3/10/2024 2:5:0": (2024, 3, 10, 2),
    "02/29/2023 00:00:00": (None,) * 4,
    "01/15/2024 24:00:00": (None,) * 4,
    "01/15/2024": (None,) * 4,
    " 01/15/2024 10:30:00": (None,) * 4,
    None: (None,) * 4,
}


def parse_log_lines(spark, lines, *columns):
    jobs = normalize.normalize_torque(building.log(spark, *lines), extra_keys=())
    return collect_rows(jobs.orderBy("line_id").select(*columns))


def test_node_requests_are_parsed_by_position(spark):
    lines = [f"Resource_List.nodes={request}" for request in NODE_REQUEST_CASES] + [
        "user=ann",
        None,
    ]
    actual = parse_log_lines(spark, lines, "num_cpus", "num_gpus", "gpu_type")
    assert actual == [*NODE_REQUEST_CASES.values(), (None,) * 3, (None,) * 3]


def test_durations_are_parsed_to_seconds_and_hours(spark):
    lines = [f"resources_used.walltime={duration}" for duration in DURATION_CASES]
    actual = parse_log_lines(spark, lines, "walltime_secs", "walltime_hrs")
    assert actual == [pytest.approx(expected) for expected in DURATION_CASES.values()]


def test_memory_is_rounded_up_regardless_of_unit(spark):
    lines = [f"resources_used.mem={size}" for size in MEMORY_CASES] + ["user=ann"]
    assert parse_log_lines(spark, lines, "mem_gb") == [
        (size,) for size in [*MEMORY_CASES.values(), 1]
    ]


def test_timestamps_are_parsed_strictly_without_timezone_shift(spark):
    lines = [{"col0": timestamp} for timestamp in TIMESTAMP_CASES]
    assert parse_log_lines(spark, lines, *schemas.DATE_PARTITIONS, "log_hour") == list(
        TIMESTAMP_CASES.values()
    )


def test_hours_round_half_up_for_every_second_of_a_day(spark):
    rows = [
        {"jobid": "1", "job_state": "COMPLETED", "elapsedraw": secs}
        for secs in range(86400)
    ]
    jobs = normalize.normalize_slurm(building.table(spark, schemas.SLURM_SACCT, rows))
    for seconds, hours in collect_rows(jobs.select("walltime_secs", "walltime_hrs")):
        assert round(hours * 1000) == (seconds * 2000 + 3600) // 7200


def test_wide_and_long_attributes_match_python_split(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "A",
        "ab",
        "é",
        "É",
        ".",
        "_",
        "$1",
        "\\",
        "(",
        "\t",
        "=",
        "=",
        "=",
        " ",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(150)]
    expected = {}
    for line_id, text in enumerate(texts, 1):
        for key, *values in (token.split("=") for token in text.split(" ")):
            if values:
                expected[line_id, key.lower().replace(".", "_")] = values[0]
    raw_log = building.log(spark, *texts, None, {"col1": "S", "col3": "a=started"})

    assert_same_rows(
        widening.log_attributes(raw_log),
        [(*row_key, text) for row_key, text in expected.items()],
    )
    wide_df = widening.widen_attributes(raw_log).drop(
        "cluster_name", "log_date", "source_job_id"
    )
    actual = {
        (row["line_id"], name.removeprefix("attr_")): value
        for row in wide_df.toArrow().to_pylist()
        for name, value in row.items()
        if name != "line_id" and value is not None
    }
    assert actual == expected
    assert wide_df.count() == len(texts) + 1


def test_megabyte_record_is_parsed_without_truncation(spark):
    text = " ".join(["exec_host=" + "n1/0+" * 100_000, *["x=1"] * 100_000, "user=ann"])
    assert parse_log_lines(spark, [text], "user_name") == [("ann",)]


def test_attribute_keys_include_overridden_gpu_request(spark):
    raw_log = building.log(
        spark, "Resource_List.nodes=1:ppn=2:ib Resource_List.nodes=1"
    )
    keys = widening.attribute_keys(raw_log).select("attr_key", "records")
    assert_same_rows(keys, [(key, 1) for key in widening.REQUEST_KEYS])


def test_extra_attributes_do_not_overwrite_job_or_offer_columns(spark):
    raw_log = building.log(
        spark, "id=a attr_id=b memory=c Account=d session=e resources_used.vmem=f"
    )
    jobs = normalize.normalize_torque(raw_log)
    extras = jobs.drop("line_id", *schemas.JOBS).first().asDict()
    assert extras == {
        "account": "d",
        "attr_attr_id": "a",
        "attr_id": "b",
        "attr_memory": "c",
    }
    assert jobs.first().id == 1


def test_extra_keys_accept_raw_log_attribute_names(spark):
    raw_log = building.log(spark, "Resource_List.procs=4")
    jobs = normalize.normalize_torque(raw_log, ["Resource_List.procs", "absent"])
    assert collect_rows(jobs.select("resource_list_procs", "absent")) == [("4", None)]
    with pytest.raises(ValueError, match="no attribute key"):
        normalize.normalize_torque(raw_log, ["two words"])


def test_keys_with_common_prefix_do_not_collide(spark):
    raw_log = building.log(spark, "A.B=1 a=2 a_bc=3 a.b.=4 ab=5 aÉ=6 a(=7 a_bcd=8")
    expected = {
        "ab": "5",
        "a_b_": "4",
        "aé": "6",
        "a": "2",
        "a_bc": "3",
        "a_b": "1",
        "a(": "7",
    }
    actual = widening.widen_attributes(raw_log, [*expected, "a_"]).first().asDict()
    assert (expected | {"a_": None}).items() <= actual.items()


def test_creates_column_for_each_of_1500_keys(spark, tmp_path):
    attributes = {f"key{i}": str(i) for i in range(1500)}
    raw_log = building.log(spark, " ".join(map("=".join, attributes.items())))
    write_jobs(normalize.normalize_torque(raw_log), str(tmp_path / "jobs"))
    for df in (
        widening.widen_attributes(raw_log),
        read_jobs(spark, str(tmp_path / "jobs")),
    ):
        assert attributes.items() <= df.first().asDict().items()


def test_sge_long_names_map_timestamps_and_cores_from_correct_attributes(spark):
    attributes = "qtime=1 ctime=2 etime=3 start=4 end=5 Resource_List.nodect=9"
    line = f"1/2/2024 3:04:05;E;7.head;{attributes} Resource_List.nodes=2:ppn=8 jobname=a;b"
    raw_log = building.table(
        spark, schemas.SGE_LOG, [{"raw_line": line}, {"raw_line": ""}]
    )
    jobs = normalize.normalize_sge_long_names(raw_log, extra_keys=())
    time_columns = ("qtime", "ctime", "etime", "start_time", "end_time", "o_dt")
    assert collect_rows(
        jobs.select(*time_columns, "resource_list_cores", "jobname")
    ) == [(1, 2, 3, 4, 5, datetime.datetime(2024, 1, 2, 3, 4, 5), 16, "a")]


def test_excludes_slurm_job_steps_and_unfinished_jobs(spark):
    records = [
        ("201", "COMPLETED", "02:00:00", 7100),
        ("201.batch", "COMPLETED", "02:00:00", 7100),
        ("202", "CANCELLED by 7", "1-02:00:00", None),
        ("203", "CANCELLED+", "10:00", None),
        ("204", "RUNNING", "00:10:00", 600),
        ("205", None, "00:10:00", 600),
        ("JobID", "State", "Elapsed", None),
    ]
    rows = [
        dict(zip(("jobid", "job_state", "elapsed", "elapsedraw"), record))
        for record in records
    ]
    jobs = normalize.normalize_slurm(building.table(spark, schemas.SLURM_SACCT, rows))
    assert_same_rows(
        jobs.select("source_job_id", "job_status", "walltime_secs"),
        [
            ("201", "COMPLETED", 7100),
            ("202", "CANCELLED", 93600),
            ("203", "CANCELLED+", None),
        ],
    )
