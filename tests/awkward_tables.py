"""Generate small, low-cardinality tables with many ties, duplicates and boundary values.

All data here, including the deliberately malformed text, is synthetic test data.
"""

import datetime
import json
import random

import pyarrow.parquet

from clustercost.defaults import HOME_REGION, HOME_ZONE, SPOT_PRODUCT
from clustercost.functions.times import DAY
from clustercost.operators.products import ELIGIBILITY_CRITERIA
from clustercost.sources import schemas
from clustercost.sources.tables import table_path
from tests.building import BASE_EPOCH_SECS, arrow_table, to_utc_datetime

REGIONS = {HOME_REGION: "Arden", "brae-1": "Bræ Süd", "void-1": "Void"}
ZONES = {HOME_ZONE: HOME_REGION, "arden-1b": HOME_REGION, "brae-1a": "brae-1"}
CLUSTERS = ["hot", "hot", "hot", "Hot", "é/x=1", "007"]
NAMES = ["ann", "ann", "ann", "Ann", "zoë", "", None]
# Instance type -> (vCPUs, memory in GB).
TYPES = {
    "c1.large": (2, 4),
    "m1.large": (2, 8),
    "c1.big": (16, 16),
    "r1.big": (8, 128),
    "m1.huge": (64, 64),
    "p1.large": (4, 16),
    "p1.big": (16, 64),
    "P2.big": (16, 128),
}


class RandomDataGenerator(random.Random):
    """Random value generator for one table."""

    def pick(self, *values):
        return self.choice(values)

    def mostly(self, typical, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.15 else typical

    def second(self) -> int:
        """Return an epoch second on or next to a half hour, on days a week apart or across a month end."""
        day = self.pick(-8, -1, -1, -1, 0, 0, 0, 6, 14, 30, 31)
        half_hour = self.pick(0, 0, 1, 2, 3, 5, 46, 47, 47)
        return BASE_EPOCH_SECS + day * DAY + half_hour * 1800 + self.mostly(0, -1, 1)

    def with_copies(self, rows: list[dict], id_column: str | None = None) -> list[dict]:
        """Duplicate some rows once and one many times, then shuffle and optionally assign ids."""
        rows = rows + self.sample(rows, len(rows) // 8) + rows[:1] * (len(rows) // 20)
        self.shuffle(rows)
        if id_column is None:
            return rows
        return [row | {id_column: row_id} for row_id, row in enumerate(rows, -3)]


def write_input_tables(folder: str, seed: int = 0) -> str:
    """Write every input table into a data folder, and return the folder."""
    generators = {
        "torque_log": _generate_torque_log,
        "sge_log": _generate_sge_log,
        "slurm_sacct": _generate_slurm_sacct,
        "job_history": _generate_job_history,
        "spot_quotes": _generate_spot_quotes,
        "price_list": _generate_price_list,
        "offers": _generate_offers,
        "cloud_regions": lambda _: [
            dict(zip(schemas.CLOUD_REGIONS, r)) for r in REGIONS.items()
        ],
        "cloud_zones": lambda _: [
            dict(zip(schemas.CLOUD_ZONES, z)) for z in ZONES.items()
        ],
    }
    for name, generate in generators.items():
        rows = arrow_table(
            generate(RandomDataGenerator(f"{name}-{seed}")), schemas.TABLES[name]
        )
        pyarrow.parquet.write_table(rows, table_path(folder, name))
    return folder


def _generate_attributes(dice: RandomDataGenerator, end: int) -> str | None:
    def random_duration() -> str:
        typical = dice.pick("00:00:09", "00:30:00", "01:00:00", "100:59:59")
        edge_cases = (
            "",
            "1:02:00:00",
            "1-02:00:00",
            "95:10",
            "7",
            "0.1:0.5:0.99",
            "1::2",
            "00:00:00",
        )
        return dice.mostly(
            typical, *edge_cases, "x:1:2:3", "9" * 25, "+1:00:00", "1:99:99"
        )

    def random_number(typical: int) -> str:
        return dice.mostly(
            typical, "", "0", "-7", "1.0", "1e3", "+4", "٣", 2**31, 2**63, "\t5"
        )

    hosts = (
        "n1/0",
        "n1/1-3",
        "n2/0-7",
        "n3/4",
        "N1/0",
        "n4/0",
        "n5/3-2",
        "/1",
        "n6",
        "n7/1/2",
    )
    requests = (
        "3",
        "n017",
        "1:ppn=8:ib",
        "1:ppn=4+2:ppn=8",
        "1:gpus=2",
        "2:x",
        "",
        "1:ppn=2:",
    )
    fields = {
        "user": dice.mostly("ann", "Zoë", "", "a=b"),
        "group": dice.pick("bio", "$1\\"),
        "jobname": dice.mostly("md", '"two words"', "x=user=eve", "y" * 3000),
        "queue": dice.mostly("batch", "Batch", ""),
        "account": "lab",
        "ctime": random_number(end - 9000),
        "qtime": random_number(end - 8000),
        "etime": random_number(end - 7000),
        "start": dice.mostly(end - dice.pick(1, 1800, 3600, DAY), 0, end, "x"),
        "end": dice.mostly(end, "", 2**63),
        "exec_host": "+".join(dice.sample(hosts, dice.randint(0, 5))),
        "Exit_status": random_number(0),
        "Resource_List.nodect": random_number(dice.pick(1, 2)),
        "Resource_List.nodes": dice.pick(
            "1:ppn=2", "2:ppn=8", "1:ppn=4:gpus=2", *requests
        ),
        "Resource_List.walltime": random_duration(),
        "resources_used.cput": random_duration(),
        "resources_used.walltime": random_duration(),
        "resources_used.mem": dice.mostly(
            dice.pick("1000000kb", "8000001kb"),
            "",
            "0kb",
            "4gb",
            "0b",
            "0.5kb",
            "9" * 30 + "kb",
        ),
    }
    tokens = [f"{key}={value}" for key, value in fields.items() if dice.random() < 0.95]
    noise_tokens = (
        "",
        "word",
        "=",
        "USER=max",
        "resources.used_MEM=2000001kb",
        "Größe=1",
        "id=5",
    )
    similar_key_tokens = (
        "RESOURCE_LIST.NODESET=600000000",
        "resource_list_nodes=9",
        "Resource_List.nodes",
    )
    while dice.random() < 0.3:
        tokens.insert(
            dice.randint(0, len(tokens)), dice.pick(*noise_tokens, *similar_key_tokens)
        )
    text = " ".join(tokens)
    return dice.mostly(text, None, "", text[:40], text, text)


def _generate_log_lines(dice: RandomDataGenerator, count: int) -> list[dict]:
    lines = []
    for _ in range(count):
        epoch_secs = dice.second()
        dt = to_utc_datetime(epoch_secs)
        unpadded = f"{dt.month}/{dt.day}/{dt.year} {dt.hour}:{dt.minute}:{dt.second}"
        invalid = (
            "",
            "02/30/2024 00:00:00",
            "01/01/2024 24:00:00",
            "01/01/2024",
            f"{unpadded} ",
        )
        lines.append(
            {
                "cluster_name": dice.choice(CLUSTERS),
                "log_date": dt.date() + datetime.timedelta(dice.mostly(0, -1, 1, 20)),
                "col0": dice.mostly(
                    f"{dt:%m/%d/%Y %H:%M:%S}", unpadded, unpadded, None, *invalid
                ),
                "col1": dice.mostly(dice.choice("EEEESSQ"), *"RDAe", "E ", "", None),
                "col2": dice.mostly(f"{dice.randrange(40)}.head", "1.HEAD", "", None),
                "col3": _generate_attributes(dice, epoch_secs),
            }
        )
    return lines


def _generate_torque_log(dice: RandomDataGenerator) -> list[dict]:
    return dice.with_copies(_generate_log_lines(dice, 700), "line_id")


def _generate_sge_log(dice: RandomDataGenerator) -> list[dict]:
    lines = _generate_log_lines(dice, 200)
    for line in lines:
        text = ";".join(line[name] or "" for name in schemas.LOG_FIELDS)
        edge_cases = (
            "",
            " \t",
            ";",
            "#note",
            '"a;E;b',
            text[:21],
            f"{text};more",
            " x;E; y ;\\",
        )
        line["raw_line"] = dice.mostly(text, *edge_cases)
    return dice.with_copies(lines, "line_id")


def _generate_slurm_sacct(dice: RandomDataGenerator) -> list[dict]:
    states = (
        "FAILED",
        "CANCELLED by 7",
        "CANCELLED+",
        "RUNNING",
        "running",
        "PENDING x",
        "",
        None,
    )
    steps = ("", "", "", "_1", ".batch", ".0", ".1", "_1.0", ".", ".0.1")
    lines = [
        {
            "cluster_name": dice.choice(CLUSTERS),
            "export_date": to_utc_datetime(dice.second()).date(),
            "jobid": dice.mostly(
                f"{dice.randrange(12)}{dice.choice(steps)}", "JobID", "", None
            ),
            "elapsed": dice.pick(
                "00:00:09", "2-01:00:00", "10:05", "1:00:00", "INVALID", None
            ),
            "ncpus": dice.mostly(dice.pick(1, 2, 16, 65), 0, 2**31, None),
            "job_state": dice.pick("COMPLETED", "COMPLETED", *states),
            "user_name": dice.choice(NAMES),
            "partition_name": dice.choice(NAMES),
            "elapsedraw": dice.pick(0, 9, 27, 3600, None, None),
        }
        for _ in range(300)
    ]
    return dice.with_copies(lines, "line_id")


def _generate_job(dice: RandomDataGenerator) -> dict:
    def random_job_id() -> str:
        task = f"{dice.randrange(3)}[{dice.pick(0, 1, '01', 2, 7, '', '1' * 10)}].head"
        return dice.pick(task, *[f"{dice.randrange(120)}.head"] * 4)

    queued = dice.second()
    secs = dice.pick(1, 9, 1800, 1800, 3599, 3600, 5400, DAY, 3 * DAY)
    start = queued + dice.pick(0, 0, 600, 601, 1800, 3600, DAY + 1)
    nodes = dice.pick(1, 1, 1, 2, 9)
    cpus = dice.pick(1, 1, 2, 4, 8, 16)
    logged_at = to_utc_datetime(start)
    parents = ":".join(random_job_id() for _ in range(dice.pick(1, 1, 3)))
    job = {
        "source_job_id": dice.mostly(
            random_job_id(), *[random_job_id()] * 8, "", "afterok"
        ),
        "log_year": logged_at.year,
        "log_month": logged_at.month,
        "log_day": logged_at.day,
        "log_hour": logged_at.hour,
        "depend": dice.pick(
            None, f"afterok:{parents}", f"afterany:{parents},after:{random_job_id()}"
        ),
        "exit_status": dice.pick(0, 0, 0, 0, 0, 1, 127, 128, -11),
        "node_ct": dice.mostly(nodes, nodes, 0, -1),
        "num_cpus": dice.mostly(cpus, 0, -1, 17, 64, 65),
        "num_gpus": dice.mostly(0, 1, 1, 1, 2, -1),
        "gpu_type": dice.pick(
            None, "gpus=1", "gpus=2", "gpus=04", "gpus=9", "gpus=0", "ib"
        ),
        "num_cores": dice.mostly(nodes * cpus, 0, -1, 128, 129),
        "mem_gb": dice.mostly(dice.pick(1, 1, 4, 5, 16), 0, -1, 64, 65, 128, 129),
        "walltime_secs": dice.mostly(secs, 0, -5, secs + 60, secs + 61),
        "walltime_hrs": dice.mostly(round(secs / 3600, 3), 0.0, 0.125, 0.003),
        "cpu_time": dice.pick(
            0, -1, secs, secs * nodes * cpus // 4, secs * nodes * cpus + 1
        ),
        "queued_time": dice.mostly(queued, 0, -1, start + 1),
        "start_time": dice.mostly(start, 0, start + secs, start + secs + 1),
        "end_time": dice.mostly(start + secs, *[start + secs] * 4, 0, -1),
    }
    name_columns = ("user_name", "group_name", "job_name", "queue", "account")
    return (
        {name: value for name, value in job.items() if dice.random() < 0.97}
        | {name: dice.choice(NAMES) for name in name_columns}
        | {"cluster_name": dice.choice(CLUSTERS), "job_status": "E"}
    )


def _generate_job_history(dice: RandomDataGenerator) -> list[dict]:
    return dice.with_copies([_generate_job(dice) for _ in range(800)], "id")


def _generate_spot_quotes(dice: RandomDataGenerator) -> list[dict]:
    prices = ("0.040000", "0.04", "0.060000", "0.100000", "0.100005", "0.150000", "2")
    edge_case_prices = (
        "0",
        "",
        "n/a",
        "0,04",
        "-1",
        "1e-2",
        ".5",
        "98.999999",
        "99",
        "250.5",
        None,
    )
    quotes = [
        {
            "instancetype": dice.mostly(
                dice.choice(list(TYPES)[:6]), "C1.large", "", None
            ),
            "availabilityzone": dice.mostly(
                dice.pick(HOME_ZONE, *ZONES), "elsewhere", None
            ),
            "productdescription": dice.mostly(SPOT_PRODUCT, SPOT_PRODUCT.lower(), None),
            "spotprice": dice.mostly(dice.choice(prices), *edge_case_prices),
            "quoted_at": dice.mostly(
                to_utc_datetime(dice.second() + dice.pick(0, 0, 2, 3) * DAY), None
            ),
        }
        for _ in range(1200)
    ]
    return dice.with_copies(quotes)


def _generate_product_json(dice: RandomDataGenerator) -> str | None:
    name = dice.choice(list(TYPES))
    vcpu, memory = TYPES[name]
    edge_case_types = (
        "m1a.big",
        "c1N.big",
        "m1.xmetal",
        "c1.x.metal",
        "g1.big",
        "c1",
        "c.",
        ".big",
    )
    attributes = {
        "instanceType": dice.mostly(name, *edge_case_types),
        "vcpu": dice.mostly(str(vcpu), "2.0", " 2", "-1"),
        "memory": dice.mostly(
            f"{memory} GiB", "1,952 GiB", "30.5 GiB", "NA", "about 0.49 or 3"
        ),
        "location": dice.mostly(dice.pick("Arden", "Arden", "BRÆ SÜD"), "Elsewhere"),
        **ELIGIBILITY_CRITERIA,
    }
    attributes |= dice.mostly(
        {}, {"TENANCY": "Host"}, {"VCPU": "3"}, {"tenancy": "SHARED"}
    )
    attributes |= dice.pick({}, {"gpu": "1"}, {"gpu": "NA"})
    attributes.pop(dice.mostly(None, *attributes), None)
    price_usd = dice.mostly(
        dice.pick("0.1", "0.123455", "1.0000000000"), "0.00", "", "1e1", None
    )
    dimensions = {
        "z": {"pricePerUnit": {"USD": price_usd}},
        "a": {"pricePerUnit": {"USD": "9"}},
    }
    on_demand = {"t2": {"priceDimensions": dimensions}, "t1": {"priceDimensions": {}}}
    terms = dice.mostly(
        {"OnDemand": on_demand}, {}, {"OnDemand": {}}, {"OnDemand": []}, "none"
    )
    text = json.dumps({"product": {"attributes": attributes}, "terms": terms})
    edge_cases = (
        "",
        "null",
        "{}",
        '{"product": {"attributes": {}}}',
        '{"product": {"attributes": 1}}',
    )
    return dice.mostly(
        text, None, text[:-1], f"{text} x", f"[{text}]", f" {text} ", *edge_cases
    )


def _generate_price_list(dice: RandomDataGenerator) -> list[dict]:
    return dice.with_copies(
        [{"product_json": _generate_product_json(dice)} for _ in range(150)], "entry_id"
    )


def _generate_offers(dice: RandomDataGenerator) -> list[dict]:
    offers = [
        {
            "region_code": region,
            "instancetype": name,
            "vcpu": dice.mostly(vcpu, vcpu, 1, None),
            "memory": dice.mostly(memory, memory, None),
            "gpu": dice.pick(0, 1, 2, 4, None),
            "ondemandprice": dice.mostly(dice.pick(0.1, 0.25), 0.0, None),
            "spotprice": dice.mostly(dice.pick(0.04, 0.1, 0.1, 0.33333), 0.0, None),
            "discount": dice.pick(50, -5, None),
        }
        for region in (HOME_REGION, HOME_REGION, "brae-1")
        for name, (vcpu, memory) in TYPES.items()
    ]
    return dice.with_copies(offers, "offer_id")
