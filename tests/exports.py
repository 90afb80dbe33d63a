"""Build synthetic files in the export formats of the schedulers and the cloud provider."""

import json
from pathlib import Path

from clustercost.defaults import HOME_REGION, HOME_ZONE, SPOT_PRODUCT
from clustercost.operators.products import ELIGIBILITY_CRITERIA
from clustercost.sources.prices import QUOTE_FIELDS

PRICE_SHEET_CSV = """\
instanceType,vCPU,Memory,onDemandPrice,spotPrice,discount,gpu
c25.large,2,4,0.08500,0.03000,64,0
c25.2xlarge,8,16,0.34000,0.13000,61,0
p22.xlarge,4,61,0.90000,0.28000,68,1
"""

SACCT_HEADER = "JobID|Elapsed|NCPUS|State|User|Partition|ElapsedRaw"


def write_lines(path: Path, *lines: str) -> str:
    """Write a text file, creating its parent directories, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def make_end_record(
    job_id: str, request: str = "1:ppn=2", day: int = 15, more: str = "user=ann"
) -> str:
    """Build the Torque end record of a job that ran for ten hours in January."""
    nodes = f"Resource_List.nodect={request.partition(':')[0]} Resource_List.nodes={request}"
    return f"01/{day}/2024 10:30:00;E;{job_id};{nodes} resources_used.walltime=10:00:00 {more}"


def product(instancetype: str, dollars: str = "1.0", **attributes: str) -> str:
    """Build an eligible product document in the home region. Its second price must be ignored."""
    base_attributes = {
        "instanceType": instancetype,
        "vcpu": "2",
        "memory": "4 GiB",
        "location": "Arden",
    }
    prices = {
        "z": {"pricePerUnit": {"USD": dollars}},
        "a": {"pricePerUnit": {"USD": "9.9"}},
    }
    return json.dumps(
        {
            "product": {
                "attributes": base_attributes | ELIGIBILITY_CRITERIA | attributes
            },
            "terms": {"OnDemand": {"term": {"priceDimensions": prices}}},
        }
    )


def quote(
    instancetype: str,
    price: str,
    day: int = 1,
    zone: str = HOME_ZONE,
    kind: str = SPOT_PRODUCT,
) -> str:
    """Build a JSON line of spot price history, quoted on the given day in January."""
    values = (instancetype, zone, kind, price, f"2024-01-{day:02d}T00:00:00Z")
    return json.dumps(dict(zip(QUOTE_FIELDS.values(), values)))


def write_price_folder(folder: Path, products: list[str], quotes: list[str]) -> str:
    """Write the four price tables for a two-zone home region and another single-zone region."""
    write_lines(folder / "price_list.json", *products)
    write_lines(folder / "spot_quotes.json", *quotes)
    regions = ("region_code,location_name", f"{HOME_REGION},Arden", "brae-1,Brae")
    write_lines(folder / "cloud_regions.csv", *regions)
    zones = (f"{HOME_ZONE},{HOME_REGION}", f"arden-1b,{HOME_REGION}", "brae-1a,brae-1")
    write_lines(folder / "cloud_zones.csv", "zone_name,region_code", *zones)
    return str(folder)


def get_data_file_mtimes(folder: Path) -> dict[str, int]:
    """Return the modification time of every data file under a folder, keyed by relative path."""
    data_files = (path for path in folder.rglob("part-*") if path.is_file())
    return {
        str(path.relative_to(folder)): path.stat().st_mtime_ns for path in data_files
    }
