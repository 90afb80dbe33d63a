"""Classify instance types by their ``family.size`` names."""

from pyspark.sql import Column
from pyspark.sql.functions import get, lower, split, substring, substring_index

# Prefixes of the compute, general-purpose, memory and GPU families.
STANDARD_FAMILIES = ("c", "m", "r", "p")
GPU_FAMILY = "p"
# Family suffixes for processor or network variants, and the size suffix for bare metal.
VARIANT_SUFFIXES = ("a", "n")
BARE_METAL = "metal"


def instance_family(instance_type: Column) -> Column:
    """Return the part of the instance type name before the first dot."""
    return substring_index(instance_type, ".", 1)


def is_gpu_type(instance_type: Column) -> Column:
    """Check whether the type can run GPU jobs, based on its name rather than its GPU count."""
    return instance_type.startswith(GPU_FAMILY)


def is_standard_type(instance_type: Column) -> Column:
    """Check whether the type belongs on a price sheet; false if non-standard, sizeless or null."""
    name = lower(instance_type)
    size = get(split(name, r"\."), 1)
    return (
        size.isNotNull()
        & substring(name, 1, 1).isin(*STANDARD_FAMILIES)
        & ~substring(instance_family(name), -1, 1).isin(*VARIANT_SUFFIXES)
        & ~size.endswith(BARE_METAL)
    )
