"""Parse the ``key=value`` attributes of an accounting record.

Tokens are delimited by single spaces, and those without a ``=`` are ignored. Keys are
case-insensitive and treat ``.`` as ``_``. A value ends at a second ``=``. For duplicate keys, the
last value is used.
"""

import re
from collections.abc import Sequence
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    lower,
    regexp_replace,
    replace,
    reverse,
    split,
    substr,
    substring_index,
    transform,
    when,
)

ATTRIBUTES_COLUMN = "attributes"

# Prefix of a node request token. Normalized keys contain no dots, so none can collide with it.
NODE_REQUEST_KEY = "resource_list.nodes"


def scan_attributes(text: Column, keys: Sequence[str]) -> Column:
    """Return an array of the full node request (empty if absent), then each key's value or null.

    A single regex scans the tokens with one capture group per key. Each group retains its last
    match, so a record is scanned once regardless of how many keys are requested.
    """
    request_pattern = f"({re.escape(NODE_REQUEST_KEY)}[^ =]*=[^ ]*)"
    group_indices = {key: index for index, key in enumerate(sorted(set(keys)), 2)}
    alternatives = "|".join(
        [request_pattern, *_build_trie_patterns(list(group_indices))]
    )
    # Capture the leading '=' to distinguish an empty value from a missing one.
    replacement = " ".join(["=$1", *(f"${group_indices[key]}" for key in keys)])
    captures = split(
        regexp_replace(text, rf"(?i)\A(?:(?:{alternatives}|)[^ ]* ?)*+", replacement),
        " ",
    )
    return transform(captures, lambda value: when(value != "", substr(value, lit(2))))


def _build_trie_patterns(keys: Sequence[str]) -> list[str]:
    """Build a regex trie from sorted keys, to avoid testing each token against every key."""
    branches = []
    for _, group in groupby(keys, lambda key: key[:1]):
        group_keys = list(group)
        prefix = commonprefix(group_keys)
        suffixes = [key.removeprefix(prefix) for key in group_keys]
        suffix_pattern = (
            f"(?:{'|'.join(_build_trie_patterns(suffixes))})"
            if len(suffixes) > 1
            else "(=[^ =]*)"
        )
        branches.append(_build_key_pattern(prefix) + suffix_pattern)
    return branches


def _build_key_pattern(key: str) -> str:
    pattern = re.escape(key).replace("_", "[._]")
    return pattern if key.isascii() else f"(?u:{pattern})"


def get_attribute(key: str) -> Column:
    """Return the value of a key passed to ``records.with_attributes``, or null if it is absent."""
    return col(ATTRIBUTES_COLUMN)[key]


def normalized_key(key: str) -> str:
    """Normalize a key to the jobs table convention: lowercase, with ``.`` replaced by ``_``."""
    if " " in key or "=" in key:
        raise ValueError(f"{key!r} is no attribute key")
    return key.lower().replace(".", "_")


def key_layout(text: Column) -> Column:
    """Strip attribute values, keeping up to two colons of each to identify GPU requests."""
    return regexp_replace(text, "=[^ :]*(:?)[^ :]*(:?)[^ ]*", "=$1$2")


def split_tokens(text: Column) -> Column:
    """Return the tokens that contain a ``=``, in reverse order."""
    return reverse(F.filter(split(text, " "), lambda token: token.contains("=")))


def token_key(token: Column) -> Column:
    """Return a token's normalized key, or ``NODE_REQUEST_KEY`` for a node request."""
    lower_key = lower(substring_index(token, "=", 1))
    normalized = replace(lower_key, lit("."), lit("_"))
    return when(lower_key.startswith(NODE_REQUEST_KEY), NODE_REQUEST_KEY).otherwise(
        normalized
    )


def token_value(token: Column) -> Column:
    """Return the text after a token's first ``=``, up to the next ``=`` or the token's end."""
    return get(split(token, "="), 1)
