"""ID normalization and surrogate key generation.

Surrogate keys are derived from natural keys, so they are deterministic across runs and task
retries, and a fact table can compute them without joining the dimension.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lower,
    md5,
    regexp_replace,
    shiftrightunsigned,
    struct,
    to_json,
    trim,
    when,
    xxhash64,
)

from tallyhall.functions.conditions import any_null

_UUID_PATTERN = r"\A[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"


def normalize_id(text: Column | str) -> Column:
    """Trim and lowercase a raw ID."""
    return lower(trim(text))


def to_uuid(text: Column | str) -> Column:
    """Return the normalized ID if it is a valid UUID, otherwise null."""
    normalized = normalize_id(text)
    return when(normalized.rlike(_UUID_PATTERN), normalized)


def uuid_key(*natural_key: str) -> Column:
    """Build a name-based (version 3) UUID. JSON keeps nulls and field boundaries unambiguous."""
    digest = md5(to_json(struct(*natural_key), {"ignoreNullFields": "false"}))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


def hash_key(*natural_key: Column | str) -> Column:
    """Hash the natural key to a positive bigint; return null if any key column is null.

    The 62-bit hash suits lookup tables of up to millions of rows. Validate it as a primary key
    to detect collisions.
    """
    return when(
        ~any_null(*natural_key), shiftrightunsigned(xxhash64(*natural_key), 2) + 1
    )
