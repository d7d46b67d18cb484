"""Surrogate keys for account versions.

A key is a 64-bit hash of the natural key, so it needs no global numbering, is the
same on a rerun over the same input, and can be computed on the fact side without a
join.  The first version of an account hashes its id alone; a version opened later
hashes the id with the date it opens.  Hash keys can in principle collide, which is
why the primary-key audit runs over every build.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def account_version_key(account_id, opened_on=None) -> Column:
    account_id = F.col(account_id) if isinstance(account_id, str) else account_id
    if opened_on is None:
        return F.xxhash64(account_id)
    opened_on = F.col(opened_on) if isinstance(opened_on, str) else opened_on
    return F.xxhash64(account_id, opened_on.cast("string"))
