"""Keys as text: month labels, borrower-months, and ids that hide the original.

Joins in this library use (customer_id, month) column pairs; these helpers
render the same keys as single strings for files and reports that need them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month label formats used by the source files and reports.
MONTH_KEY = "MMyyyy"
MONTH_DASHED = "MM-yyyy"


def month_label(c: Column | str, fmt: str = MONTH_KEY) -> Column:
    """A date's month as text, e.g. ``022021`` or ``02-2021``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_format(F.trunc(col, "month"), fmt)


def composite_key(customer: Column | str, month: Column | str) -> Column:
    """``customer_id/MMyyyy``: one text key per borrower and month."""
    cust = F.col(customer) if isinstance(customer, str) else customer
    return F.concat_ws("/", cust, month_label(month))


def key_customer(key: Column | str) -> Column:
    """The borrower id back from a composite key."""
    col = F.col(key) if isinstance(key, str) else key
    return F.substring_index(col, "/", 1)


def keyed_id(c: Column, secret: str) -> Column:
    """A new id for each old one (HMAC-SHA-256 as hex), which nobody can compute without the secret."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(c, "UTF-8")), 256))), 256)
