"""Password hashing as the shop stores it.

The shop keeps unsalted SHA-1 hex digests.  They are reproduced only to match
existing accounts; they are not safe for new credentials.  Plain passwords and
hashes never appear in reports or reject lists.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sha1_hex(text: Column) -> Column:
    """Lower-case hex SHA-1 of the UTF-8 bytes of ``text``."""
    return F.sha1(F.encode(text, "UTF-8"))
