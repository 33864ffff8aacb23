"""Synthetic address keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefixes of the two address families the traffic generator uses.
USER_PREFIX = "172.10"


def id_to_ip(user_id: Column, prefix: str = USER_PREFIX) -> Column:
    """``prefix.(id div 255).(id mod 255)``: integer division by 255, no padding or cap.

    A null id gives a null address.
    """
    rem = F.pmod(user_id, F.lit(255))
    quot = ((user_id - rem) / F.lit(255)).cast("bigint")
    return F.concat(F.lit(prefix + "."), quot.cast("string"), F.lit("."), rem.cast("string"))
