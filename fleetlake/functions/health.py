"""Device health classification by heartbeat age."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age thresholds of the last heartbeat: younger than ONLINE is online, younger than
# WARNING is warning, anything older is offline.  Comparisons are strict.
ONLINE_WITHIN = dt.timedelta(minutes=5)
WARNING_WITHIN = dt.timedelta(minutes=30)


def health_status(last_seen: Column, as_of: dt.datetime) -> Column:
    """``online``, ``warning`` or ``offline`` for a heartbeat time judged at ``as_of``."""
    return (
        F.when(last_seen > F.lit(as_of - ONLINE_WITHIN), F.lit("online"))
        .when(last_seen > F.lit(as_of - WARNING_WITHIN), F.lit("warning"))
        .otherwise(F.lit("offline"))
    )
