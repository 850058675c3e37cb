"""vinlake: vehicle-decoder response processing on Spark.

Raw decoder responses (JSON Lines, possibly gzipped) are parsed strictly,
flattened into bronze records, keyed and pivoted into one silver row per
vehicle configuration, typed into a vehicles table and enriched from a
body-class lookup into gold reports.  Every step is a DataFrame -> DataFrame
function built from Spark's own expressions, so Catalyst plans the work and
it scales with the cluster.
"""

from vinlake import settings

__all__ = ["settings"]
