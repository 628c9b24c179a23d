"""Joining facts to the place list without stalling on a hot place.

The place list grows with the fleet, and one place can send a third of all
messages. Both sides are salted: each place row is repeated ``salts`` times and
each fact row draws one salt from a hash of its own columns, so a hot place's
rows spread over ``salts`` tasks instead of one. Spark may still broadcast the
list where its size in bytes is within ``spark.sql.autoBroadcastJoinThreshold``.

Streaming queries need the salts, since adaptive execution (which splits skewed
partitions in batch joins) does not run inside micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 16


def join_places(facts: DataFrame, places: DataFrame, key: str = "location_id", how: str = "left",
                salts: int = DEFAULT_SALTS) -> DataFrame:
    """Join ``facts`` to ``places`` (unique ``key``) over ``salts`` parts of each key."""
    salt_values = F.array(*[F.lit(i) for i in range(salts)])
    salted_places = places.withColumn("_salt", F.explode(salt_values))
    row_hash = F.xxhash64(*[F.col(c) for c in facts.columns])
    salted_facts = facts.withColumn("_salt", F.pmod(row_hash, F.lit(salts)).cast("int"))
    return salted_facts.join(salted_places, [key, "_salt"], how).drop("_salt")
