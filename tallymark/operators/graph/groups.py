"""Convert the ``label`` that an algorithm assigns to each ``user_id`` into group ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tallymark.operators.skew import lookup_join
from tallymark.sources.scratch import Snapshot, snapshot


def resolve_labels(users: DataFrame, levels: Sequence[Snapshot]) -> DataFrame:
    """Return each user's final ``label``, where each level remaps the previous level's labels.

    An id missing from a level maps to itself. The levels shrink, so they are resolved in reverse
    order and only the final join is as large as ``users``.
    """
    mappings = [users.select("user_id", col("user_id").alias("label"))]
    mappings += [level.df.select("user_id", "label") for level in levels]
    resolved = mappings.pop()
    for mapping, next_level in zip(reversed(mappings), reversed(levels)):
        joined = lookup_join(
            mapping, resolved.toDF("label", "later"), "label", next_level.count, "left"
        )
        resolved = joined.select("user_id", coalesce("later", "label").alias("label"))
    return resolved


def assign_group_ids(labels: DataFrame, prefix: str) -> DataFrame:
    """Give each user its group's minimum id and size, as ``<prefix>_id`` and ``<prefix>_size``."""
    members = snapshot(labels)
    groups = members.df.groupBy("label").agg(
        F.min("user_id").alias(f"{prefix}_id"), count("*").alias(f"{prefix}_size")
    )
    return lookup_join(members.df, groups, "label", members.count).drop("label")
