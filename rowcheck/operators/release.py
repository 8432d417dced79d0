"""Following keyed rows through quarantine as later versions of them arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcheck.rules import RuleSet


def quarantine_history(df: DataFrame, key: str, order: list[str], rules: RuleSet) -> DataFrame:
    """When each key that ever failed a rule was quarantined and released.

    A key's versions are its rows by ``order[0]``; of rows equal in that, only
    the greatest in the rest of ``order`` counts. Output: ``key``,
    quarantined_at (its first failing version), released_at (the first version
    after its last failing one, NULL if none follows) and failed_rules (sorted
    names of the rules that its last failing version fails).

    Both steps are partial aggregates, so copies and many versions of one key
    shrink before they are shuffled. Only keys that ever failed are joined to
    their passing versions. Rows without key or time, which follow no version,
    are kept apart: the others are then the same in each step, so that Spark
    reads and shuffles them once."""
    at, rest = order[0], [F.col(c) for c in order[1:]]

    def judged(rows: DataFrame) -> DataFrame:
        versions = rows.groupBy(key, at).agg(F.max(F.struct(*rest)).alias("_v")).select(key, at, "_v.*")
        return versions.select(key, F.col(at).alias("_at"), rules.failed_names().alias("_failed"))

    def failures(versions: DataFrame) -> DataFrame:
        return (versions.filter(F.size("_failed") > 0).groupBy(key)
                        .agg(F.min("_at").alias("quarantined_at"), F.max(F.struct("_at", "_failed")).alias("_last")))

    complete = F.col(key).isNotNull() & F.col(at).isNotNull()
    dated, undated = judged(df.filter(complete)), judged(df.filter(~complete))
    passing = dated.filter(F.size("_failed") == 0).select(F.col(key).alias("_key"), "_at")
    later = (passing.join(failures(dated), (F.col("_key") == F.col(key)) & (F.col("_at") > F.col("_last._at")))
                    .groupBy("_key").agg(F.min("_at").alias("released_at")))
    return (failures(dated.unionByName(undated)).join(later, F.col("_key") == F.col(key), "left")
            .select(key, "quarantined_at", "released_at", F.col("_last._failed").alias("failed_rules")))
