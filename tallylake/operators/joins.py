"""Many-to-one join helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, octet_length, struct, to_json

from tallylake.operators.frames import run_with_metric
from tallylake.sources.storage import checkpoint

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Per-row overhead in a join's hash table, on top of the row's values.
_ROW_OVERHEAD_BYTES = 48


def lookup(
    df: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join a DataFrame to a dimension so that skewed keys are spread over many tasks.

    No join hint is used: Spark broadcasts the dimension when its measured size allows, and
    otherwise adaptive query execution (AQE) splits the skewed partitions. AQE splits them only
    if both sides come directly from a shuffle and no downstream operator relies on the join's
    partitioning, which rules out grouping the dimension by the key just before the join or the
    result just after it. Adding the key's hash to the join condition gives the join its own
    partitioning and lets it sort on integers.

    Args:
        df: The many side of the join.
        dimension: At most one row per key, with key columns of the same names and types.
        on: The join key column or columns.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        match_nulls: Whether to use null-safe equality, so that null keys match each other.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(df.dtypes)
    right_types = dict(dimension.dtypes)
    if mismatched := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(f"Key columns differ in type: {', '.join(mismatched)}")

    aliases = {key: f"_looked_up_{key}" for key in keys}
    equality_op = "<=>" if match_nulls else "="
    conditions = [
        f"xxhash64({', '.join(aliases)}) = xxhash64({', '.join(aliases.values())})"
    ]
    conditions += [f"{left} {equality_op} {right}" for left, right in aliases.items()]
    joined = df.join(
        dimension.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
    )
    return joined.drop(*aliases.values())


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint a DataFrame and add a broadcast hint if its measured size fits ``max_bytes``.

    AQE detects that one side is small only once the other is already being shuffled. That is
    too late when joining a batch's keys to an entire stored table.
    """
    size_expr = F.sum(octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES)
    checkpointed, size_bytes = run_with_metric(df, checkpoint, size_expr)
    return broadcast(checkpointed) if size_bytes <= max_bytes else checkpointed
