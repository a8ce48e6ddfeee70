from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import Column

from tallylake.operators.frames import create_local_df


@pytest.fixture
def apply(spark) -> Callable[..., list]:
    """Return a helper that evaluates a column function on each input (a scalar or a tuple)."""

    def evaluate(func: Callable[..., Column], inputs: Iterable, *dtypes: str) -> list:
        rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
        schema = ", ".join(
            f"c{i} {dtype}" for i, dtype in enumerate(dtypes or ["string"])
        )
        df = create_local_df(spark, rows, schema)
        result_df = df.select(func(*(df[name] for name in df.columns)))
        return result_df.toArrow().column(0).to_pylist()

    return evaluate
