"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """The wanted names, lengthened by underscores until none is a column of ``df``."""
    taken = {c.lower() for c in df.columns}
    names = []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        names.append(name)
    return names


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def read_text(path: str) -> str:
    """The whole of one small text file on this machine, such as a tokenizer's vocabulary."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def in_training_part(id_column: str, folds: int = 5) -> F.Column:
    """Whether a row may be learnt from: crc32 of its id as text is not divisible by ``folds``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds != 0


#: What this worker keeps between tasks: what made the objects, and the objects by what they were made of.
_held: tuple[Callable | None, dict] = (None, {})


def held(make: Callable, *of: Any) -> Any:
    """``make(*of)``, kept by a worker for its next tasks until it needs large objects of another kind.

    Called once a batch, it also gives back what Arrow's pool keeps of batches that are finished.
    """
    global _held
    pa.default_memory_pool().release_unused()
    if _held[0] is not make or (of not in _held[1] and len(_held[1]) == 4):
        _held = (make, {})
    if of not in _held[1]:
        _held[1][of] = make(*of)
    return _held[1][of]
