"""Result type returned by model jobs."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame


class ModelResult(NamedTuple):
    """A model's predictions and quality metrics. A metric is None when it is undefined."""

    rows: DataFrame
    quality: Mapping[str, float | None]
