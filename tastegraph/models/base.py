"""Base class for models stored as a set of named tables."""

import functools
from collections.abc import Callable
from dataclasses import dataclass, fields
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tastegraph.sources import folders
from tastegraph.sources.scratch import save_table, saved_once


@dataclass(frozen=True)
class TableModel:
    """A model whose fields are all DataFrames. It is saved as a directory with one Parquet table per field."""

    def save(self, path: str) -> Self:
        """Write the model to a new directory and return the saved copy."""
        tables = {field.name: getattr(self, field.name) for field in fields(self)}
        folders.require_absent(next(iter(tables.values())).sparkSession, path)
        return type(self)(
            *(
                save_table(table, f"{path}/{name}").frame
                for name, table in tables.items()
            )
        )

    @classmethod
    def saved_once(
        cls, spark: SparkSession, path: str, build: Callable[[], Self]
    ) -> Self:
        """Load the model at ``path``, calling ``build`` only to write tables that no earlier run has saved."""
        cached_build = functools.cache(build)

        def load_or_build_table(name: str) -> DataFrame:
            return saved_once(
                spark, f"{path}/{name}", lambda: getattr(cached_build(), name)
            )

        return cls(*(load_or_build_table(field.name) for field in fields(cls)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model. Raises ``FileNotFoundError`` if any table is missing or incomplete."""
        table_paths = [f"{path}/{field.name}" for field in fields(cls)]
        if not all(
            folders.is_write_complete(spark, table_path) for table_path in table_paths
        ):
            raise FileNotFoundError(f"no complete {cls.__name__} in {path}")
        return cls(*map(spark.read.parquet, table_paths))
