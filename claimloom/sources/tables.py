"""Access to the input tables of a run."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.sources.files import Folder

_SUFFIX = ".parquet"
_SMALL_TABLE_BYTES = 512 << 20


class Tables(Mapping[str, DataFrame]):
    """Expose a folder's ``<name>.parquet`` tables by name, e.g. ``tables["claims"]``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._folder = Folder(spark.sparkContext, folder)
        self._scans: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._scans:
            if not self._folder.exists(name + _SUFFIX):
                raise KeyError(f"{self._folder.location} has no table {name!r}")
            self._scans[name] = self.spark.read.parquet(
                f"{self._folder.location}/{name}{_SUFFIX}"
            )
        return self._scans[name]

    def __iter__(self) -> Iterator[str]:
        return (
            n.removesuffix(_SUFFIX) for n in self._folder.names() if n.endswith(_SUFFIX)
        )

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def spread(self, name: str) -> DataFrame:
        """Read a table, repartitioning it if it is small and has few files.

        This lets expensive per-row work use all cores even if the table is a single row group.
        """
        df = self[name]
        parallelism = self.spark.sparkContext.defaultParallelism
        has_few_files = 2 * len(df.inputFiles()) <= parallelism
        is_small = (
            has_few_files and self._folder.size_of(name + _SUFFIX) <= _SMALL_TABLE_BYTES
        )
        return df.repartition(parallelism) if is_small else df


def filter_by_communities(
    df: DataFrame, communities: Sequence[str] | None
) -> DataFrame:
    """Filter to the given communities, or return all rows if ``communities`` is ``None``."""
    return (
        df
        if communities is None
        else df.filter(F.col("subreddit").isin(list(communities)))
    )
