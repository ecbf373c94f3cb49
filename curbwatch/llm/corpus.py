"""Readers for the tables of a training corpus."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from curbwatch.sources.tables import TABLE_OPTIONS, table_path


@dataclass(frozen=True)
class Corpus:
    """Reads the Parquet tables in ``data_dir``; each may be a single file or a directory."""

    spark: SparkSession
    data_dir: str

    @property
    def documents(self) -> DataFrame:
        """Training documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._table("documents")

    @property
    def labels(self) -> DataFrame:
        """``quality`` and ``toxic`` labels (0 or 1) by ``doc_id``, for a subset of documents."""
        return self._table("labels")

    @property
    def benchmark(self) -> DataFrame:
        """Benchmark items that must be excluded from training: ``item_id`` and ``text``."""
        return self._table("benchmark")

    @property
    def embeddings(self) -> DataFrame:
        """Embedding vectors: ``vec_id`` and ``embedding``."""
        return self._table("embeddings")

    @property
    def pages(self) -> DataFrame:
        """Crawled pages: ``page_id``, ``url`` and ``html``."""
        return self._table("pages")

    @property
    def conversations(self) -> DataFrame:
        """Conversation turns: ``conv_id``, ``turn``, ``role`` and ``text``."""
        return self._table("conversations")

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.options(**TABLE_OPTIONS).parquet(
            table_path(self.data_dir, name)
        )
