"""Settings shared by the named jobs and the pipeline stages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from curbwatch.llm.secret_scan import Ownership
from curbwatch.llm.tokens import Vocabulary
from curbwatch.llm.urls import ALLOW, BLOCK, SiteRule

SEQUENCE_TOKENS = 4096

# The rating scale and the minimum grade accepted for training.
JUNK, OFFENSIVE, SOUND = range(3)
MIN_GRADE = OFFENSIVE

# A corpus has no repository metadata, so treat each document as a repository owned by its source.
OWNERSHIP = Ownership(owner="source", repository="doc_id")

SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to a ``grade``: ``JUNK``, ``OFFENSIVE`` (well written but toxic) or ``SOUND``."""
    well_written_grade = when(col("toxic") == 1, OFFENSIVE).otherwise(SOUND)
    grade = when(col("quality") == 0, JUNK).when(
        col("quality") == 1, well_written_grade
    )
    return labels.select("doc_id", grade.alias("grade"))


def packing_vocabulary() -> Vocabulary:
    """Load the word-level vocabulary for packed sequences, with EOS token id 1."""
    return Vocabulary.load("word_bpe_49k.json", end_id=1)


def shard_vocabulary() -> Vocabulary:
    """Load the byte-level vocabulary for shards, which decodes losslessly."""
    return Vocabulary.load("byte_bpe_50k.json", end_id=50256)
