"""URL filtering with a small set of site-level rules, followed by a blocklist of any size."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from curbwatch.llm.bloom import BlockedBloomFilter
from curbwatch.llm.columns import null_to_empty, unique_column_name
from curbwatch.operators.joins import HotKeySalting
from curbwatch.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Tracking parameters identify the traffic source, not the page.
_TRACKING_PARAM_PATTERN = r"^(?i:utm_[a-z]+|gclid|fbclid|msclkid|ref)(?:=|\z)"


@dataclass(frozen=True)
class SiteRule:
    """A ``verdict`` for URLs under a ``path`` prefix on a lowercase ``host`` or its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        """Host and path as one text, such as ``example.net/en/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.path)


def extract_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, repeated and trailing slashes, index file,
    fragment and tracking parameters. The remaining query parameters are sorted.
    """
    host = regexp_replace(
        extract_host(url), r"(?s)^(?:.*@)?(?:www\.)?|\.?(?::80|:443)?\z", ""
    )
    path = regexp_replace(extract_path(url), "/{2,}", "/")
    path = regexp_replace(path, r"/(?:index\.(?:html?|php))?\z", "")
    params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(params), "&"), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule],
    blocklist: DataFrame,
    max_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Add ``host``, ``path``, ``canonical_url``, ``rule``, ``listed`` and ``verdict`` to ``pages``.

    The longest matching rule sets the verdict, with ties going to the first. If no rule matches, a
    page is blocked when it is ``listed``: its ``url`` has the same canonical form as a ``url`` in
    ``blocklist``.

    Only pages that match a Bloom filter of the blocklist are shuffled, for a hash join that removes
    false positives. ``pages`` is materialized, so pass only the columns you need.

    A null URL, or one without ``://``, has an empty host and path, is never listed and is allowed.
    Duplicate pages are preserved; duplicate blocklist entries have no effect.
    """
    blocked_urls = (
        blocklist.select(canonical_url("url").alias("canonical_url"))
        .dropna()
        .distinct()
    )
    blocked_urls = materialize(blocked_urls, "blocklist")
    bloom = BlockedBloomFilter.build(
        blocked_urls, "canonical_url", max_bytes=max_filter_bytes
    )

    url_cols = {
        "host": extract_host("url"),
        "path": extract_path("url"),
        "canonical_url": canonical_url("url"),
    }
    bloom_hit_col = unique_column_name(pages, "possible")
    key = col("canonical_url")
    probed = pages.drop("listed").withColumns(url_cols)
    probed = probed.withColumn(
        bloom_hit_col, key.isNotNull() & bloom.might_contain(key)
    )
    probed = materialize(probed, "probed-pages")
    checked = _verify_blocklist_matches(
        probed.filter(col(bloom_hit_col)), blocked_urls
    ).unionByName(probed.filter(~col(bloom_hit_col)).withColumn("listed", lit(False)))

    rule = _match_longest_rule(rules, col("host"), col("path"))
    blocklist_verdict = when(col("listed"), BLOCK).otherwise(ALLOW)
    verdict_cols = {
        "rule": rule["name"],
        "verdict": coalesce(rule["verdict"], blocklist_verdict),
    }
    return checked.withColumns(verdict_cols).drop(bloom_hit_col)


def _verify_blocklist_matches(
    candidates: DataFrame, blocked_urls: DataFrame
) -> DataFrame:
    """Add ``listed`` to ``candidates`` with an exact join, salting hot URLs to handle skew."""
    counts = materialize(candidates.groupBy("canonical_url").count(), "suspect-counts")
    salting = HotKeySalting.from_counts(counts, ["canonical_url"])
    salting = replace(salting, column=unique_column_name(candidates, "lane"))
    blocked_urls = (
        salting.copy(blocked_urls).withColumn("listed", lit(True)).hint("shuffle_hash")
    )
    joined = salting.deal(candidates).join(
        blocked_urls, ["canonical_url", salting.column], "left"
    )
    joined = joined.withColumn("listed", col("listed").isNotNull())
    return joined.drop(salting.column, salting.width_column)


def _match_longest_rule(
    rules: Sequence[SiteRule], host: Column, path: Column
) -> Column:
    def evaluate_rule(rule: SiteRule) -> Column:
        result = struct(
            lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
        )
        return when(rule.fits(host, path), result)

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    no_match = lit(None).cast("struct<name: string, verdict: string>")
    return coalesce(*map(evaluate_rule, longest_first), no_match)


def _extract_url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, group)
