"""URL filtering with a small set of host and path rules, followed by an exact-match blocklist of any size."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    translate,
    when,
)

from filmloom.llm.bloom import BlockedBloomFilter
from filmloom.operators.joins import salted_lookup_join
from filmloom.workspace import materialize

# Captures the host, path and query after the first `://`.
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Tracking parameters identify the traffic source, not the page.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid|ref)(=|\z)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a lowercase host and its subdomains, matching URL paths with the prefix `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    bits_per_url: int = 16,
    max_filter_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `canonical_url` and `listed` for every row of `pages`.

    The longest matching rule applies, with `block` taking precedence on ties. If no rule matches, a page is blocked
    when its canonical URL equals that of a `url` in `blocklist`. A blocked Bloom filter of at most `max_filter_bytes`
    rules out most pages without a shuffle; an exact hash join on the remaining candidates removes false positives.

    A URL that is null, empty or lacks `://` has an empty host and path and a null canonical form: such pages are
    allowed, and such blocklist entries are ignored. URL length is unlimited. Duplicate pages are preserved, and
    blocklist entries are deduplicated. Other columns are ignored. Empty `pages` produces empty output, and an empty
    blocklist blocks nothing.
    """
    blocked_urls = blocklist.select(canonical_url(col("url")).alias("canonical_url"))
    blocked_urls = materialize(
        blocked_urls.filter(isnotnull("canonical_url")).distinct()
    )
    url = col("url")
    parsed_df = pages.select(
        "page_id",
        _extract_host(url).alias("host"),
        _extract_url_part(url, 2).alias("path"),
        canonical_url(url).alias("canonical_url"),
    )
    flagged_df = BlockedBloomFilter(blocked_urls, bits_per_url, max_filter_bytes).mark(
        parsed_df, "canonical_url", "possible"
    )
    lookup_df = blocked_urls.withColumn("listed", lit(True)).hint("shuffle_hash")
    joined_df = salted_lookup_join(
        flagged_df.filter("possible"),
        lookup_df,
        ["canonical_url"],
        spread_by="page_id",
        how="left",
    )
    combined_df = joined_df.unionByName(
        flagged_df.filter("NOT possible"), allowMissingColumns=True
    ).fillna({"listed": False})

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    rule_conditions = [
        (rule.fits(col("host"), col("path")), rule) for rule in sorted_rules
    ]
    blocklist_verdict = when(col("listed"), "block").otherwise("allow")
    return combined_df.select(
        "page_id",
        "host",
        "path",
        coalesce(
            *(when(condition, rule.name) for condition, rule in rule_conditions),
            lit(None).cast("string"),
        ).alias("rule"),
        coalesce(
            *(when(condition, rule.verdict) for condition, rule in rule_conditions),
            blocklist_verdict,
        ).alias("verdict"),
        "canonical_url",
        "listed",
    )


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it lacks `://`.

    Strips the scheme, user info, `www.`, default port, repeated and trailing slashes, fragment and tracking
    parameters, lowercases the host, and sorts the remaining query parameters.
    """
    host = regexp_replace(
        _extract_host(url), r"(?s)^(.*@)?(www\.)?|\.?(:(80|443)?)?\z", ""
    )
    path = regexp_replace(_extract_url_part(url, 2), r"/(?=/|\z)", "")
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(url.contains("://"), concat_ws("?", concat(host, path), query))


def _extract_host(url: Column) -> Column:
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)
