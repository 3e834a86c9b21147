"""Allow or block pages by URL, using explicit rules first and falling back to host reputation."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)

from meterline.llm.documents import with_lookup
from meterline.llm.host_reputation import TWO_LABEL_SUFFIXES, host_reputations
from meterline.llm.stages import materialize_lookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_RULE_TYPE = "struct<text: string, verdict: string>"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """A rule matching URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlPolicy:
    """URL filtering rules and host reputation thresholds.

    If no rule matches, a host is blocked when its bad page rate exceeds `max_bad_rate` at the given
    confidence level. Rules compile to a single expression, which scales to a few hundred rules.
    """

    rules: Sequence[UrlRule] = ()
    max_bad_rate: float = 0.5
    confidence: float = 0.95
    suffixes: Collection[str] = TWO_LABEL_SUFFIXES

    def __post_init__(self):
        if any(rule.verdict not in (ALLOW, BLOCK) for rule in self.rules):
            raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")


def url_host(url: Column) -> Column:
    """Extract the host: the text between the first `://` and the path, query or fragment.

    Only ASCII letters are lowercased.
    """
    return translate(_url_part(url, 1), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def url_path(url: Column) -> Column:
    return _url_part(url, 2)


def classify_urls(
    pages: DataFrame, labels: DataFrame, policy: UrlPolicy = UrlPolicy()
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, and the host's `bad_rate` and `bad_rate_bound`.

    `pages` requires only a `url` column. `labels` has `url` and `is_bad`; null labels are ignored
    and rows are not deduplicated. The longest matching rule applies, with ties going to the first.
    URLs that are null or lack `://` get an empty host and path, and share a single reputation.
    Without labels, only rules can block a page.
    """
    host = url_host(col("url"))
    path = url_path(col("url"))
    host_labels = labels.select(host.alias("host"), "is_bad").unionByName(
        pages.select(host.alias("host")), allowMissingColumns=True
    )
    label_counts = host_labels.groupBy("host").agg(
        count("is_bad").alias("labelled"), count_if("is_bad").alias("bad")
    )
    reputations = host_reputations(label_counts, policy.confidence, policy.suffixes)
    reputations = materialize_lookup(
        reputations.select("host", "bad_rate", "bad_rate_bound"), "reputations"
    )
    joined, lookup_col = with_lookup(pages, host, reputations, "host")

    rule = _longest_matching_rule(policy.rules, col(lookup_col)["host"], path)
    bad_rate_bound = col(lookup_col)["bad_rate_bound"]
    reputation_verdict = when(bad_rate_bound > policy.max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    new_columns = {
        "host": col(lookup_col)["host"],
        "path": path,
        "rule": rule["text"],
        "verdict": coalesce(rule["verdict"], reputation_verdict),
        "bad_rate": col(lookup_col)["bad_rate"],
        "bad_rate_bound": bad_rate_bound,
    }
    return joined.withColumns(new_columns).drop(lookup_col)


def _url_part(url: Column, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _HOST_AND_PATH, group_index), lit(""))


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)).cast(_RULE_TYPE),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None).cast(_RULE_TYPE))
