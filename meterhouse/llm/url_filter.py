"""URL filtering by explicit allow/block rules, with a fallback to host trust scores from the link graph."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat,
    count_if,
    lit,
    split,
    struct,
    when,
)

from meterhouse.llm.link_graph import PropagationConfig, propagate_trust
from meterhouse.llm.urls import url_host, url_path
from meterhouse.operators.joins import full_outer_join_all
from meterhouse.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"


class UrlRule(NamedTuple):
    """An allow/block `verdict` for URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


DEFAULT_URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

# A host becomes a blocked seed if its name, split on dots and hyphens, contains one of these words.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)

MAX_DISTRUST_SHARE = 0.75


def derive_seed_hosts(
    pages: DataFrame,
    rules: Sequence[UrlRule] = DEFAULT_URL_RULES,
    spam_words: Sequence[str] = SPAM_WORDS,
) -> DataFrame:
    """Derive seed hosts (`host`, `is_trusted`) for a crawl without curated lists.

    A host with a spam word in its name is blocked. Any other host is trusted if the rules allow more of its pages
    than they block.
    """
    verdict = col("rule.verdict")
    pages_by_host = _apply_rules(pages, rules).groupBy("host")
    hosts = pages_by_host.agg(
        (count_if(verdict == ALLOW) > count_if(verdict == BLOCK)).alias("is_favoured")
    )
    is_spam = arrays_overlap(split("host", "[.-]"), lit(list(spam_words)))
    return hosts.where(is_spam | col("is_favoured")).select(
        "host", (~is_spam).alias("is_trusted")
    )


def filter_urls(
    pages: DataFrame,
    links: DataFrame,
    seeds: DataFrame,
    rules: Sequence[UrlRule] = DEFAULT_URL_RULES,
    max_distrust_share: float = MAX_DISTRUST_SHARE,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, matching `rule`, `verdict`, and host `trust` and `distrust`.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a page is blocked when
    its host is a blocked seed, or is a non-seed whose distrust exceeds `max_distrust_share` of its combined scores.
    Hosts unreachable from any seed are allowed, as are null or malformed URLs, which get an empty host and path.
    All rows are preserved, including duplicates and rows without an ID, and empty input gives empty output.
    See `propagate_trust` for `links` and `seeds`.
    """
    seeds = materialize(seeds.select("host", "is_trusted").where("host != ''"))
    seed_flags = seeds.select("host", (~col("is_trusted")).alias("is_blocked"))
    host_scores = materialize(
        full_outer_join_all(
            ["host"], propagate_trust(links, seeds, propagation), seed_flags
        )
    )

    trust, distrust = (coalesce(name, lit(0.0)) for name in ("trust", "distrust"))
    is_blocked = coalesce(
        "is_blocked", distrust > (trust + distrust) * max_distrust_share
    )
    scored_pages = _apply_rules(pages, rules).join(host_scores, "host", "left")
    return scored_pages.select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", when(is_blocked, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )


def _apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return each page's `page_id`, `host`, `path` and highest-precedence matching `rule` (name, verdict), if any."""

    def match_rule(rule: UrlRule) -> Column:
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(
            is_match,
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )

    rules_by_precedence = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    matched_rule = coalesce(
        *map(match_rule, rules_by_precedence),
        lit(None).cast("struct<name: string, verdict: string>"),
    )
    url_parts = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    return url_parts.withColumn("rule", matched_rule)
