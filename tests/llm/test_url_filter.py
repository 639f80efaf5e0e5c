import random

import numpy as np

from meterhouse.llm.link_graph import (
    PropagationConfig,
    extract_page_links,
    propagate_trust,
)
from meterhouse.llm.url_filter import (
    BLOCK,
    DEFAULT_URL_RULES,
    UrlRule,
    filter_urls,
    derive_seed_hosts,
)
from meterhouse.llm.urls import canonical_url
from meterhouse.sources.tables import literal_table
from tests.llm.support import table
from tests.support import assert_rows

LINKS_SCHEMA = {"source": "string", "target": "string"}
SEEDS_SCHEMA = {"host": "string", "is_trusted": "boolean"}
SHORT_PROPAGATION = PropagationConfig(iterations=3)


def test_extracts_only_followable_links_with_a_host(spark):
    html = """<A class=x HREF='HTTP://One.test/a'>1</A> <a href=//two.test?q>2</a> <a href="/local">3</a>
        <a rel="ugc nofollow" href="https://three.test">4</a> <!-- <a href="https://four.test"> -->
        <script>write('<a href="https://five.test">')</script> <a data-href="https://six.test">"""
    pages = table(
        spark,
        "pages",
        [(1, "http://own.test/", html), (2, None, None), (3, "", "<!--" * 10**5)],
    )
    assert_rows(
        extract_page_links(pages), [("own.test", "one.test"), ("own.test", "two.test")]
    )


def test_trust_propagation_matches_power_iteration(spark):
    rng = random.Random(1)
    links = [(rng.randrange(12), rng.choice([0, rng.randrange(14)])) for _ in range(60)]
    weights = np.zeros((14, 14))
    for source, target in links:
        weights[source, target] += source != target

    def compute_pagerank(weights: np.ndarray, seeds: list[int]) -> np.ndarray:
        scores = seed_scores = np.isin(np.arange(14), seeds) / len(seeds)
        for _ in range(7):
            scores = 0.15 * seed_scores + 0.85 * scores @ (
                weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
            )
        return scores

    link_rows = [(str(source), str(target)) for source, target in links] + [
        (None, "1"),
        ("1", None),
        ("1", ""),
    ]
    seeds = [
        ("1", True),
        ("1", True),
        ("2", True),
        ("0", False),
        (None, True),
        ("3", None),
    ]
    scores_df = propagate_trust(
        literal_table(spark, link_rows, LINKS_SCHEMA),
        literal_table(spark, seeds, SEEDS_SCHEMA),
        PropagationConfig(iterations=7),
    )
    expected = zip(
        map(str, range(14)),
        compute_pagerank(weights, [1, 2]).tolist(),
        compute_pagerank(weights.T, [0]).tolist(),
        strict=True,
    )
    assert_rows(scores_df, [row for row in expected if row[1] + row[2] > 0])


def test_distrust_propagates_through_long_link_chain(spark):
    hosts = ["casino.test", *(f"hop{index}.test" for index in range(23))]
    pages = table(
        spark,
        "pages",
        [(page_id, f"http://{host}/") for page_id, host in enumerate(hosts)],
    )
    links = literal_table(spark, zip(hosts[1:], hosts[:-1], strict=True), LINKS_SCHEMA)
    assert_rows(
        filter_urls(pages, links, derive_seed_hosts(pages)).select("verdict"),
        [(BLOCK,)] * len(hosts),
    )


def test_scores_converge_on_cyclic_graph(spark):
    links = literal_table(spark, [("a", "b"), ("b", "a")], LINKS_SCHEMA)
    scores_df = propagate_trust(
        links, literal_table(spark, [("a", True)], SEEDS_SCHEMA)
    )
    assert_rows(
        scores_df, [("a", 1 / 1.85, 0.0), ("b", 0.85 / 1.85, 0.0)], tolerance=1e-6
    )


def test_hosts_linking_to_spam_are_blocked_unless_allowlisted_or_trusted(spark):
    links = {
        "http://good.org/fr/": "news.com",
        "http://news.com/": "big-casino.com",
        "http://farm.com/": "big-casino.com",
        "http://feeder.com/": "farm.com",
        "http://shop.example.net/en/": "farm.com",
        "http://shop.example.net/de/": "farm.com",
        "http://big-casino.com/": "victim.com",
        "http://victim.com/": "victim.com",
    }
    pages = table(
        spark,
        "pages",
        [
            (page_id, url, f'<a href="//{links[url]}">')
            for page_id, url in enumerate(links)
        ],
    )
    result_df = filter_urls(
        pages,
        extract_page_links(pages),
        derive_seed_hosts(pages),
        propagation=SHORT_PROPAGATION,
    )
    expected_verdicts = [
        "allow",
        "allow",
        "block",
        "block",
        "allow",
        "block",
        "block",
        "allow",
    ]
    assert_rows(result_df.select("page_id", "verdict"), enumerate(expected_verdicts))


def test_rule_matching_handles_edge_case_urls(spark):
    long_path = "/" + "x" * 10**6
    expected_by_url = {
        "https://WWW.Example.NET/en/a?b#c": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "https://example.net?/en/": ("example.net", "", None, "allow"),
        "https://example.net:80/": ("example.net:80", "/", None, "allow"),
        "ftp://İnternet/de/": ("İnternet", "/de/", None, "allow"),
        "see ://example.com/de/\n://org/fr/": (
            "example.com",
            "/de/\n://org/fr/",
            "example.com/de/",
            "block",
        ),
        "http://org/fr/": ("org", "/fr/", "org/fr/", "allow"),
        "http://ab.org/fr/": ("ab.org", "/fr/", "ab.org/", "block"),
        "http://net" + long_path: ("net", long_path, "net/", "block"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = table(
        spark, "pages", [(None, url) for url in [*expected_by_url, *expected_by_url]]
    )
    rules = [*DEFAULT_URL_RULES, UrlRule(BLOCK, "ab.org", "/")]
    result_df = filter_urls(
        pages,
        extract_page_links(pages),
        literal_table(spark, [], SEEDS_SCHEMA),
        rules,
        propagation=SHORT_PROPAGATION,
    )
    assert_rows(
        result_df,
        [(None, *fields, 0.0, 0.0) for fields in expected_by_url.values()] * 2,
    )


def test_empty_input_returns_no_rows(spark):
    pages = table(spark, "pages", [])
    assert (
        filter_urls(
            pages,
            extract_page_links(pages),
            derive_seed_hosts(pages),
            propagation=SHORT_PROPAGATION,
        ).collect()
        == []
    )


def test_canonicalizes_urls(spark):
    expected_by_url = {
        "HTTP://Site.TEST:80?b=2&utm_source=x&a=1#top": "http://site.test/?a=1&b=2",
        "https://site.test:443/Path/?": "https://site.test/Path/",
        "https://site.test:80/a": "https://site.test:80/a",
        "site.test/a": None,
        None: None,
    }
    urls = literal_table(spark, zip(expected_by_url), {"url": "string"})
    assert_rows(urls.select("url", canonical_url("url")), expected_by_url.items())
