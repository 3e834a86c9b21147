"""Test URL rules on edge cases, and host reputation estimates against known true rates."""

import math

import numpy as np
import pytest

from meterline.llm.host_reputation import beta_quantiles, host_reputations
from meterline.llm.queries import url_verdicts
from meterline.llm.url_filter import ALLOW, BLOCK, UrlPolicy, UrlRule, classify_urls
from meterline.sources.tables import create_inline_table
from tests.llm.support import collect_by_id

HOST_COUNTS_SCHEMA = "host string, labelled long, bad long"


def test_applies_longest_matching_rule_and_falls_back_to_reputation(spark, tmp_path):
    cases = {
        "https://M.Example.ORG/es/1?x=/y#z": (
            "m.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://anexample.org/es/": ("anexample.org", "/es/", "org/", ALLOW),
        "http://example.org?/es/": ("example.org", "", None, ALLOW),
        "x://com/de/a://b": ("com", "/de/a://b", "com/de/", BLOCK),
        "http://É.com:80/de/\n": ("É.com:80", "/de/\n", None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
        "http://spam.net/new": ("spam.net", "/new", None, BLOCK),
    }
    hosts = ["spam"] * 20 + ["a", "b", "c", "d"] * 20
    urls = [*cases, *(f"http://{host}.net/en/{n}" for n, host in enumerate(hosts, 100))]
    labels = [(n, int(n >= 110), int(n < 120)) for n in range(100, 200)]
    create_inline_table(
        spark, enumerate(urls), "page_id long, url string"
    ).write.parquet(f"{tmp_path}/pages.parquet")
    create_inline_table(
        spark, labels, "doc_id long, quality int, toxic int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    rows = collect_by_id(url_verdicts(spark, str(tmp_path)), "page_id")
    assert [rows[n][1:5] for n in range(len(cases))] == list(cases.values())


def test_unlabelled_host_falls_back_to_parent_reputation(spark):
    labelled_urls = [(f"http://h{n % 5}.farm.co.uk/", n > 3) for n in range(100)]
    labelled_urls += [
        (f"http://h{n % 7}.shop{n % 6}.co.uk/", n < 30) for n in range(600)
    ]
    labelled_urls += [
        ("http://once.shop1.co.uk/", True),
        ("http://once.shop1.co.uk/", None),
    ]
    expected_verdicts = {
        "http://user@new.farm.co.uk:8080/": BLOCK,
        "http://h1.farm.co.uk/terms": ALLOW,
        "http://once.shop1.co.uk/": ALLOW,
        "http://unheard-of.co.uk/": ALLOW,
        "http://10.0.0.1/": ALLOW,
    }
    classified_df = classify_urls(
        create_inline_table(spark, zip(expected_verdicts), "url string"),
        create_inline_table(spark, labelled_urls, "url string, is_bad boolean"),
        UrlPolicy([UrlRule(ALLOW, "farm.co.uk", "/terms")]),
    )
    assert dict(classified_df.select("url", "verdict").collect()) == expected_verdicts


def test_returns_one_row_per_host_using_longest_matching_suffix(spark):
    expected_hierarchy = [
        ("1.2", "1.2", ""),
        ("a.1.2", "1.2", "2"),
        ("ca.us", "ca.us", "us"),
        ("intranet", "intranet", "intranet"),
        ("www.city.ca.us", "city.ca.us", "ca.us"),
        ("www.school.k12.ca.us", "school.k12.ca.us", "k12.ca.us"),
        ("www.shop.us", "shop.us", "us"),
    ]
    host_counts_df = create_inline_table(
        spark, [(host, 3, 1) for host, *_ in expected_hierarchy], HOST_COUNTS_SCHEMA
    )
    rows = host_reputations(host_counts_df, suffixes={"ca.us", "k12.ca.us"}).collect()
    assert sorted(row[:3] for row in rows) == expected_hierarchy


def test_shrinkage_reduces_error_and_lower_bounds_are_calibrated(spark):
    rng = np.random.default_rng(1)
    domain_rates = rng.beta(1.5, 4.5, 1000).repeat(8)
    true_rates = rng.beta(30 * domain_rates, 30 * (1 - domain_rates))
    page_counts = rng.integers(1, 12, len(true_rates))
    bad_counts = rng.binomial(page_counts, true_rates)
    hosts = [
        f"h{n}.d{n // 8}.{'com' if n % 16 < 8 else 'org'}"
        for n in range(len(true_rates))
    ]
    rows = collect_by_id(
        host_reputations(
            create_inline_table(
                spark, zip(hosts, page_counts, bad_counts), HOST_COUNTS_SCHEMA
            )
        ),
        "host",
    )
    shrunk_rates, lower_bounds = np.array([rows[host][-2:] for host in hosts]).T
    assert ((shrunk_rates - true_rates) ** 2).mean() < 0.3 * (
        (bad_counts / page_counts - true_rates) ** 2
    ).mean()
    assert 0.92 < (true_rates > lower_bounds).mean() < 0.98


@pytest.mark.parametrize("share", [0.05, 0.5])
def test_beta_quantiles_match_closed_forms(share):
    alpha, beta = np.array([(1, 1), (2, 9), (30, 4), (1, 500)], float).T
    for a, b, x in zip(
        map(int, alpha), map(int, beta), beta_quantiles(alpha, beta, share)
    ):
        n = a + b - 1
        cdf = sum(math.comb(n, k) * x**k * (1 - x) ** (n - k) for k in range(a, n + 1))
        assert cdf == pytest.approx(share, abs=1e-3)
    alpha = np.array([1e-6, 0.2, 1e9])
    assert beta_quantiles(alpha, np.ones(3), share) == pytest.approx(
        share ** (1 / alpha), abs=1e-3
    )
