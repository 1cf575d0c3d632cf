import numpy as np

from kinscope.llm.jobs import URL_RULES
from kinscope.llm.urls import UrlRule, compute_host_reputations, classify_urls
from tests.llm.corpus import normalize_rows, make_pages_df, table


def make_url_outcomes_df(spark, host_counts):
    rows = [
        (f"https://{host}/{n}", n < n_good)
        for host, (n_good, n_total) in host_counts.items()
        for n in range(n_total)
    ]
    return table(spark, rows, "url string, is_good boolean")


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://A.Example.ORG/es/1?x#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/12", "example.org", "/EN/12", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?to=/es/", "example.org", "", None, "allow"),
        (
            "x://É.com/de/http://b.org/",
            "É.com",
            "/de/http://b.org/",
            "com/de/",
            "block",
        ),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("http://a.net/x", "a.net", "/x", "net/x", "block"),
        ("example.org/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (f"//://{'a.' * 50_000}org/", f"{'a.' * 50_000}org", "/", "org/", "allow"),
    ]
    rules = [*URL_RULES, UrlRule("allow", "net", "/x"), UrlRule("block", "net", "/x")]
    rows = [(None, url, None) for url, *_ in cases]
    classified_df = classify_urls(
        make_pages_df(spark, rows), make_url_outcomes_df(spark, {}), rules
    )
    assert normalize_rows(
        classified_df.select("url", "host", "path", "rule", "verdict").collect()
    ) == normalize_rows(cases)


def test_host_with_few_labels_falls_back_to_domain_and_suffix_priors(spark):
    rng = np.random.default_rng(7)
    host_counts = {
        f"h{n}.site{n % 60}.example": (rng.binomial(20, 0.9), 20) for n in range(240)
    }
    host_counts |= {f"h{n}.spam.example": (2, 20) for n in range(4)}
    host_counts |= {f"site{n}.invalid": (1, 30) for n in range(12)}
    host_counts |= {"unlucky.site0.example": (0, 1), "hacked.site1.example": (10, 100)}
    expected_verdicts = {
        "user@H0.spam.example.:8080": "block",
        "new.spam.example": "block",
        "new.site0.example": "allow",
        "unlucky.site0.example": "allow",
        "hacked.site1.example": "block",
        "unseen.invalid": "block",
        "unseen.example": "allow",
    }
    rows = [(n, f"http://{host}/", None) for n, host in enumerate(expected_verdicts)]
    classified_df = classify_urls(
        make_pages_df(spark, rows), make_url_outcomes_df(spark, host_counts)
    )
    assert [row.verdict for row in sorted(classified_df.collect())] == list(
        expected_verdicts.values()
    )


def test_shrinkage_reduces_mse_and_upper_bound_is_calibrated(spark):
    rng = np.random.default_rng(6)
    domain_rates = rng.beta(6, 3, 40)
    means = enumerate(np.tile(domain_rates, 15))
    true_rates = {
        f"h{n}.d{n % 40}.co.uk": rng.beta(20 * mean, 20 * (1 - mean))
        for n, mean in means
    }
    host_counts = {
        host: (rng.binomial(6, rate), 6) for host, rate in true_rates.items()
    }
    reputations = compute_host_reputations(
        make_url_outcomes_df(spark, host_counts)
    ).collect()
    assert {(row.suffix, row.domain.count(".")) for row in reputations} == {
        ("co.uk", 2)
    }
    shrinkage_mse = np.mean(
        [(row.reputation - true_rates[row.host]) ** 2 for row in reputations]
    )
    raw_mse = np.mean(
        [(row.good / row.labelled - true_rates[row.host]) ** 2 for row in reputations]
    )
    assert shrinkage_mse < 0.4 * raw_mse
    assert (
        0.88
        < np.mean([true_rates[row.host] <= row.reputation_bound for row in reputations])
        < 0.99
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(
            make_pages_df(spark, []), make_url_outcomes_df(spark, {})
        ).collect()
        == []
    )
