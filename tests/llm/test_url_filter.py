import random
import re

import numpy as np
import pytest

from tests.llm.corpora import collect_by_id, lower_ascii, read_stored_texts, table
from wireloom.llm.bloom_cascade import build_level, build_cascade, contains, probe_level
from wireloom.llm.queries import URL_RULES, url_verdicts
from wireloom.llm.url_filter import apply_url_rules

PAGES = "page_id long, url string"
RULES = "action string, host string, path string"


def brute_force_url_filter(url, rules):
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower_ascii(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + path_prefix), action, domain + path_prefix)
        for action, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict


def test_bloom_cascade_eliminates_first_level_false_positives():
    universe = np.random.default_rng(0).integers(0, 2**64, (200_000, 2), np.uint64)
    members = universe[:5000]
    first_level = build_level(members, probes=4)
    candidates = universe[probe_level(first_level, universe)]
    levels = build_cascade(first_level, members, candidates)
    assert len(candidates) > 2 * len(members) and len(levels) > 4
    assert np.flatnonzero(contains(levels, universe)).tolist() == list(range(5000))
    assert sum(level.bits.nbytes for level in levels) < 3 * len(members)


def test_sample_matches_brute_force_without_join_or_shuffle(spark, sample_dir):
    result_df = url_verdicts(spark, sample_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
    urls = read_stored_texts(sample_dir, "pages")
    assert {row.page_id: row[1:] for row in result_df.collect()} == {
        page_id: brute_force_url_filter(url, URL_RULES) for page_id, url in urls.items()
    }


def test_handles_edge_case_urls(spark):
    long_host = "a." * 100_000 + "net"
    cases = [
        (
            "HTTP://WWW.Example.NET/en/a?x#y",
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net?to=/en/", "example.net", "", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("x://É.org/fr/ftp://a.net/", "É.org", "/fr/ftp://a.net/", "org/fr/", "allow"),
        (f"://{long_host}/", long_host, "/", "net/", "block"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = table(spark, [(None, case[0]) for case in cases], PAGES)
    actual = apply_url_rules(pages_df, table(spark, URL_RULES, RULES)).collect()
    assert [row[1:] for row in actual] == [case[1:] for case in cases]


def test_large_rule_set_with_ties_matches_brute_force_across_cascades(spark):
    rng = random.Random(0)

    def generate_host_and_path(max_labels, max_path_chars):
        host = ".".join(rng.choices("abcde", k=rng.randint(2, max_labels)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_path_chars)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(4, 3))
        for _ in range(400)
    ]
    urls = {n: "https://" + "".join(generate_host_and_path(5, 5)) for n in range(3000)}
    result_df = apply_url_rules(
        table(spark, urls.items(), PAGES),
        table(spark, rules, RULES),
        rules_per_cascade=120,
    )
    assert {n: row[1:] for n, row in collect_by_id(result_df, "page_id").items()} == {
        n: brute_force_url_filter(url, rules) for n, url in urls.items()
    }


def test_handles_edge_case_rules_and_empty_tables(spark):
    pages_df = table(
        spark, [(1, "http://a.b"), (2, "http://c/d/e"), (3, "http://z/")], PAGES
    )
    rules = [
        ("allow", "B", None),
        ("allow", "c", "d/"),
        ("allow", None, "/"),
        ("allow", "", ""),
    ]
    actual = apply_url_rules(
        pages_df, table(spark, rules, RULES), default="block"
    ).collect()
    assert [row[3:] for row in actual] == [
        ("b", "allow"),
        ("c/d/", "allow"),
        (None, "block"),
    ]
    assert {
        row.rule for row in apply_url_rules(pages_df, table(spark, [], RULES)).collect()
    } == {None}
    assert (
        apply_url_rules(table(spark, [], PAGES), table(spark, rules, RULES)).collect()
        == []
    )
    with pytest.raises(ValueError, match="allow or block"):
        apply_url_rules(pages_df, table(spark, [(None, "a", "/")], RULES))
