"""Test URL rules and their propagation through aliases, using synthetic URLs."""

from channelwise.llm import queries
from channelwise.llm.url_filter import (
    infer_url_aliases,
    extract_declared_aliases,
    apply_url_rules,
)
from channelwise.sources.tables import create_small_table
from tests.support import assert_matches_sql, assert_same_rows


def run_url_filter(spark, urls, aliases=(), rules=queries.URL_RULES):
    return apply_url_rules(
        create_small_table(spark, [(url,) for url in urls], "url string"),
        create_small_table(spark, rules, "host string, path string, verdict string"),
        create_small_table(spark, aliases, "url string, target string"),
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        ("http://a.NET/x?y", "a.net", "/x", "net/", "block"),
        *[
            (
                "https://WWW.Example.net/en/1#top",
                "www.example.net",
                "/en/1",
                "example.net/en/",
                "allow",
            )
        ]
        * 2,
        ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("http://a.net?to=/x", "a.net", "", None, "allow"),
        (
            "http://É.net:80/u=http://b.net/",
            "É.net:80",
            "/u=http://b.net/",
            None,
            "allow",
        ),
        ("http://tie.io/ab", "tie.io", "/ab", "tie.io/a", "allow"),
        ("http://all.io", "all.io", "", "all.io", "block"),
        ("file:///etc", "", "/etc", None, "allow"),
        ("a.net/x", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (f"http://{'a.' * 50_000}net/", f"{'a.' * 50_000}net", "/", "net/", "block"),
    ]
    rules = [*queries.URL_RULES, ("tie.io", "/a", "block"), ("tie.io", "/a", "allow")]
    rules += [("ALL.io", None, "block"), (None, "/", "block"), ("planet", "/", None)]
    result_df = run_url_filter(spark, [row[0] for row in expected], rules=rules)
    assert_same_rows(result_df.drop("alias_rule").collect(), expected)


def test_block_propagates_to_all_aliases_unless_one_is_allowed(shuffling_spark):
    chain = [f"http://hop{n * 7 % 10}.io/" for n in range(6)]
    aliases = [
        *zip(chain, [*chain[1:], "https://SPAM.net/#x"]),
        (chain[3], chain[0]),
        (None, chain[0]),
    ]
    aliases += [
        ("http://mixed.io/", "http://bad.net/"),
        ("http://mixed.io/", "http://good.org/fr/"),
    ]
    aliases += [
        ("http://plain.io/", "http://other.io/"),
        ("nonsense", "http://bad.net/"),
    ]
    expected = [
        *((url, "block", "net/") for url in chain),
        ("http://hop0.io/?another", "allow", None),
        ("http://mixed.io/", "allow", None),
        ("http://bad.net/", "block", None),
        ("http://good.org/fr/", "allow", None),
        ("http://plain.io/", "allow", None),
        ("nonsense", "allow", None),
        (None, "allow", None),
    ]
    result_df = run_url_filter(shuffling_spark, [row[0] for row in expected], aliases)
    assert_same_rows(
        result_df.select("url", "verdict", "alias_rule").collect(), expected
    )


def test_extracts_and_resolves_canonical_links_and_meta_refreshes(spark):
    targets_by_html = {
        '<link rel="canonical" href="http://b.io/x?a=1&amp;b=2">': "http://b.io/x?a=1&b=2",
        "<LINK HREF='//c.io/' REL=Canonical>": "https://c.io/",
        "<link rel=canonical href=/top>": "https://a.io/top",
        "<link rel=canonical href=../up/./x?q=../y>": "https://a.io/one/up/x?q=../y",
        "<link rel=canonical href=?page=1>": "https://a.io/one/two/page?page=1",
        '<meta content="0; URL=next" http-equiv="Refresh">': "https://a.io/one/two/next",
    }
    no_alias_pages = [
        "<link rel=stylesheet href=/s>",
        "<!-- <link rel=canonical href=/old> -->",
        "",
        None,
    ]
    rows = [
        (f"https://a.io/one/two/page?n={n}", page)
        for n, page in enumerate([*targets_by_html, *no_alias_pages])
    ]
    aliases_df = extract_declared_aliases(
        create_small_table(
            spark, [*rows, (None, rows[0][1])], "url string, html string"
        )
    )
    assert_same_rows(
        aliases_df.collect(),
        [(url, targets_by_html[page]) for url, page in rows if page in targets_by_html],
    )


def test_common_variants_map_to_canonical_url(spark):
    targets_by_url = {
        "http://M.a.io/x/index.html#top": "http://a.io/x/",
        "https://www.a.io/?utm_source=feed&page=2&gclid=1": "https://a.io/?page=2",
    }
    urls = [
        *targets_by_url,
        "http://m.io/",
        "http://a.io/x?page=2#top",
        "www.a.io/",
        None,
    ]
    aliases_df = infer_url_aliases(
        create_small_table(spark, [(url,) for url in urls], "url string")
    )
    assert dict(aliases_df.collect()) == targets_by_url


def test_sample_url_rules_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, sample_dir),
        sample_dir,
        queries.FITTING_URL_RULES_SQL,
    )
