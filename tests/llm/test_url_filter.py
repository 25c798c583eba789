import re

import pytest

from quarterbook.errors import RequestError
from quarterbook.llm import queries
from quarterbook.llm.url_filter import (
    ALLOWED_PATTERNS,
    BLOCKED_PATTERNS,
    evaluate_urls,
    pattern_rules,
    build_rule_index,
)
from tests.llm import corpus
from tests.support.compare import assert_same_rows

PAGES_SCHEMA = "page_id bigint, url string"

# Synthetic URLs.
EDGE_CASE_URLS = [
    *[
        None,
        "",
        "example.org/es/",
        "://",
        "http://",
        "http://org",
        "http://org/",
        "http://xorg/",
        "http://x.org?/es/",
    ],
    *[
        "HTTP://WWW.Example.ORG/es/1",
        "http://example.org/ES/1",
        "http://example.org/es",
        "http://example.org/en/1",
    ],
    *[
        "http://example.org/en/19#x",
        "http://example.org/en/2",
        "http://badexample.org/es/",
        "http://É.com/fr/é",
    ],
    *[
        "http://example.org:80/es/",
        "http://a.net/x.com/de/",
        "http://a.net/?u=http://b.com/de/",
        "a://b.com/de/\n",
    ],
    *[
        "http://a\nb.com/de/",
        "http://casino.com/fr/",
        "http://casino.net/",
        "http://casinos.net/",
        "http://a.net/?xxx",
    ],
    *[
        "http://a.net/adult-education/",
        "http://ads.a.net",
        "http://roads.net/ads",
        "http://a.com/de/" + "x/" * 50_000,
    ],
]


def matches_pattern(pattern: str, url: str) -> bool:
    wildcard_regexes = {"*": ".*", "^": r"(?:[^A-Za-z0-9]|\A|\Z)"}
    regex = "".join(
        wildcard_regexes.get(char) or re.escape(char)
        for char in pattern.removeprefix("||")
    )
    return bool(
        re.search(
            (r"\A(?:[^/?#]*\.)?" if pattern.startswith("||") else "") + regex,
            url,
            re.DOTALL,
        )
    )


def brute_force_url_filter(page_id, url) -> tuple:
    host, path, suffix = re.match(
        "([^/?#]*)([^?#]*)(.*)", (url or "").partition("://")[2], re.DOTALL
    ).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    site_actions = dict.fromkeys(queries.ALLOWED_SITES, "allow") | dict.fromkeys(
        queries.BLOCKED_SITES, "block"
    )
    for site in sorted(site_actions, key=len, reverse=True):
        if f".{host}".endswith("." + site[: site.index("/")]) and path.startswith(
            site[site.index("/") :]
        ):
            return page_id, host, path, site, site_actions[site]
    pattern_actions = dict.fromkeys(ALLOWED_PATTERNS, "allow") | dict.fromkeys(
        BLOCKED_PATTERNS, "block"
    )
    matches = [
        (len(pattern), action)
        for pattern, action in pattern_actions.items()
        if matches_pattern(pattern, host + path + suffix)
    ]
    return page_id, host, path, None, max(matches, default=(0, "allow"))[1]


@pytest.mark.parametrize("case", ["sample", "odd", "empty"])
def test_url_verdicts_match_brute_force(spark, sample_dir, tmp_path, case):
    edge_case_rows = [
        *enumerate(EDGE_CASE_URLS),
        (None, EDGE_CASE_URLS[9]),
        (9, EDGE_CASE_URLS[9]),
    ]
    rows = {
        "sample": corpus.sample_rows(sample_dir, "pages", ["page_id", "url"]),
        "odd": edge_case_rows,
        "empty": [],
    }[case]
    corpus.make_df(spark, rows, schema=PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    result_df = queries.url_verdicts(spark, str(tmp_path))
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert_same_rows(
        result_df.drop("pattern"), [brute_force_url_filter(*row) for row in rows]
    )


def test_indexes_each_rule_by_rarest_complete_token(spark):
    tokens_df = spark.createDataFrame(
        [("com",)] * 5 + [("shop",)] * 3 + [("cart",)], "token string"
    )
    rules_df = pattern_rules(
        spark,
        ["||shop.com/cart/", "||shop.com/cart", "||com/*cart^", "^com/unseen^", "car*t"]
        * 2,
    )
    expected = {
        "||shop.com/cart/": "cart",
        "||shop.com/cart": "shop",
        "||com/*cart^": "com",
        "^com/unseen^": "unseen",
    }
    assert_same_rows(
        build_rule_index(rules_df, tokens_df).select("pattern", "token"),
        [*expected.items(), ("car*t", "")],
    )


def test_handles_wildcards_ties_and_rules_without_tokens(spark):
    rules_df = pattern_rules(
        spark, block=["rack*.gif", "/a+b(\\E$/", "/tie/"], allow=["/tie/"]
    )
    urls = [
        "x://a/tracker/1.gif",
        "x://a/track/1gif",
        "x://a/a+b(\\E$/",
        "x://a/aab(\\E$/",
        "x://a/tie/",
    ]
    pages_df = corpus.make_df(
        spark, list(enumerate(urls)), schema=PAGES_SCHEMA
    ).selectExpr("*", "1 AS verdict", "2 AS address")
    expected = [
        (page_id, verdict, 2)
        for page_id, verdict in enumerate(["block", "allow", "block", "allow", "block"])
    ]
    assert_same_rows(
        evaluate_urls(pages_df, rules_df).select("page_id", "verdict", "address"),
        expected,
    )
    assert evaluate_urls(pages_df, pattern_rules(spark, [])).filter(
        "verdict = 'allow'"
    ).count() == len(urls)
    with pytest.raises(RequestError, match="not a rule"):
        evaluate_urls(
            pages_df, rules_df.selectExpr("pattern", "'deny' AS action", "tier")
        )
