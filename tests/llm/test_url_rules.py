"""Test that token-indexed rule lookup gives the same verdicts as evaluating every rule. All URLs are fictitious."""

import random

import pytest

from graftwood.llm.jobs import SITE_RULES, url_verdicts
from graftwood.llm.url_rules import (
    ALLOW,
    BLOCK,
    filter_allowed_pages,
    index_rules,
    apply_url_rules,
    compile_pattern_rules,
    compile_site_rules,
)
from graftwood.operators.small_tables import create_local_df
from tests.llm import brute_force
from tests.llm.brute_force import matches_url_pattern
from tests.llm.corpora import make_df, read_rows
from tests.support import assert_same_rows, rows_of

PATTERN_CASES = {
    "||ads.": (
        ["http://ads.x.org/", "https://a.ADS.x.org"],
        ["http://roads.x.org/", "http://x.org/ads.html"],
    ),
    "/login^": (
        ["http://x.org/login", "http://x.org/a/Login?b"],
        ["http://x.org/logins", "http://x.org/login.css"],
    ),
    ".exe|": (
        ["http://x.org/a.exe"],
        ["http://x.org/a.exe\n", "http://x.org/a.exe?b", "http://x.org/aexe"],
    ),
    "|ftp:": (["ftp://x.org/"], ["sftp://x.org/"]),
    "/img/*/spy": (["http://x.org/img/a/b/spyglass"], ["http://x.org/img/spy"]),
    "oker": (["http://x.org/poker-night"], ["http://x.org/ok-er"]),
    "a+b(c)[d]\\e$": (["http://x.org/a+b(c)[d]\\e$"], ["http://x.org/aabcde"]),
}


def rules(spark, *rows):
    return create_local_df(spark, rows, "action string, rule string")


def pages(spark, urls):
    return make_df(
        spark, "pages", [(page_id, url, "") for page_id, url in enumerate(urls)]
    )


def test_site_rules_match_brute_force(spark, corpus):
    expected = []
    for page in read_rows(corpus, "pages"):
        host, path, action, rule = brute_force.match_site_rule(page["url"], SITE_RULES)
        pattern = "/cart^" if path == "/cart" else None
        expected.append(
            (
                page["page_id"],
                host,
                path,
                rule,
                action or (BLOCK if pattern else ALLOW),
                pattern,
            )
        )
    assert_same_rows(url_verdicts(spark, corpus), expected)


def test_patterns_match_only_expected_urls(spark, large_scale_plans):
    expected = {
        url: pattern
        for pattern, (matching_urls, _) in PATTERN_CASES.items()
        for url in matching_urls
    }
    expected |= {
        url: None
        for _, non_matching_urls in PATTERN_CASES.values()
        for url in non_matching_urls
    }
    rules_df = compile_pattern_rules(
        rules(
            spark,
            *((BLOCK, pattern) for pattern in PATTERN_CASES),
            (BLOCK, None),
            (ALLOW, ""),
        )
    )
    assert (
        dict(
            rows_of(
                apply_url_rules(pages(spark, expected), rules_df).select("url", "rule")
            )
        )
        == expected
    )


def test_indexed_pattern_verdicts_match_brute_force(spark):
    rng = random.Random(8)

    def join_random_tokens(separators, n_tokens):
        return "".join(
            rng.choice(["a", "ad", "Ads", "bad", "x1"]) + rng.choice(separators)
            for _ in range(n_tokens)
        )

    urls = [
        f"http://{join_random_tokens('.-', 2)}org/{join_random_tokens('/.?=_', rng.randint(0, 3))}{join_random_tokens([''], 1)}"
        for _ in range(300)
    ]
    prefixes = ["", "/", "^", "||", "|http://"]
    pattern_separators = [*"/.^*=", ""]
    suffixes = ["", "", "|"]
    patterns = {
        rng.choice(prefixes)
        + join_random_tokens(pattern_separators, rng.randint(2, 3))
        + rng.choice(suffixes)
        for _ in range(200)
    }
    rule_rows = [(rng.choice([ALLOW, BLOCK]), pattern) for pattern in sorted(patterns)]
    expected = []
    for url in urls:
        matching_rules = [
            (len(rule), action == BLOCK, rule, action)
            for action, rule in rule_rows
            if matches_url_pattern(rule, url)
        ]
        expected.append((url, *max(matching_rules, default=(None, ALLOW))[-2:]))
    verdicts_df = apply_url_rules(
        pages(spark, urls), compile_pattern_rules(rules(spark, *rule_rows))
    )
    assert_same_rows(verdicts_df.select("url", "rule", "verdict"), expected)
    assert len({rule for _, rule, _ in expected}) > 20


def test_rule_is_indexed_by_rarest_complete_token(spark):
    pages_df = pages(
        spark,
        ["http://common.org/often/", "http://common.org/often/rare/", "http://x.net/"],
    )
    rules_df = compile_pattern_rules(
        rules(spark, (BLOCK, "/often/rare/unseen"), (BLOCK, "part"))
    ).union(compile_site_rules(rules(spark, (BLOCK, "common.net/often"))))
    token_by_rule = dict(
        rows_of(index_rules(rules_df, pages_df).select("rule", "token"))
    )
    assert token_by_rule == {
        "/often/rare/unseen": "rare",
        "part": "",
        "common.net/often": "net",
    }


def test_site_rules_override_patterns_and_block_wins_ties(spark):
    rules_df = compile_site_rules(
        rules(spark, (ALLOW, "x.org"), (ALLOW, "y.org/a"), (BLOCK, "y.org/a"))
    ).union(compile_pattern_rules(rules(spark, (BLOCK, "/a-very-long-pattern"))))
    urls = [
        "http://x.org/a-very-long-pattern",
        "http://y.org/a",
        "http://z.org/a-very-long-pattern",
        None,
    ]
    assert sorted(
        row.page_id
        for row in filter_allowed_pages(pages(spark, urls), rules_df).collect()
    ) == [0, 3]
    assert [
        row.page_id
        for row in filter_allowed_pages(
            pages(spark, urls), rules_df, default=BLOCK
        ).collect()
    ] == [0]


def test_rejects_unknown_action(spark):
    with pytest.raises(Exception, match="must be allow or block"):
        apply_url_rules(
            pages(spark, ["http://x.org/"]),
            compile_site_rules(rules(spark, ("deny", "x.org/"))),
        )


def test_no_python_runs_on_executors(spark, tiny, capsys):
    url_verdicts(spark, tiny).explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan
        for keyword in ("Python", "Arrow", "Pandas", "html", "NestedLoop", "Cartesian")
    )
