"""Test the glob automaton against regular expressions, and URL rules against hand-written expected verdicts."""

import random
import re

import pyarrow as pa
import pytest

from loanloom.errors import LoanloomError
from loanloom.llm.batches import flatten_bytes
from loanloom.llm.queries import SITE_RULES
from loanloom.llm.shift_and import GlobAutomaton, escape
from loanloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_url_rules,
    build_site_rules,
)
from loanloom.runtime.literals import create_local_df
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows, get_executed_plan

GLOB_TO_REGEX = {
    "a": "a",
    "b": "b",
    "é": "é",
    "/": "/",
    "?": "[^/]",
    "*a": "[^/]*a",
    "**b": ".*b",
    r"\*": r"\*",
}


def find_first_matches(patterns: list[str], texts: list[str]) -> list[int]:
    return (
        GlobAutomaton.compile(patterns)
        .first_match(*flatten_bytes(pa.array(texts)))
        .tolist()
    )


def make_pages_df(spark, rows: list[tuple]):
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id bigint, url string")
    )


@pytest.mark.parametrize("n_patterns", [0, 1, 20, 400])
def test_automaton_first_match_agrees_with_regex(n_patterns):
    rng = random.Random(n_patterns)
    patterns = [
        rng.choices(list(GLOB_TO_REGEX), k=rng.randrange(9)) for _ in range(n_patterns)
    ]
    texts = [
        "".join(rng.choices("aabbé/*😀", k=rng.randrange(10))) for _ in range(2000)
    ]
    regexes = [re.compile("".join(map(GLOB_TO_REGEX.get, parts))) for parts in patterns]
    expected = [
        next(
            (index for index, regex in enumerate(regexes) if regex.fullmatch(text)), -1
        )
        for text in texts
    ]
    assert find_first_matches(["".join(parts) for parts in patterns], texts) == expected


def test_pattern_can_span_multiple_state_words():
    text = "x*?\\" * 60
    assert find_first_matches(["y", escape(text), "**"], [text, text[:-1], ""]) == [
        1,
        2,
        2,
    ]


def test_longest_site_rule_takes_precedence_with_wildcard_fallback(spark):
    long_path = "/en/" + "x" * 20_000
    expected = {
        "https://WWW.Example.NET/en/a?b#c": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            ALLOW,
        ),
        f"https://example.net{long_path}": (
            "example.net",
            long_path,
            "example.net/en/",
            ALLOW,
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "https://counterexample.net/en/": ("counterexample.net", "/en/", "net/", BLOCK),
        "x://net/": ("net", "/", "net/", BLOCK),
        "https://example.net?to=/en/": ("example.net", "", None, ALLOW),
        "https://example.net:80/": ("example.net:80", "/", None, ALLOW),
        "https://a.com/b.example.com/de/": ("a.com", "/b.example.com/de/", None, ALLOW),
        "https://Ä.org/fr/\n://b.net/": ("Ä.org", "/fr/\n://b.net/", "org/fr/", ALLOW),
        "https://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", ALLOW),
        "https://casino.org": ("casino.org", "", None, BLOCK),
        "https://a.org/casino": ("a.org", "/casino", None, ALLOW),
        "https://a.test": ("a.test", "", "test", BLOCK),
        "https://a.test/b": ("a.test", "/b", "test", BLOCK),
        "https://a.tested/b": ("a.tested", "/b", None, ALLOW),
        "example.net/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [*enumerate(expected), (None, "x://net/"), (None, "x://net/")]
    rules = [
        *build_site_rules([*SITE_RULES, (ALLOW, "test", ""), (BLOCK, "test", "")]),
        UrlRule(BLOCK, "*casino**"),
    ]
    verdicts_df = apply_url_rules(make_pages_df(spark, rows), rules).drop("pattern")
    assert_rows(verdicts_df, [(page_id, *expected[url]) for page_id, url in rows])
    assert "Exchange" not in get_executed_plan(verdicts_df)


def test_accepts_empty_pages_or_rules_and_rejects_unknown_verdict(spark):
    assert apply_url_rules(
        make_pages_df(spark, []), build_site_rules(SITE_RULES)
    ).isEmpty()
    assert_rows(
        apply_url_rules(make_pages_df(spark, [(1, "a://b/c")]), [], BLOCK),
        [(1, "b", "/c", None, None, BLOCK)],
    )
    with pytest.raises(LoanloomError, match="verdict"):
        apply_url_rules(make_pages_df(spark, []), [UrlRule("deny", "**")])
