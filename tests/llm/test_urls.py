"""Tests for URL filtering rules and path templates. All hosts are fictional."""

from claimloom.llm.queries import URL_RULES
from claimloom.llm.urls import (
    apply_rules,
    apply_templates,
    learn_templates,
    with_weak_labels,
)
from tests.llm.corpus import (
    collect_sorted_rows,
    collect_by_id,
    create_df,
    add_conflicting_columns,
)

_RULE_SCHEMA = "host string, path string, verdict string"
_PAGE_SCHEMA = "url string, bad boolean"


def _classify_pages(pages_df, rules=()):
    return apply_templates(
        apply_rules(pages_df, create_df(rules, _RULE_SCHEMA)), learn_templates(pages_df)
    )


def test_longest_matching_rule_takes_precedence():
    expected = [
        (
            "http://A.Example.ORG/es/X?q#f",
            "a.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?to=/es/", "example.org", "", None, None),
        ("http://É.com:80/de/", "É.com:80", "/de/", None, None),
        ("x://com/de/://y#z", "com", "/de/://y", "com/de/", "block"),
        ("http://a.net/ab", "a.net", "/ab", "net/ab", "block"),
        ("example.org/es/", "", "", None, None),
        (None, "", "", None, None),
    ]
    tied_rules = [
        ("a.net", "/", "allow"),
        ("net", "/ab", "block"),
        (None, "/", "block"),
    ]
    pages_df = create_df([row[:1] for row in expected], "url string")
    result_df = apply_rules(pages_df, create_df(URL_RULES + tied_rules, _RULE_SCHEMA))
    assert collect_sorted_rows(
        result_df, "url", "host", "path", "rule", "verdict"
    ) == collect_sorted_rows(expected)


def test_templates_propagate_labels_to_matching_unlabelled_pages():
    pages = [
        (f"http://s.test/{lang}/ad/{n}", True)
        for lang in ("en", "de", "fr")
        for n in range(3)
    ]
    pages += [
        (f"http://s.test/{lang}/story/{n}", False)
        for lang in ("en", "de", "fr")
        for n in range(4)
    ]
    pages += [(f"http://s.test/tag/{word}", True) for word in "abcdefghijkl"]
    pages += [(f"http://s.test/wiki/{n}", None) for n in range(9)]
    pages += [("http://once.test/x", True)]
    expected = {
        "http://s.test/de/ad/77": ("/{alike 1}/ad/{n}", "block"),
        "http://s.test/de/story/77": ("/{alike 1}/story/{n}", "allow"),
        "http://s.test/tag/new": ("/tag/*", "block"),
        "http://s.test/tag/spared": ("/tag/*", "allow"),
        "http://s.test/wiki/77": ("/wiki/{n}", "allow"),
        "http://other.test/tag/new": ("/*/*", "allow"),
        "http://once.test/x?again": ("/*", "allow"),
    }
    pages = create_df(pages + [(url, None) for url in expected], _PAGE_SCHEMA)
    rows_by_url = collect_by_id(
        _classify_pages(pages, [("s.test", "/tag/spared", "allow")]), "url"
    )
    assert {
        url: (rows_by_url[url].template, rows_by_url[url].verdict) for url in expected
    } == expected
    assert rows_by_url["http://s.test/de/ad/77"].purity == (9 + 0.4) / (9 + 2)


def test_blocks_template_only_when_spam_keywords_are_frequent():
    expected = [(f"http://Casino-7.test/play/{n}", True, "block") for n in range(9)]
    expected += [(f"http://casino-7.test/help/{n}", False, "allow") for n in range(9)]
    expected += [(f"http://news.test/{n}/oil-spills", None, "allow") for n in range(9)]
    expected += [
        (f"http://news.test/user/pills-{name}", True, "block") for name in "abcdefghi"
    ]
    expected += [("http://news.test/user/unsuspected", None, "block")]
    expected += [
        ("http://news.test/casino-closes", True, "allow"),
        (None, None, "allow"),
    ]
    pages_df = add_conflicting_columns(
        create_df([row[:1] for row in expected], "url string")
    )
    labelled_df = with_weak_labels(
        apply_rules(pages_df, create_df([("test", "/help/", "allow")], _RULE_SCHEMA))
    )
    result_df = apply_templates(labelled_df, learn_templates(labelled_df))
    assert collect_sorted_rows(
        result_df, "url", "bad", "verdict"
    ) == collect_sorted_rows(expected)


def test_handles_edge_cases_and_conflicting_columns():
    deep_url = "http://h.test" + "/0a1b2c3d4e" * 20_000
    pages_df = create_df(
        [(None, None), ("", True), *[(deep_url, True)] * 9], _PAGE_SCHEMA
    )
    assert collect_sorted_rows(
        _classify_pages(add_conflicting_columns(pages_df)),
        "host",
        "template",
        "verdict",
        "row",
    ) == collect_sorted_rows(
        [("", "", "allow", "extra")] * 2
        + [("h.test", "/{id}" * 6 + "/**", "block", "extra")] * 9
    )


def test_empty_input_returns_no_rows():
    assert _classify_pages(create_df([], _PAGE_SCHEMA)).collect() == []
