"""Test URL rule matching and template learning from synthetic labels."""

from collections import defaultdict
from math import sqrt
from random import Random

from shiftsignal.llm import urls
from shiftsignal.llm.queries import URL_RULES
from shiftsignal.llm.urls import UrlRule, TemplateSettings, classify_urls
from tests.builders import make_df, values
from tests.llm.corpus import (
    uses_python_workers,
    add_conflicting_columns,
    generate_words,
)


def make_pages_df(spark, rows):
    return make_df(spark, "page_id long, url string, bad int", rows)


def test_parses_urls_and_matches_rules(spark):
    cases = {
        "https://A.Example.ORG/es/x?q=/1#f": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/19": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "://com/de/\nx": ("com", "/de/\nx", "com/de/", "block"),
        "x://\u00c4.com:80/de/y://b.com/fr/": (
            "\u00c4.com:80",
            "/de/y://b.com/fr/",
            None,
            "allow",
        ),
        "http://deep.com"
        + "/fr" * 50_000: ("deep.com", "/fr" * 50_000, "com/fr/", "allow"),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(n, url, None) for n, url in enumerate(cases)] * 2 + [(None, None, 7)]
    pages_df = add_conflicting_columns(
        make_pages_df(spark, rows), "host", "rule", "template", "part"
    )
    classified_df = classify_urls(pages_df, URL_RULES, TemplateSettings(depth=2))
    expected = sorted([(n, *result) for n, result in enumerate(cases.values())] * 2)
    actual = values(classified_df, "page_id", "host", "path", "rule", "verdict")
    assert actual == [(None, "", "", None, "allow"), *expected]
    assert not uses_python_workers(classified_df)


def test_templates_generalize_merge_and_block(spark):
    rows = []
    for n in range(40):
        is_labeled, title = n % 2 == 0, "-".join(generate_words(n, 4))
        rows += [(f"http://shop.net/tag/{title}/page{n}", 1 if is_labeled else None)]
        rows += [
            (f"http://shop.net/{segment}/{n}.html", 0 if is_labeled else None)
            for segment in "abcdefgh"
        ]
        rows += [(f"http://spam.net/{title}", 1 if is_labeled else None)]
        rows += [
            (
                f"http://blog.net/tag/{n * 7919 + 0xABCDEF123456:x}",
                0 if is_labeled else None,
            )
        ]
    rows += [("http://tiny.net/only", 1)]
    classified_df = classify_urls(
        make_pages_df(spark, [(n, *row) for n, row in enumerate(rows)])
    )
    assert values(classified_df.groupBy("host", "template", "verdict").count()) == [
        ("blog.net", "/tag/{id}", "allow", 40),
        ("shop.net", "/tag/*/page{n}", "block", 40),
        ("shop.net", "/~/{n}.html", "allow", 320),
        ("spam.net", "/*", "block", 40),
        ("tiny.net", "/*", "allow", 1),
    ]


def test_splits_branches_at_any_depth(spark):
    prefixes = {"seven.test": "/a/b/c/d/e/f", "long.test": "/a" * 5_000}
    rows = [
        (n, f"http://{host}{prefix}/{name}/{n}", label)
        for host, prefix in prefixes.items()
        for name, label in (("news", 0), ("news-ads", 1))
        for n in range(30)
    ]
    rows += [
        (0, "http://seven.test/a/b", None),
        (0, "http://rare.test" + "/a" * 5_000, None),
    ]
    classified_df = classify_urls(make_pages_df(spark, rows))
    # With a page ending at /a/b, "c" is not the only branch; it has its parent's label rate, so becomes "~".
    prefixes["seven.test"] = "/a/b/~/d/e/f"
    assert values(
        classified_df.groupBy("host", "template", "verdict").count()
    ) == sorted(
        [
            *(
                (host, f"{prefix}/news/{{n}}", "allow", 30)
                for host, prefix in prefixes.items()
            ),
            *(
                (host, f"{prefix}/news-ads/{{n}}", "block", 30)
                for host, prefix in prefixes.items()
            ),
            ("seven.test", "/a/b", "allow", 1),
            ("rare.test", "/*" * 5_000, "allow", 1),
        ]
    )


def build_reference_templates(pages, template="", settings=TemplateSettings()):
    """Yield (id, template) for one host's (id, segments, label) tuples, recursing level by level."""

    def count_labels(group):
        labels = [label for _, _, label in group if label is not None]
        return len(labels), sum(labels)

    by_segment = defaultdict(list)
    branches = defaultdict(list)
    for page_id, segments, label in pages:
        if segments:
            by_segment[segments[0]].append((page_id, segments[1:], label))
        else:
            yield page_id, template
    total_labeled, total_bad = count_labels(pages)
    for segment, group in by_segment.items():
        (num_labeled, label), bad_rate = count_labels(group), total_bad / max(
            total_labeled, 1
        )
        variance = (
            num_labeled
            * bad_rate
            * (1 - bad_rate)
            * (1 - num_labeled / max(total_labeled, 1))
        )
        is_significant = abs(
            label - num_labeled * bad_rate
        ) - 0.5 > settings.significance * sqrt(variance)
        name = segment if is_significant or len(group) == len(pages) else "~"
        branches["*" if len(group) < settings.min_urls else name] += group
    for name, group in branches.items():
        yield from build_reference_templates(group, f"{template}/{name}")


def assert_matches_reference_tree(spark, pages):
    rows = [
        (n, "/".join(["http://site.test", *segments]), label)
        for n, segments, label in pages
    ]
    expected = sorted(build_reference_templates(pages))
    assert (
        values(classify_urls(make_pages_df(spark, rows)), "page_id", "template")
        == expected
    )
    return {name for _, template in expected for name in template.split("/")}


def test_template_tree_matches_level_by_level_reference(spark):
    rng = Random(0)
    names = ["news", "ads", "tag", *"pqrstuvw"]
    weights = [12, 9, 6, *[1] * 8]
    paths = [rng.choices(names, weights, k=rng.randint(0, 4)) for _ in range(700)]
    labels = [rng.choice([None, *[int("ads" in path[:3])] * 3]) for path in paths]
    assert {"*", "~", "ads"} <= assert_matches_reference_tree(
        spark, list(zip(range(700), paths, labels))
    )


def test_deep_crawler_trap_takes_single_pass(spark, monkeypatch):
    calls, original_fn = [], urls._grown
    monkeypatch.setattr(
        urls, "_grown", lambda *args: calls.append(1) or original_fn(*args)
    )
    assert_matches_reference_tree(
        spark, [(depth, ["a"] * depth, None) for depth in range(201)]
    )
    assert len(calls) == 1


def test_block_takes_precedence_among_equal_length_rules(spark):
    rules = [UrlRule("allow", "a.test", "/"), UrlRule("block", "test", "/xy")]
    classified_df = classify_urls(
        make_pages_df(spark, [(1, "http://a.test/xy", None)]), rules
    )
    assert values(classified_df, "rule", "verdict") == [("test/xy", "block")]


def test_empty_input_returns_no_verdicts(spark):
    assert values(classify_urls(make_pages_df(spark, []), URL_RULES)) == []
