"""Tests for redirect resolution, using synthetic pages."""

import random

from tests import brute_force
from tests.compare import assert_same_rows
from tests.frames import create_df
from tests.odd_tables import build_page_xml
from textlens.operators import redirects
from textlens.plans.wiki import resolve_redirects

PAGE_SCHEMA = "page_id bigint, title string, verdict string, target string"


def test_resolves_targets_and_outcomes_from_dump(spark, tmp_path):
    cases = [
        (
            "x",
            '<redirect title=" A &amp;amp; B#Part" />',
            "A &amp; B",
            "article",
            101,
            1,
        ),
        ("#REDIRECT [[Nowhere]]", '<redirect title="r0"/>', "r0", "article", 101, 2),
        (
            "#rEdIrEcT \n [[ r1 |label]] [[Other]]",
            "<redirect />",
            "r1",
            "article",
            101,
            3,
        ),
        ("#REDIRECT [[r0]]", '<redirect title="" />', None, "no_target", None, None),
        ("#REDIRECT: [[r0]]", "", None, "no_target", None, None),
        ("#REDIRECT [[r0", "", None, "no_target", None, None),
        ("#REDIRECT[[r5]]", "", "r5", "no_target", None, None),
        ("#REDIRECT [[R0]]", "", "R0", "missing", None, None),
        ("#REDIRECT [[r8]]", "", "r8", "cycle", None, None),
        ("#REDIRECT [[Blank]]", "", "Blank", "empty", None, None),
    ]
    pages = [
        build_page_xml(n, 2, text, f"r{n}", extra=element)
        for n, (text, element, *_) in enumerate(cases)
    ]
    pages += [
        build_page_xml(100, 1, "#REDIRECT [[r8]]", "A &amp; B"),
        build_page_xml(101, 1, "x", "A &amp; B"),
    ]
    pages += [
        build_page_xml(102, 1, "x", "A &amp; B"),
        build_page_xml(103, 1, "", "Blank"),
        build_page_xml(0, 1, "once an article", "r0"),
    ]
    (tmp_path / "dump.xml").write_text("".join([*pages, "<page>a & b</page>", *pages]))
    resolved_df = resolve_redirects(
        spark, str(tmp_path / "dump.xml"), str(tmp_path / "out")
    )
    expected_rows = [(n, f"r{n}", *case[2:]) for n, case in enumerate(cases)]
    assert_same_rows(
        resolved_df.collect(),
        [*expected_rows, (100, "A &amp; B", "r8", "cycle", None, None)],
    )


def test_long_chains_hubs_and_cycles_match_brute_force_in_few_iterations(
    spark, either_route, caplog
):
    caplog.set_level("INFO", redirects.__name__)
    rng = random.Random(0)
    targets = {n: n - 1 for n in range(1, 100)} | {
        n: 100 + (n - 99) % 37 for n in range(100, 137)
    }
    targets |= {n: rng.choice([50, rng.randrange(3_100)]) for n in range(137, 3_000)}
    pages = [
        (0, "0", "article", None),
        *((n, str(n), "redirect", str(target)) for n, target in targets.items()),
    ]
    assert_same_rows(
        redirects.resolve_redirects(create_df(spark, pages, PAGE_SCHEMA)).collect(),
        brute_force.walk(pages),
    )
    assert caplog.records[-1].args[0] <= 9


def test_empty_input_returns_no_redirects(spark):
    assert (
        redirects.resolve_redirects(create_df(spark, [], PAGE_SCHEMA)).collect() == []
    )
