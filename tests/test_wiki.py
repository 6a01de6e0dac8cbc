"""Tests for wiki dump processing. All pages are synthetic, and many are deliberately malformed."""

import gzip
import random
import time

import pytest
from pyspark.sql.functions import col

from tests import brute_force
from tests.frames import create_df
from tests.odd_tables import build_page_xml
from textlens.functions.brackets import resolve_shallow_brackets
from textlens.functions.wikitext import to_plain_text
from textlens.operators import wiki
from textlens.plans.inputs import load_analyzer
from textlens.plans.page_table import PageTable
from textlens.sources.tables import SCHEMAS
from textlens.sources.wiki_dump import read_page_blocks, write_dump_files


def blocks(spark, *pages):
    return create_df(
        spark, list(enumerate(pages)), "edit_id bigint, page_xml string"
    ).coalesce(2)


def render_plain_text(spark, sources):
    texts_df = blocks(spark, *sources).select("edit_id", to_plain_text(col("page_xml")))
    return [text for _, text in sorted(texts_df.collect())]


def test_converts_markup_to_plain_text(spark):
    examples = {
        "A '''graph''' has [[Vertex|nodes]].{{stub}}": "A graph has nodes.",
        "a{{b|{{c|{{d}}}}}}e {| x {| y |} |}f": "ae f",
        "[[File:a.png|thumb|a [[b]] c]][[category:x]] [[a|b|c]]": "c",
        'x<ref name="a" />y<ref>z</ref> <i>w</i>': "xy w",
        "[https://example.org see this] [http://example.org]": "see this",
        "== Head ==\n\n a &amp;lt; b&nbsp;&ndash;": "Head a &lt; b &ndash;",
        "{{open [[open <!-- open": "{{open [[open <!-- open",
        "A {{{{lang}}|secret words}} B": "A B",
        "A {{{{lang}}|s}} real prose {| t |} more |} end": "A real prose more |} end",
        "{{{1}}} [[[[a|b]]|c]] [[[[x|File]]:y]] [[[d]]]": "{} c [d]",
        "": "",
        None: None,
    }
    assert render_plain_text(spark, examples) == list(examples.values())


def test_random_markup_matches_brute_force(spark):
    rng = random.Random(0)
    tokens = "{{ }} {| |} [[ ]] [ ] { } | <!-- --> <ref> </ref> <ref/> <b> '' = &amp; lt; File: [http://x a é".split()
    sources = [
        "".join(rng.choices([*tokens, " ", "\n"], k=rng.randrange(25)))
        for _ in range(3_000)
    ]
    for source, text in zip(sources, render_plain_text(spark, sources)):
        assert text == brute_force.wikitext_to_plain_text(source), source


@pytest.mark.parametrize(
    ("opener", "closer", "left"),
    [("{{", "}}", ""), ("{|", "|}", ""), ("[[a|b", "]]", "b"), ("{{", "", "{{")],
)
def test_deep_nesting_takes_linear_time(spark, opener, closer, left):
    render_plain_text(spark, ["to start a worker"])
    start_time, depth = time.monotonic(), 62_500
    assert render_plain_text(spark, [f"A{opener * depth}{closer * depth}B"]) == [
        f"A{left * depth}B"
    ]
    assert time.monotonic() - start_time < 5


def test_only_deep_or_irregular_nesting_falls_back_to_python(spark):
    shallow = [
        "plain",
        None,
        "{{a|{{b}} {c}}} {| {| d |} |} [[e|f]] [[File:g|[[h]]]]",
        "{{ open [[ open [[closed]]",
    ]
    irregular = ["{{a" * 11 + "}}" * 11, "{{{a}}}", "[[a|[[b]]]]"]
    pages_df = create_df(spark, zip(shallow + irregular), "markup string")
    pending_flags = pages_df.select(
        resolve_shallow_brackets(col("markup"))["is_pending"]
    ).collect()
    assert [row[0] for row in pending_flags] == [False] * len(shallow) + [True] * len(
        irregular
    )


def test_random_nested_brackets_match_brute_force(spark):
    rng = random.Random(1)

    def generate_markup(depth):
        opener, closer = rng.choice(
            [("{{", "}}"), ("{|", "|}"), ("[[", "]]"), ("[[Image:", "]]"), ("", "")]
        )
        parts = (
            (
                generate_markup(depth - 1)
                if depth and rng.random() < 0.4
                else rng.choice("aaaab ||{}[]")
            )
            for _ in range(3)
        )
        return opener + "".join(parts) + closer

    sources = [generate_markup(12) + generate_markup(2) for _ in range(5_000)]
    for source, text in zip(sources, render_plain_text(spark, sources)):
        assert text == brute_force.wikitext_to_plain_text(source), source


def test_tie_break_rereads_only_files_with_tied_revisions(spark, tmp_path, monkeypatch):
    for name, xml in {
        "a": build_page_xml(1, 2, "one form"),
        "b": build_page_xml(1, 2, "other form"),
        "c": build_page_xml(2, 1, "untied"),
    }.items():
        (tmp_path / f"{name}.xml").write_text(xml)
    with_xml = wiki._with_xml
    monkeypatch.setattr(
        wiki,
        "_with_xml",
        lambda *args: (tmp_path / "c.xml").unlink() or with_xml(*args),
    )
    articles_df = wiki.articles(read_page_blocks(spark, str(tmp_path)))
    assert sorted(row.text for row in articles_df.collect()) == ["other form", "untied"]


def test_numeric_file_names_are_preserved_as_strings(spark, tmp_path):
    names = ["001", "01", "20240301"]
    chunks_df = create_df(
        spark,
        [(n, name, build_page_xml(n, 1, "x")) for n, name in enumerate(names)],
        SCHEMAS["wiki_dump"],
    )
    write_dump_files(chunks_df, f"{tmp_path}/d")
    assert (
        sorted(
            row.dump_file for row in read_page_blocks(spark, f"{tmp_path}/d").collect()
        )
        == names
    )


def test_xml_element_names_are_case_sensitive(spark):
    wrong_case_xml = "<ID>9</ID><Redirect/><NS>4</NS><Title a='b'>Other</Title >"
    wrong_case_xml += "<!-- <![CDATA[ --><REVISION><id>3</id></REVISION>"
    xml = build_page_xml(
        1, 2, "placeholder", "Own", ns="", extra=wrong_case_xml
    ).replace("placeholder", "<![CDATA[a <ID> b]]>")
    parsed_df = wiki.parse_pages(blocks(spark, xml)).drop("edit_id", "page_xml")
    assert parsed_df.collect() == [(1, 2, "Own", 0, False, "a <ID> b", False)]


def test_pages_do_not_depend_on_file_splits(spark, tmp_path):
    pages = [build_page_xml(n, 1, "wörd " * n) for n in range(60)]
    dump = (
        "<mediawiki>\n"
        + "\n".join(pages[:30])
        + "<page><title>cut off"
        + "".join(pages[30:])
        + "<page><title>end"
    )
    (tmp_path / "a+b c.xml").write_text(dump)
    (tmp_path / "packed.xml.gz").write_bytes(gzip.compress(pages[0].encode()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "331")
    try:
        blocks_df = read_page_blocks(spark, str(tmp_path))
        assert blocks_df.rdd.getNumPartitions() > 20
        assert sorted(blocks_df.collect()) == sorted(
            [*(("a+b c.xml", xml) for xml in pages), ("packed.xml.gz", pages[0])]
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_classifies_pages(spark):
    cases = [
        (build_page_xml(1, 1, "{{stub}}", ns=""), "article"),
        (build_page_xml(1, 1, "see #REDIRECT", "Graph (Disambiguation)"), "article"),
        (build_page_xml(1, 1, " ", ns="<ns>14</ns>"), "empty"),
        (build_page_xml(1, 1, "#REDIRECT", ns="<ns>14</ns>"), "not_article"),
        (build_page_xml(1, 1, " #redirect [[Graph]]"), "redirect"),
        (build_page_xml(1, 1, "{{disambig}}", extra="<redirect />"), "redirect"),
        (build_page_xml(1, 1, "a {{DISAMBIGUATION}}"), "disambiguation"),
        (build_page_xml(1, 1, "a").replace("</text>", "&</text>"), "corrupt"),
        (build_page_xml(2**63, 1, "a"), "corrupt"),
        (build_page_xml(1, "", "a"), "corrupt"),
        (None, "corrupt"),
    ]
    actual_df = (
        wiki.parse_pages(blocks(spark, *(xml for xml, _ in cases)))
        .orderBy("edit_id")
        .select(wiki.verdict())
    )
    assert [row[0] for row in actual_df.collect()] == [
        expected for _, expected in cases
    ]


def test_merge_is_idempotent_order_independent_and_atomic(spark, tmp_path, monkeypatch):
    def read_state():
        reopened_table = PageTable(spark, str(tmp_path))
        counts = {
            row.term: (row.corpus_count, row.doc_freq)
            for row in reopened_table.term_statistics().collect()
        }
        return {
            row.doc_id: row.text for row in reopened_table.articles().collect()
        }, counts

    table = PageTable(spark, str(tmp_path), load_analyzer(spark))
    table.load_dump(
        blocks(
            spark,
            build_page_xml(1, 5, "apple pear"),
            build_page_xml(2, 5, "apple plum"),
            build_page_xml(3, 5, "#REDIRECT"),
        )
    )
    initial_state = read_state()
    updates_df = blocks(
        spark,
        build_page_xml(1, 7, "apple apple fig"),
        build_page_xml(2, 6, ""),
        build_page_xml(4, 1, "fig plum"),
        "<page>",
        None,
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(PageTable, "_term_changes", lambda *_: 1 / 0)
        table.merge(updates_df)
    assert read_state() == initial_state

    for edits_df in (
        updates_df,
        blocks(
            spark,
            build_page_xml(1, 6, "stale text"),
            build_page_xml(3, 4, "stale text"),
        ),
        updates_df,
    ):
        table.merge(edits_df)
    assert read_state() == (
        {1: "apple apple fig", 4: "fig plum"},
        {"apple": (2, 1), "fig": (2, 2), "plum": (1, 1)},
    )
    assert sorted(table.store.read("edit_quarantine").collect()) == [
        (3, "<page>"),
        (4, None),
    ]
    with pytest.raises(ValueError, match="analyzer"):
        PageTable(spark, str(tmp_path)).merge(updates_df)
