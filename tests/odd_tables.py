"""Build a copy of the sample tables with edge-case rows added. All added rows are synthetic test data,
and many are intentionally malformed.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from textlens.sources.tables import SCHEMAS


def timestamp_for_day(day: float) -> datetime:
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(days=day)


def build_page_xml(
    page_id, revision_id, text, title="Odd page", ns="<ns>0</ns>", extra=""
) -> str:
    return (
        f"<page><title>{escape(title)}</title>{ns}<id>{page_id}</id>{extra}<revision><id>{revision_id}</id>"
        f'<contributor><id>7</id></contributor><text bytes="1">{escape(text)}</text></revision></page>'
    )


MARKUP = [
    "deep " + "{{a|" * 300 + "hidden" + "}}" * 300 + " nest shown",
    "{{box|{| cell |} {single} }} kept {| outer {| inner |} gone |} words",
    "[[File:x.png|thumb|see [[inner|link]] here]] [[cAtEgOrY:Gone]] [[a|b|last]] [[plain]]s [[x [1] y]] [[:File:kept]]",
    "open <!-- never closed {{gone}} <!-- again "
    + "<!-- " * 50
    + "}} ]] |} [[ dangling",
    'cite<ref name="a" /> more<ref name="b">note\nover lines</ref> end<ref>open <references /> <b>bold</b> 1 < 2 > 0',
    "[https://example.org/a the label] [http://example.org] [ftp://example.org c] '''''bold''''' it's == Head == a=b",
    "&amp;lt; &lt;i&gt; &quot;q&quot;&nbsp;&nbsp;&ndash; $1 \\1 \xa0wide\u3000",
    "{{only a template}}",
]

DUMP = [
    (
        "001",
        "".join(
            build_page_xml(-100 - n, 1, text, f"Markup {n}")
            for n, text in enumerate(MARKUP)
        ),
    ),
    (
        "001",
        build_page_xml(-1, 5, "older text here")
        + build_page_xml(-1, 6, "#rEdIrEcT [[Elsewhere]]"),
    ),
    (
        "001",
        build_page_xml(-2, 5, "alpha words words")
        + build_page_xml(-2, 5, "omega words words")
        + build_page_xml(-2, 5, "alpha words words"),
    ),
    ("", build_page_xml(-3, 1, "never closed")[:-7]),
    (
        "",
        "</page>"
        + build_page_xml(
            -4, 1, " see #REDIRECT later ", " A & B (Disambiguation) ", ns=""
        )
        + "</page><PAGE></PAGE>",
    ),
    (
        "a b/c+d%20é.xml",
        build_page_xml(-5, 1, "x", extra="<redirect />")
        + build_page_xml(-6, 1, "{{DisAmbig}}")
        + build_page_xml(-7, 1, " \n "),
    ),
    (
        "a b/c+d%20é.xml",
        build_page_xml(-8, 1, "x", "Y (disambiguation)")
        + build_page_xml(-9, 1, "x", ns="<ns> -1 </ns>"),
    ),
    ("_hidden", build_page_xml("1,000", 1, "x") + build_page_xml(-10, "1.0", "x")),
    ("_hidden", build_page_xml(-11, 1, "x", ns="<ns>main</ns>") + "<page></page>"),
    ("only-null.xml", None),
]

EDITS = [
    (0, build_page_xml(-1, 4, "stale revision must not revive")),
    (1, build_page_xml(-2, 5, "zeta wins the same revision")),
    (30, build_page_xml(-2, 5, "beta loses the same revision")),
    (59, build_page_xml(-2, 5, "zzz wins it later still")),
    (2, build_page_xml(-20, 2, "inserted then blanked")),
    (58, build_page_xml(-20, 3, "")),
    (3, build_page_xml(-21, 9, "newest arrives first")),
    (57, build_page_xml(-21, 8, "older arrives last")),
    (4, build_page_xml(-4, 2, "moved", extra="<redirect/>")),
    (5, build_page_xml(-22, 1, "text after the end") + "junk"),
    (6, None),
    (7, ""),
]

TEXTS = [
    None,
    "",
    " \r\n ",
    "twice twice",
    "İstanbul ΟΔΥΣΣΕΥΣ Straße ǅungla e\u0301tude 𝐀𝐁 𝐀𝐁𝐂 snake_case ½ x² ٣٣٣ Oddform ODDTIE's oddnull’s's",
    "The THE the. Dr. Who?No!\tYes.\r\nend--dash -lead trail- o'clock rock'n'roll mp3 BOSS'S oddstop oddpair",
    "-".join(["ab"] * 20_000) + " chain chain chain",
]

LINES = [
    None,
    "",
    "5",
    "5 ",
    " 好看",
    " 5 好看",
    "5\u3000好看",
    "\ufeff5 好看",
    "5\x0b\x0c好看\t ",
    "5 好\n看",
    "5 好看\r",
    "５ 好看",
    "+5 好看",
    "2 too slow",
    "1 好 看\x85",
    *(f"{rating} {'！' * length}" for rating in (1, 5) for length in range(1, 6)),
    "3 𠀀𠀁𠀂ÀB12好İ",
]

POSTS = [None, "", "😀！", "研究生命起源 ABC研究\n生命", "𠀀𠀁𠀂々〇ΑΣ", "研究生" * 700]


def _edge_case_rows(first_doc: dict) -> dict[str, list[tuple]]:
    return {
        "wiki_dump": [(-100 + n, name, xml) for n, (name, xml) in enumerate(DUMP)],
        "page_edits": [
            (-1 - n, timestamp_for_day(day), xml) for n, (day, xml) in enumerate(EDITS)
        ]
        * 2,
        "corpus_docs": [
            *(
                (
                    -1 - n,
                    "Odd title" if n % 2 else None,
                    text,
                    timestamp_for_day(3) if n % 3 else None,
                )
                for n, text in enumerate(TEXTS)
            ),
            *(
                (
                    -50 - n,
                    "Odd title",
                    first_doc["text"][:300],
                    timestamp_for_day(9.999),
                )
                for n in range(25)
            ),
        ],
        "doc_topics": [
            (-4, "b", timestamp_for_day(1)),
            (-4, "a", timestamp_for_day(1)),
            (-4, None, timestamp_for_day(2)),
            (-4, "0", None),
            (-99, "gone", None),
        ],
        "documents": [(-1 - n, text, "en", "odd", 0) for n, text in enumerate(TEXTS)],
        "embeddings": [
            (-1 - n, vector, label)
            for n, (vector, label) in enumerate(
                [(None, 1), ([], 1), ([0.0] * 64, None), ([3.0, 4.0], 1)]
                + [
                    ([1.0] * 63 + [entry], 1)
                    for entry in (None, float("nan"), float("-inf"))
                ]
            )
        ],
        "han_words": [
            (word,)
            for word in (
                "研究",
                "研究生",
                "生命",
                "起源",
                "𠀀𠀁",
                "研究 ",
                "C研",
                None,
                "",
            )
        ],
        "lemma_forms": [
            ("oddform", "Oddname", "noun", None),
            ("oddform", None, "noun", 99),
            ("oddtie", "zed", "verb", 5),
            ("oddtie", "abc", "noun", 5),
            ("oddtie", "aaa", None, None),
            ("oddpair", "classless", None, 1),
            (None, "nothing", "noun", 1),
        ],
        "token_tags": [
            (-4, 0, 0, "other", "verb", "x"),
            (-4, None, None, None, None, None),
            (-9, 0, 0, "a", "?", "a"),
        ],
        "stop_words": [("oddstop\noddpair",), ("THE",)],
        "review_lines": [
            *(
                (-1 - n, None if n % 4 == 0 else 1, timestamp_for_day(n), line)
                for n, line in enumerate(LINES * 2)
            ),
            *(
                (-1000 - n, n % 3, timestamp_for_day(n % 60), "5 研究生命")
                for n in range(450)
            ),
        ],
        "unrated_reviews": [
            *[
                (
                    -1 - n,
                    1,
                    timestamp_for_day(8.99),
                    timestamp_for_day(9.99 + 9 * n),
                    text,
                )
                for n, text in enumerate(POSTS)
            ]
            * 2,
            (-50, None, None, timestamp_for_day(1), "研究"),
        ],
        "saved_probes": [
            (-1, "similar_docs", "Odd title", None),
            (-2, "similar_docs", None, None),
            (-3, "similar_docs", "Odd page", None),
            (-4, "docs_for_query", None, ["twice", None, "twice", "chain", "words"]),
            (-5, "similar_terms", "twice", None),
        ],
        "search_log": [
            *[(-1, None, timestamp_for_day(1), "similar_docs", "Odd title", None)] * 3,
            *(
                (
                    -10 - n,
                    None,
                    timestamp_for_day(n),
                    "similar_terms",
                    "istanbul" if n % 9 else "straße",
                    None,
                )
                for n in range(30)
            ),
            (
                -2,
                timestamp_for_day(1),
                timestamp_for_day(1),
                "docs_for_query",
                None,
                [None, "twice", "twice"],
            ),
            (
                -3,
                timestamp_for_day(1),
                timestamp_for_day(1),
                "docs_for_query",
                None,
                [],
            ),
            (
                -4,
                timestamp_for_day(1),
                timestamp_for_day(1),
                "docs_for_query",
                None,
                [" \t", "'s", " TWICE's\n", "wic"],
            ),
            (
                -5,
                timestamp_for_day(1),
                timestamp_for_day(1),
                "docs_for_query",
                None,
                ["wic", "𝐀𝐁𝐃𝐃", "strasse", "x" * 9000],
            ),
        ],
    }


def build(sample_dir: Path, output_dir: Path) -> str:
    rows_by_table = _edge_case_rows(
        pq.read_table(sample_dir / "corpus_docs.parquet").slice(0, 1).to_pylist()[0]
    )
    for name in SCHEMAS:
        table = pq.read_table(sample_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(table.column_names, row)) for row in rows_by_table[name]],
            table.schema,
        )
        pq.write_table(
            pa.concat_tables([edge_cases, table]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def build_empty_tables(sample_dir: Path, output_dir: Path) -> str:
    for name in SCHEMAS:
        pq.write_table(
            pq.read_schema(sample_dir / f"{name}.parquet").empty_table(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
