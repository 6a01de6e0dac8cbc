import random
import re
from collections import Counter

from tests.compare import assert_same_rows
from tests.llm.samples import edge_case_rows, create_documents_df, prose
from textlens.llm import queries, queries_sql
from textlens.llm.quality import STOP_WORDS, QualityRule, apply_quality_rules


def expected_counts(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_capitals": sum(map(str.isupper, text)),
        "n_stop_words": sum(word.lower() in STOP_WORDS for word in words),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + k
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for k in range(3)
            }
        ),
    }


def test_counts_match_python_reference(spark):
    rng = random.Random(0)
    rows = [
        *edge_case_rows(),
        *((n, "".join(rng.choices("aB#  \n", k=n))) for n in range(100)),
    ]
    actual = apply_quality_rules(
        create_documents_df(spark, rows, "n_words", "kept", "row", "x")
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        expected = expected_counts(row.text or "")
        assert {name: row[name] for name in expected} == expected
        assert row.kept == (row.failed_rules == []) and row.row == row.x == "mine"


def test_each_rule_rejects_matching_low_quality_text(spark):
    # The low-quality samples are synthetic.
    clean_text = prose(0, 120)
    cases = {
        clean_text: [],
        prose(0, 50): [],
        prose(0, 49): ["too_short"],
        f"{clean_text} {clean_text}".replace("\n", " "): ["repeated_phrases"],
        clean_text.replace(" ", " loremipsumdolorsitametconsectetur "): [
            "odd_word_length"
        ],
        clean_text.replace(" ", " ### ", 20): ["many_symbols"],
        " ".join(word for word in clean_text.split() if word not in STOP_WORDS): [
            "few_stop_words"
        ],
        clean_text + "\nclick right here" * 8: [],
        clean_text + "\nclick right here" * 9: ["repeated_lines"],
        clean_text.replace(" ", "\n"): ["short_lines"],
        clean_text.upper(): ["shouting"],
    }
    result_df = apply_quality_rules(create_documents_df(spark, enumerate(cases)))
    assert {row.text: row.failed_rules for row in result_df.collect()} == cases


def test_custom_rules_and_empty_input(spark):
    documents_df = create_documents_df(spark, [(1, "a b"), (2, "a b c"), (3, None)])
    result_df = apply_quality_rules(
        documents_df, [QualityRule("long", "n_words", high=2)]
    )
    assert [row.kept for row in result_df.collect()] == [True, False, True]
    assert all(
        row.kept
        for row in apply_quality_rules(documents_df, [], stop_words=[]).collect()
    )
    assert apply_quality_rules(create_documents_df(spark, [])).collect() == []


def test_query_runs_in_single_pass_without_shuffles_or_udfs(spark, corpus, corpus_sql):
    result_df = queries.judge_quality(spark, corpus)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert (
        not re.search("Exchange|Python|Arrow|Generate", plan)
        and plan.count("regexp_extract_all(lambda") <= 3
    )

    rows = result_df.collect()
    assert_same_rows(
        [row[:7] for row in rows], corpus_sql(queries_sql.BASE_QUALITY_COUNTS)
    )
    assert not any(row.kept and row.base_failed for row in rows)
    labels = dict(
        corpus_sql("SELECT doc_id, quality FROM labels WHERE quality IS NOT NULL")
    )
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(label_matches) >= 0.97 * len(label_matches)
