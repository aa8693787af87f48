import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import assert_matches_statement, table, with_clashing_columns
from wardlens.llm.__main__ import main
from wardlens.llm.globs import NO_MATCH, GlobAutomaton, escape_glob
from wardlens.llm.queries import SITE_RULES, read_table
from wardlens.llm.statements import URL_VERDICTS
from wardlens.llm.url_filter import ALLOW, BLOCK, Pattern, SiteRule, evaluate_urls

GLOB_TO_REGEX = {
    "a": "a",
    "é": "é",
    "/": "/",
    "?": "[^/]",
    "[a-c_]": "[a-c_]",
    "*b": "[^/]*b",
    "**?": ".*[^/]",
    r"\?": r"\?",
}


def create_pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string())


@settings(database=None, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(list(GLOB_TO_REGEX)), max_size=5), max_size=40),
    st.lists(st.text("abé😀/?", max_size=6)),
)
def test_automaton_agrees_with_sequential_regex_matching(patterns, texts):
    regexes = ["".join(map(GLOB_TO_REGEX.get, parts)) for parts in patterns]
    expected = [
        next(
            (i for i, regex in enumerate(regexes) if re.fullmatch(regex, text)),
            NO_MATCH,
        )
        for text in texts
    ]
    automaton = GlobAutomaton(["".join(parts) for parts in patterns])
    assert automaton.first_matches([text.encode() for text in texts]) == expected


def test_state_bits_carry_across_words_but_not_across_patterns():
    texts = [f"{i}*[?]\\" * (1 + i % 30) for i in range(200)]
    automaton = GlobAutomaton([escape_glob(text) for text in texts])
    assert automaton.first_matches(
        [text.encode() for text in [*texts, texts[0] + texts[1]]]
    ) == [*range(200), NO_MATCH]


def test_automaton_raises_when_max_states_is_exceeded():
    with pytest.raises(ValueError, match="states"):
        GlobAutomaton(["abcdef"], max_states=5)


def test_edge_case_url_verdicts_match_reference_sql(spark):
    # All URLs are synthetic.
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://org",
        "http://ORG/",
        "x://a.org?b/c",
        "http://a.com#/de/",
    ]
    urls += [
        "http://É.Example.ORG/es/1?q",
        "http://notexample.org/es/",
        "http://example.org/ES/",
        "http://a.com/de",
    ]
    urls += [
        "http://example.org:80/es/",
        "http://a.net/.example.org/es/",
        "a?b=http://example.org/en/10://c",
    ]
    urls += [
        "http://casino-x.net/",
        "http://casino-x.org/",
        "http://roads.net/ads.",
        "http://a.net/b.exe?c",
    ]
    urls += [
        "http://a.com/de/\nb",
        f"http://{'sub.' * 5000}example.org/en/1{'x' * 20_000}",
    ]
    pages = create_pages(spark, enumerate(urls))
    assert_matches_statement(
        evaluate_urls(with_clashing_columns(pages), SITE_RULES),
        URL_VERDICTS,
        pages=pages,
    )


def test_block_wins_ties_and_patterns_apply_only_when_no_rule_matches(spark):
    rules = [
        SiteRule(ALLOW, "b.test", "/"),
        SiteRule(BLOCK, "test", "/x/"),
        SiteRule(ALLOW, "C.test", ""),
    ]
    rows = [
        (1, "http://b.test/x/"),
        (1, "http://b.test/x/"),
        (None, "http://c.test"),
        (2, "ftp://d.test/7"),
        (3, None),
    ]
    verdicts = evaluate_urls(
        create_pages(spark, rows),
        rules,
        [Pattern(ALLOW, "*.test/[0-9]")],
        default=BLOCK,
    )
    assert [
        (row.page_id, row.rule or row.pattern, row.verdict)
        for row in verdicts.collect()
    ] == [
        (1, "test/x/", BLOCK),
        (1, "test/x/", BLOCK),
        (None, "C.test", ALLOW),
        (2, "*.test/[0-9]", ALLOW),
        (3, None, BLOCK),
    ]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_urls(create_pages(spark, [])).isEmpty()


def test_cli_output_matches_reference_sql_on_sample_pages(spark, medium, tmp_path):
    main(["url_verdicts", medium, str(tmp_path / "out")])
    output = spark.read.parquet(str(tmp_path / "out"))
    assert_matches_statement(
        output, URL_VERDICTS, pages=read_table(spark, medium, "pages")
    )
