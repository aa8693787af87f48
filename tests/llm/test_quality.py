import base64
import random

import pytest
import zstandard

from tests.llm.corpus import (
    assert_columns_untouched,
    assert_matches_statement,
    create_documents,
    get_executed_plan,
    random_text,
    with_clashing_columns,
)
from wardlens.llm.quality import (
    CompressionBand,
    QualityRules,
    drop_low_quality,
    evaluate_quality,
)
from wardlens.llm.queries import document_quality, read_table
from wardlens.llm.statements import BASE_QUALITY_MEASURES


def numbered(prefix: str, num_words: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(num_words))


def test_base_metrics_match_reference_sql_on_edge_cases(spark):
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "a\u00a0b\u2003c é😀\x00 <#>",
        "x\n x\nx\n\n \n \nx\r\nx",
        "a " * 8,
        "a " * 9,
    ]
    texts += [
        numbered("w", 19),
        numbered("w", 20),
        "y" * 300_000,
        f"{random_text(1, 3000)}\n{random_text(1, 500)}",
    ]
    texts += [
        f"{numbered('r', 15)} {numbered('w', num_filler_words)} {numbered('r', 15)}"
        for num_filler_words in (69, 70)
    ]
    docs = create_documents(spark, enumerate(texts))
    assert_matches_statement(
        evaluate_quality(with_clashing_columns(docs)),
        BASE_QUALITY_MEASURES,
        documents=docs,
    )


def test_compression_bands_reject_texts_that_pass_base_rules(spark):
    # Synthetic inputs: base64-encoded random bytes, and tabular text with no repeated long word n-grams.
    base64_text = base64.encodebytes(random.Random(1).randbytes(6000)).decode()
    tabular_text = " ".join(
        f"the reading of the sensor is {i % 10} {i}" for i in range(250)
    )
    cyrillic_text = random_text(
        2, 900, "ко ла ми рен ту ша вел он дри па ес гор ни бу зан".split()
    )
    texts = [
        random_text(1, 25),
        random_text(1, 50_000),
        cyrillic_text,
        tabular_text,
        base64_text,
        tabular_text + base64_text,
    ]
    quality_rows = sorted(
        evaluate_quality(create_documents(spark, enumerate(texts))).collect()
    )
    assert [row.reason for row in quality_rows] == [
        None,
        None,
        None,
        "repetitive",
        "incompressible",
        "odd_chunks",
    ]
    assert [(row.base_failed, row.kept) for row in quality_rows] == [
        (False, True)
    ] * 3 + [(False, False)] * 3
    assert quality_rows[2].ratio == len(
        zstandard.compress(cyrillic_text.encode(), 3)
    ) / len(cyrillic_text.encode())


def test_filter_preserves_rows_with_duplicate_or_null_ids_without_shuffle(spark):
    valid_text = random_text(1, 100)
    docs = with_clashing_columns(
        create_documents(
            spark,
            [(1, valid_text), (1, valid_text), (None, valid_text), (2, None), (3, "")],
        )
    )
    result_df = drop_low_quality(docs)
    result_rows = result_df.collect()
    assert [row.doc_id for row in result_rows] == [1, 1, None]
    assert_columns_untouched(result_df, docs, result_rows)
    assert "Exchange" not in get_executed_plan(result_df)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(create_documents(spark, [])).isEmpty()


def test_bands_must_cover_every_length():
    with pytest.raises(ValueError, match="start at 0"):
        QualityRules(bands=(CompressionBand(100, 0.3, 0.9),))


def test_sample_corpus_matches_reference_sql_and_keeps_high_quality_documents(
    spark, small
):
    quality_df = document_quality(spark, small)
    assert_matches_statement(
        quality_df,
        BASE_QUALITY_MEASURES,
        documents=read_table(spark, small, "documents"),
    )
    high_quality_df = read_table(spark, small, "labels").filter("quality = 1")
    assert (
        quality_df.join(high_quality_df, "doc_id")
        .filter("NOT base_failed AND NOT kept")
        .isEmpty()
    )
