import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import create_documents, random_text, with_clashing_columns
from wardlens.llm.language import fit_language_profiles, identify_language
from wardlens.llm.queries import document_languages, read_table

PROFILE_SIZE = 150
LANGUAGES = {
    "aa": "ka lo mi ren tu sha".split(),
    "bb": "the ing or at wh ly".split(),
    "cc": "ко ла ми 語 𐐨 ша".split(),
}
TRAINING_TEXTS = {
    lang: random_text(lang, 500, syllables) for lang, syllables in LANGUAGES.items()
}


def profile_by_brute_force(text: str, size: int) -> list[str]:
    normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    counts = Counter(
        normalized[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(normalized) - n + 1)
    )
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def fit_profiles(spark, rows, **options):
    return fit_language_profiles(
        with_clashing_columns(create_documents(spark, rows, lang=pa.string())),
        **options,
    )


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [(1, text, lang) for lang, text in TRAINING_TEXTS.items()] * 2 + [
        (None, "zzz " * 999, None),
        (2, None, "aa"),
    ]
    return fit_profiles(spark, rows, size=PROFILE_SIZE)


def test_profiles_and_distances_match_brute_force(spark, profiles):
    expected = {
        lang: profile_by_brute_force(text, PROFILE_SIZE)
        for lang, text in TRAINING_TEXTS.items()
    }
    assert {lang: profiles.profile(lang) for lang in profiles.languages} == expected

    texts = [
        f"{random_text(num_words, num_words, syllables).title()}, 42!"
        for syllables in LANGUAGES.values()
        for num_words in (1, 9, 99)
    ]
    for row in identify_language(
        create_documents(spark, enumerate(texts)), profiles, document_size=40
    ).collect():
        doc_profile = profile_by_brute_force(texts[row.doc_id], 40)
        distance, lang = min(
            (
                sum(
                    (
                        abs(lang_profile.index(ngram) - rank)
                        if ngram in lang_profile
                        else PROFILE_SIZE
                    )
                    for rank, ngram in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, lang_profile in expected.items()
        )
        assert (row.lang_pred, row.distance) == (
            lang,
            pytest.approx(distance / PROFILE_SIZE / len(doc_profile)),
        )


def test_profile_is_exact_when_ngrams_per_bucket_exceed_profile_size(spark):
    text = random_text(
        "ideographs", 5000, [chr(0x4E00 + offset) for offset in range(60)]
    )
    assert fit_profiles(spark, [(1, text, "dd")], size=PROFILE_SIZE).profile(
        "dd"
    ) == profile_by_brute_force(text, PROFILE_SIZE)


def test_identify_language_handles_edge_cases(spark, profiles):
    mixed_language_text = f"{random_text(1, 20_000, LANGUAGES['aa'])} {random_text(2, 100_000, LANGUAGES['bb'])}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! 😀 \u0301"),
        (None, "kalo"),
        (4, "шала"),
        (4, "шала"),
        (5, mixed_language_text),
    ]
    predictions = identify_language(
        with_clashing_columns(create_documents(spark, rows)), profiles
    ).collect()
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "aa",
        "cc",
        "cc",
        "bb",
    ]
    assert [row.score for row in predictions[:3]] == [0, 0, 0] and all(
        0 < row.score <= 1 for row in predictions[3:]
    )
    assert identify_language(create_documents(spark, []), profiles).isEmpty()


@pytest.mark.parametrize(("labels", "expected"), [([], "und"), (["yy", "xx"], "xx")])
def test_score_is_zero_for_missing_or_tied_profiles(spark, labels, expected):
    profiles = fit_profiles(spark, [(1, "same words", lang) for lang in labels])
    assert identify_language(
        create_documents(spark, [(1, "some words")]), profiles
    ).first()[1:3] == (expected, 0.0)


def test_rejects_more_than_max_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_profiles(spark, [(1, "text", lang) for lang in "abc"], max_languages=2)


def test_held_out_accuracy(spark, small):
    rows = (
        document_languages(spark, small)
        .join(read_table(spark, small, "documents").drop("text"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.99 * len(is_correct) > 0
