import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_columns_untouched,
    create_documents,
    sorted_rows,
    random_text,
    with_clashing_columns,
)
from wardlens.llm.queries import read_table, repeated_bytes
from wardlens.llm.repeats import cut_repeats, drop_repeated_passages, maximal_repeats
from wardlens.llm.suffix_array import (
    NO_BYTE,
    bucket_groups,
    split_into_segments,
    maximal_groups,
)


def covered_bytes(texts: list[bytes], width: int) -> list[list[bool]]:
    counts = Counter(
        hash(text[start : start + width])
        for text in texts
        for start in range(len(text) - width + 1)
    )
    masks = [[False] * len(text) for text in texts]
    for text, mask in zip(texts, masks):
        for start in range(len(text) - width + 1):
            if counts[hash(text[start : start + width])] > 1:
                mask[start : start + width] = [True] * width
    return masks


def cut_repeats_by_brute_force(rows: list[tuple], width: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    return [
        (
            doc_id,
            len(text),
            sum(removed for removed, _ in itertools.groupby(mask)),
            bytes(byte for byte, removed in zip(text, mask) if not removed),
        )
        for (doc_id, _), text, mask in zip(rows, texts, covered_bytes(texts, width))
    ]


def drop_passages_by_brute_force(
    rows: list[tuple], min_bytes: int, min_words: int
) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    byte_masks = covered_bytes(texts, min_bytes)
    for text, byte_mask, word_mask in zip(
        texts, byte_masks, covered_bytes([tuple(t.split()) for t in texts], min_words)
    ):
        for is_repeated, run in itertools.groupby(
            zip(word_mask, re.finditer(rb"\S+", text)), lambda pair: pair[0]
        ):
            if is_repeated:
                words = [word for _, word in run]
                byte_mask[words[0].start() : words[-1].end()] = [True] * (
                    words[-1].end() - words[0].start()
                )
    cleaned_rows = []
    for row, text, byte_mask in zip(rows, texts, byte_masks):
        remainder = bytes(
            0xFF if removed else byte for byte, removed in zip(text, byte_mask)
        ).decode(errors="ignore")
        if not any(byte_mask):
            cleaned_rows.append(row)
        elif remainder.strip():
            cleaned_rows.append((row[0], remainder))
    return cleaned_rows


def passage_bytes_by_brute_force(rows: list[tuple], min_words: int) -> list[int]:
    texts = [(text or "").encode() for _, text in rows]
    sizes = []
    for text, word_mask in zip(
        texts, covered_bytes([tuple(text.split()) for text in texts], min_words)
    ):
        runs = itertools.groupby(
            zip(word_mask, re.finditer(rb"\S+", text)), lambda pair: pair[0]
        )
        passages = [
            [word for _, word in run] for is_repeated, run in runs if is_repeated
        ]
        sizes.append(sum(words[-1].end() - words[0].start() for words in passages))
    return sizes


def maximal_repeats_by_brute_force(
    texts: list[bytes], min_length: int
) -> dict[bytes, list[tuple[int, int]]]:
    occurrences = defaultdict(list)
    for doc_index, text in enumerate(texts):
        for start, end in itertools.combinations(range(len(text) + 1), 2):
            if end - start >= min_length:
                occurrences[text[start:end]].append((doc_index, start))

    def is_repeat_boundary(neighbours: list[bytes]) -> bool:
        return b"" in neighbours or len(set(neighbours)) > 1

    return {
        repeat: positions
        for repeat, positions in occurrences.items()
        if len(positions) > 1
        and is_repeat_boundary(
            [
                texts[doc_index][max(start - 1, 0) : start]
                for doc_index, start in positions
            ]
        )
        and is_repeat_boundary(
            [
                texts[doc_index][start + len(repeat) :][:1]
                for doc_index, start in positions
            ]
        )
    }


def generate_overlapping_texts(seed: int, count: int) -> list[str]:
    """Build texts from random slices of one source string, so that their repeats overlap in arbitrary ways."""
    rng = random.Random(seed)
    source = "".join(rng.choices("abé", k=400))
    starts_per_text = (
        [rng.randrange(400) for _ in range(rng.randint(1, 4))] for _ in range(count)
    )
    return [
        "".join(source[start : start + rng.randint(5, 60)] for start in starts)
        for starts in starts_per_text
    ]


two_letter_texts = st.lists(st.text("ab", max_size=30).map(str.encode), max_size=5)


@settings(database=None, deadline=None)
@given(two_letter_texts, st.integers(1, 5))
def test_maximal_groups_match_brute_force(texts, min_length):
    positions = [
        (doc_index, start)
        for doc_index, text in enumerate(texts)
        for start in range(len(text))
    ]
    suffixes = [
        (
            texts[doc_index][start:],
            texts[doc_index][start - 1] if start else NO_BYTE,
            label,
        )
        for label, (doc_index, start) in enumerate(positions)
    ]
    actual = {
        suffixes[labels[0]][0][:length]: sorted(positions[label] for label in labels)
        for length, labels in maximal_groups(suffixes, min_length)
    }
    assert actual == maximal_repeats_by_brute_force(texts, min_length)


@settings(database=None, deadline=None)
@given(two_letter_texts, st.integers(1, 6), st.integers(0, 6))
def test_sparse_bucket_coverage_matches_brute_force(texts, anchor_length, slack):
    window = anchor_length + slack
    buckets = defaultdict(list)
    for doc_index, segments in enumerate(
        split_into_segments(texts, window, anchor_length)
    ):
        for first_start, length, anchor_offset, anchor, _, repeat_count in segments:
            for start in itertools.islice(
                itertools.count(first_start, length - window + 1), repeat_count
            ):
                buckets[anchor].append(
                    (
                        texts[doc_index][start : start + length],
                        anchor_offset,
                        doc_index,
                        start + anchor_offset,
                    )
                )
    masks = [[False] * len(text) for text in texts]
    for bucket in buckets.values():
        for anchor_offset, length, members in bucket_groups(
            [entry[:2] for entry in bucket], window
        ):
            for *_, doc_index, anchor_pos in map(bucket.__getitem__, members):
                masks[doc_index][
                    anchor_pos - anchor_offset : anchor_pos - anchor_offset + length
                ] = [True] * length
    assert masks == covered_bytes(texts, window)


@pytest.mark.parametrize("bucket_size", [10_000, 2])
def test_cut_repeats_matches_brute_force_with_and_without_bucket_overflow(
    spark, bucket_size
):
    duplicate = random_text("twice", 12)
    rows = [
        *enumerate(generate_overlapping_texts(1, 25)),
        (30, None),
        (31, ""),
        (32, "x" * 25),
        (33, "y" * 24),
        (34, "abc" * 40),
    ]
    rows += [
        (None, random_text("no id", 9)),
        (35, duplicate),
        (35, duplicate),
        (36, random_text("one", 9)),
        (36, random_text("other", 9)),
    ]
    rows += [
        (37, random_text("long", 12_000)),
        (38, "«" + random_text("long", 12_000)[31_000:33_500] + "»"),
    ]
    rows += [(39, f"<{'z' * 200_000}>")]
    rows += [
        (40 + i, f"{random_text(i, 3)} {random_text('hot', 6)} {random_text(-i, 3)}")
        for i in range(1, 30)
    ]
    result = cut_repeats(
        with_clashing_columns(create_documents(spark, rows)),
        min_bytes=24,
        bucket_size=bucket_size,
    )
    actual = [
        (row.doc_id, row.n_bytes, len(row.spans), bytes(row.remainder))
        for row in result.collect()
    ]
    assert sorted_rows(actual) == sorted_rows(cut_repeats_by_brute_force(rows, 24))


@pytest.mark.parametrize("bucket_size", [10_000, 2])
def test_maximal_repeats_reports_full_length_and_all_occurrences(spark, bucket_size):
    shared = random_text("shared", 25)
    texts = [
        *generate_overlapping_texts(2, 10),
        f"<{shared}>",
        f"[{shared}]",
        shared[40:90],
        "z" * 20,
        "0123456789ABCDEFG",
    ]
    texts.append(texts[-1])
    expected = [
        (hashlib.sha256(repeat).hexdigest(), len(repeat), len(positions), *position)
        for repeat, positions in maximal_repeats_by_brute_force(
            [text.encode() for text in texts], 16
        ).items()
        for position in positions
    ]
    result = maximal_repeats(
        create_documents(spark, [*enumerate(texts), (99, None)]),
        min_bytes=16,
        bucket_size=bucket_size,
    )
    assert sorted_rows(result.collect()) == sorted_rows(expected)


def test_passage_removal_preserves_columns_and_valid_utf8_and_drops_emptied_documents(
    spark,
):
    passage = random_text("passage", 90)
    # On each side of the passage, the two adjacent characters share a UTF-8 byte that is removed with the repeat.
    rows = [
        (1, f"one é{passage}ä end"),
        (2, f"two ©{passage}ö stop"),
        (3, f" {passage}"),
        (4, None),
        (5, ""),
        (6, "ok"),
    ]
    docs = with_clashing_columns(create_documents(spark, rows))
    result = drop_repeated_passages(docs)
    result_rows = result.collect()
    assert {row.doc_id: row.text for row in result_rows} == {
        1: "one  end",
        2: "two  stop",
        4: None,
        5: "",
        6: "ok",
    }
    assert_columns_untouched(result, docs, result_rows)


@pytest.mark.parametrize("bucket_size", [10_000, 2])
def test_passage_removal_with_byte_and_word_thresholds_matches_brute_force(
    spark, bucket_size
):
    rng = random.Random(3)
    source = random_text("source", 150).split()
    duplicate = "i am in it at 2 or 3"
    starts_per_text = (
        [rng.randrange(150) for _ in range(rng.randint(1, 3))] for _ in range(25)
    )
    word_lists = (
        [
            word
            for start in starts
            for word in source[start : start + rng.randint(3, 20)]
        ]
        for starts in starts_per_text
    )
    rows = [
        *enumerate(
            "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)
            for words in word_lists
        )
    ]
    rows += [
        (30, None),
        (31, ""),
        (32, " \n"),
        (33, "a " * 6),
        (34, "so " + "b " * 7),
        (35, f"<{'z' * 100}>"),
    ]
    rows += [
        (None, f"no id {duplicate}"),
        (36, duplicate),
        (36, duplicate),
        (36, random_text("other", 9)),
    ]
    rows += [
        (37, random_text("long", 12_000)),
        (38, "\n".join(random_text("long", 12_000).split()[8185:8200]) + " end"),
    ]
    result = drop_repeated_passages(
        create_documents(spark, rows),
        min_bytes=90,
        min_words=6,
        bucket_size=bucket_size,
    )
    assert sorted_rows(result.collect()) == sorted_rows(
        drop_passages_by_brute_force(rows, 90, 6)
    )


def test_removes_repeats_of_50_short_words_but_not_49(spark):
    at_threshold, below_threshold = (
        " ".join(f"{letter}{n}" for n in range(count))
        for letter, count in [("a", 50), ("b", 49)]
    )
    rows = [
        (1, f"one {at_threshold} end"),
        (2, f"two {at_threshold} stop"),
        (3, f"three {below_threshold} end"),
        (4, f"four {below_threshold} stop"),
    ]
    assert len(at_threshold) < 400
    assert sorted(drop_repeated_passages(create_documents(spark, rows)).collect()) == [
        (1, "one  end"),
        (2, "two  stop"),
        *rows[2:],
    ]


def test_empty_input_returns_no_rows(spark):
    assert cut_repeats(create_documents(spark, [])).isEmpty()
    assert maximal_repeats(create_documents(spark, [])).isEmpty()


def test_shared_passage_under_400_bytes_is_reported_but_not_removed(spark, tmp_path):
    # Synthetic data: short words, plus one word long enough to be removed.
    passage, below_threshold = (
        " ".join(f"{letter}{n}" for n in range(count))
        for letter, count in [("é", 51), ("x", 49)]
    )
    texts = [
        f"one {passage} end",
        "two " + passage.replace(" ", "\n"),
        f"a {below_threshold}",
        f"b {below_threshold}",
        "z" * 401,
        None,
    ]
    create_documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = repeated_bytes(spark, str(tmp_path)).select(
        "doc_id", "n_removed", "n_passage_bytes", "has_repeats"
    )
    size = len(passage.encode())
    assert size < 400
    assert sorted(result.collect()) == [
        (0, 0, size, True),
        (1, 0, size, True),
        (2, 0, 0, False),
        (3, 0, 0, False),
        (4, 401, 0, True),
        (5, 0, 0, False),
    ]


def test_repeated_bytes_matches_brute_force_on_sample_corpus(spark, small):
    rows = read_table(spark, small, "documents").select("doc_id", "text").collect()
    passage_sizes = passage_bytes_by_brute_force(rows, 50)
    expected = [
        (
            doc_id,
            size,
            size - len(remainder),
            n_spans,
            hashlib.sha256(remainder).hexdigest(),
            passage_size,
            n_spans + passage_size > 0,
        )
        for (doc_id, size, n_spans, remainder), passage_size in zip(
            cut_repeats_by_brute_force(rows, 400), passage_sizes
        )
    ]
    assert sorted_rows(repeated_bytes(spark, small).collect()) == sorted_rows(expected)
