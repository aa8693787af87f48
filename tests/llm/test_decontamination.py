import itertools
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_columns_untouched,
    create_documents,
    sorted_rows,
    random_text,
    table,
    with_clashing_columns,
    random_words,
)
from wardlens.llm.decontamination import (
    OverlapCriteria,
    benchmark_overlaps,
    drop_contaminated,
)
from wardlens.llm.queries import benchmark_leaks, read_table


def create_benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def overlaps_by_brute_force(docs: list[tuple], items: list[tuple]) -> set[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\W_]+", (text or "").lower())

    item_words = [tokenize(text) for _, text in items]
    inverted_index = defaultdict(list)
    overlaps = set()
    for item_index, words in enumerate(item_words):
        for position, word in enumerate(words if len(words) >= 7 else []):
            inverted_index[word].append((item_index, position))
    for doc_id, text in docs:
        alignments = defaultdict(list)
        for doc_position, word in enumerate(tokenize(text)):
            for item_index, position in inverted_index[word]:
                alignments[item_index, doc_position - position].append(position)
        for (item_index, offset), matched_positions in alignments.items():
            min_matches = min(11, len(item_words[item_index]))
            if windows := [
                (low, high)
                for low, high in zip(
                    matched_positions, matched_positions[min_matches - 1 :]
                )
                if high - low < 13
            ]:
                first, last = windows[0][0], windows[-1][1]
                num_substitutions = len(
                    set(range(first, last)) - set(matched_positions)
                )
                overlaps.add(
                    (
                        doc_id,
                        items[item_index][0],
                        first + offset,
                        first,
                        last - first + 1,
                        num_substitutions,
                    )
                )
    return overlaps


def test_matches_with_any_two_substitutions_per_window_but_not_three(spark):
    item = random_words("item", 13)
    substitutions = [
        *itertools.combinations(range(13), 2),
        *itertools.combinations(range(13), 3),
    ]
    texts = (
        " ".join(
            "other" if position in positions else word
            for position, word in enumerate(item)
        )
        for positions in substitutions
    )
    overlaps_df = benchmark_overlaps(
        create_documents(spark, enumerate(texts)),
        create_benchmark(spark, [(1, " ".join(item))]),
    )
    assert sorted(row.doc_id for row in overlaps_df.collect()) == list(range(78))


def test_edge_cases_match_brute_force(spark):
    rng = random.Random(1)
    short_text = random_text("short", 8)
    items = [(item_id, random_text(item_id, 40)) for item_id in range(5)]
    items += [
        (5, None),
        (6, ""),
        (7, "too few words"),
        (8, short_text),
        (None, random_text("no id", 20)),
        items[0],
        (9, "ha " * 15),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "too few words"),
        (4, f"So: {short_text.upper()}!"),
        (5, short_text.rpartition(" ")[0]),
    ]
    rows += [
        (None, random_text("no id", 20)),
        (6, items[1][1]),
        (6, items[1][1]),
        (7, "ha " * 30),
    ]
    rows.append((8, f"{random_text('long', 30_000)} {items[2][1]}"))
    for doc_id in range(10, 80):
        start = rng.randrange(25)
        noisy_excerpt = [
            word if rng.random() < 0.85 else "x"
            for word in random_words(doc_id % 5, 40)[start : start + 22]
        ]
        rows.append(
            (
                doc_id,
                f"{random_text(doc_id, doc_id % 7)} {', '.join(noisy_excerpt)} {random_text(-doc_id, doc_id % 3)}",
            )
        )
    overlaps_df = benchmark_overlaps(
        with_clashing_columns(create_documents(spark, rows)),
        with_clashing_columns(create_benchmark(spark, items)),
    )
    assert sorted_rows(overlaps_df.collect()) == sorted_rows(
        overlaps_by_brute_force(rows, items)
    )


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    item = random_text("item", 30)
    docs = with_clashing_columns(
        create_documents(
            spark, [(1, item), (1, "clean"), (None, item), (None, "fine"), (2, None)]
        )
    )
    result_df = drop_contaminated(docs, create_benchmark(spark, [(1, item)]))
    result_rows = result_df.collect()
    assert sorted_rows(row[:2] for row in result_rows) == sorted_rows(
        [(1, "clean"), (None, "fine"), (2, None)]
    )
    assert_columns_untouched(result_df, docs, result_rows)


def test_empty_corpus_or_benchmark_has_no_overlaps(spark):
    rows = [(1, random_text("text", 30))]
    assert benchmark_overlaps(
        create_documents(spark, []), create_benchmark(spark, rows)
    ).isEmpty()
    assert (
        drop_contaminated(
            create_documents(spark, rows), create_benchmark(spark, [])
        ).count()
        == 1
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask survives"):
        OverlapCriteria(masks=("1111111",))


def test_sample_corpus_matches_brute_force(spark, tiny):
    docs = read_table(spark, tiny, "documents").select("doc_id", "text").collect()
    expected = overlaps_by_brute_force(
        docs, read_table(spark, tiny, "benchmark").collect()
    )
    assert expected
    assert sorted_rows(benchmark_leaks(spark, tiny).collect()) == sorted_rows(expected)
