from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa

from corpus_pipeline import STAGES, run
from tests.llm.corpus import (
    assert_columns_untouched,
    create_documents,
    random_text,
    table,
    with_clashing_columns,
)
from wardlens.sources.scratch import materialize, get_shared_folder

EXTRA_COLUMNS = {"lang": pa.string(), "source": pa.string(), "n_chars": pa.int64()}
ITEM = random_text("item", 25)
PASSAGE = random_text("passage", 90)


def corpus(spark, folder: Path, texts: list[tuple]):
    rows = [
        (doc_id, text, None, "web" if doc_id else None, None) for doc_id, text in texts
    ]
    with_clashing_columns(create_documents(spark, rows, **EXTRA_COLUMNS)).write.parquet(
        str(folder / "documents.parquet")
    )
    table(spark, [(1, ITEM)], item_id=pa.int64(), text=pa.string()).write.parquet(
        str(folder / "benchmark.parquet")
    )
    return spark.read.parquet(str(folder / "documents.parquet"))


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    clean = {
        None: random_text("no id", 60),
        1: random_text(1, 60),
        2: random_text(2, 40_000),
    }
    deduplicated = {
        **clean,
        3: f"{random_text(3, 60)}<{PASSAGE}>",
        4: f"[{PASSAGE}]{random_text(4, 60)}",
        5: f"{random_text(5, 60)} {ITEM}",
    }
    duplicates = [(1, clean[1]), (6, f"{clean[1]} more")]
    low_quality = [(7, None), (8, ""), (9, "again and " * 50)]
    without_repeats = {
        **deduplicated,
        3: f"{random_text(3, 60)}<>",
        4: f"[]{random_text(4, 60)}",
    }
    uncontaminated = [
        (doc_id, text) for doc_id, text in without_repeats.items() if doc_id != 5
    ]
    source_df = docs = corpus(
        spark, tmp_path, [*deduplicated.items(), *duplicates, *low_quality]
    )

    for (name, stage), expected in zip(
        STAGES,
        [
            [*deduplicated.items(), *duplicates],
            deduplicated.items(),
            without_repeats.items(),
            uncontaminated,
        ],
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        rows = docs.collect()
        assert sorted((row[:2] for row in rows), key=repr) == sorted(
            expected, key=repr
        ), name
        assert docs.dtypes == source_df.dtypes
    assert all(row.n_chars == len(row.text) for row in rows)

    mixed_df = STAGES[-1][1](spark, docs, str(tmp_path))
    assert {row[:2] for row in mixed_df.collect()} <= set(uncontaminated)
    assert_columns_untouched(mixed_df, source_df, mixed_df.collect())


def test_empty_corpus_returns_empty_mix_and_cleans_up_intermediate_tables(
    spark, tmp_path
):
    shared_dir = Path(urlparse(get_shared_folder(spark).path).path)
    docs = corpus(spark, tmp_path, [])
    existing_paths = set(shared_dir.iterdir())
    result_df = run(spark, str(tmp_path))
    assert result_df.columns == [*docs.columns, "copy", "shuffle_key"]
    assert result_df.isEmpty()
    assert len(set(shared_dir.iterdir()) - existing_paths) == 1
