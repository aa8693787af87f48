"""Language identification by rank-order n-gram profiles (Cavnar and Trenkle, 1994)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from wardlens.llm.letters import (
    count_ngrams,
    ngram_text,
    ngrams,
    to_code_points,
    unique_counts,
)
from wardlens.llm.tasks import map_texts
from wardlens.settings import SHUFFLE_PARTITIONS

UNDETERMINED = "und"


@dataclass(frozen=True, eq=False)
class LanguageProfiles:
    """The ``size`` most frequent n-grams of each language.

    ``ranks`` has one row per entry in the sorted ``ngrams`` and one column per language. The sentinel ``size`` marks
    n-grams missing from a language's profile, and fills an extra final row for out-of-vocabulary n-grams.
    """

    languages: tuple[str, ...]
    ngrams: np.ndarray
    ranks: np.ndarray
    size: int

    def profile(self, language: str) -> list[str]:
        """Return a language's n-grams in descending order of frequency."""
        ranks = self.ranks[:, self.languages.index(language)]
        return [
            ngram_text(int(self.ngrams[row]))
            for row in np.argsort(ranks)
            if ranks[row] < self.size
        ]

    def distances(self, profile: np.ndarray) -> np.ndarray:
        """Return a document profile's out-of-place distance to each language, from 0 to 1 (no shared n-grams)."""
        rows = np.searchsorted(self.ngrams, profile)
        rows[self.ngrams.take(rows, mode="clip") != profile] = len(self.ngrams)
        ranks = self.ranks[rows]
        rank_diffs = np.where(
            ranks < self.size,
            np.abs(ranks - np.arange(len(profile))[:, None]),
            self.size,
        )
        return rank_diffs.sum(axis=0) / (self.size * len(profile))

    def nearest(self, texts: list[bytes], document_size: int) -> Iterator[tuple]:
        """Yield (nearest language, relative margin over the runner-up, distance) for each text."""
        for text, encoded in zip(texts, to_code_points(texts)):
            if not self.languages or not any(
                map(str.isalpha, text.decode(errors="replace"))
            ):
                yield UNDETERMINED, 0.0, None
                continue
            unique_ngrams, counts = unique_counts(ngrams(*encoded))
            distances = self.distances(
                unique_ngrams[
                    np.argsort(-counts, kind="stable")[: min(document_size, self.size)]
                ]
            )
            best, runner_up = sorted([*distances.tolist(), 1.0])[:2]
            yield self.languages[distances.argmin()], (
                1 - best / runner_up if runner_up else 0.0
            ), best


def fit_language_profiles(
    docs: DataFrame, *, size: int = 2000, max_languages: int = 256
) -> LanguageProfiles:
    """Build a profile for each ``lang`` by ranking the n-grams in the full ``text`` of its documents.

    Rows with a null ``lang`` are ignored, duplicate rows are counted each time, and frequency ties are broken by length
    and then by code point. Empty input produces no profiles. Exceeding ``max_languages`` raises ``ValueError``, which
    bounds the size of the model collected on the driver and sent to tasks.
    """
    # Scripts with thousands of letters have too many n-grams for one task, so take the top k per hash bucket first.
    bucket = pmod(xxhash64("ngram"), lit(SHUFFLE_PARTITIONS.of(docs.sparkSession)))
    ranked = _top_ngrams(
        _top_ngrams(count_ngrams(docs, col("lang")), size, "label", bucket),
        size,
        "label",
    )
    ngrams_by_rank = sort_array(collect_list(struct("rank", "ngram")))["ngram"]
    profiles = dict(
        sorted(ranked.groupBy("label").agg(ngrams_by_rank).take(max_languages + 1))
    )
    if len(profiles) > max_languages:
        raise ValueError(f"The documents have more than {max_languages} values of lang")

    vocabulary = np.array(sorted(set().union(*profiles.values())), np.int64)
    ranks = np.full(
        (len(vocabulary) + 1, len(profiles)), size, np.min_scalar_type(size)
    )
    for column, profile in enumerate(profiles.values()):
        ranks[np.searchsorted(vocabulary, profile), column] = np.arange(len(profile))
    return LanguageProfiles(tuple(profiles), vocabulary, ranks, size)


def _top_ngrams(
    counts: DataFrame, size: int, *partition_cols: Column | str
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(desc("count"), "ngram")
    return counts.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= size
    )


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, *, document_size: int = 300
) -> DataFrame:
    """Predict each document's language from the top ``document_size`` n-grams of its full text, without a shuffle.

    Returns one row per input row, regardless of ``doc_id``, with ``lang_pred``, ``score`` (relative margin over the
    runner-up) and ``distance``. Ties go to the first language alphabetically, with a score of 0. Texts that are null
    or contain no letters get ``und`` with a score of 0, as do all texts if there are no profiles. Other columns are
    ignored, and empty input produces no rows.
    """
    prediction = map_texts(
        lambda texts: profiles.nearest(texts, document_size),
        "lang_pred string, score double, distance double",
        "text",
    )
    return docs.select("doc_id", prediction.alias("nearest")).select(
        "doc_id", "nearest.*"
    )
