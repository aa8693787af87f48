"""Toxicity scoring for deobfuscated text.

A single insult makes a document toxic regardless of its length, so the classifier is a noisy-OR model: each term has
an independent probability of making a document toxic. A term is a whole word or a word prefix, which lets the model
generalize to inflected forms.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    lit,
    log,
    sort_array,
    split,
    substring,
    transform,
    when,
    xxhash64,
)

from wardlens.llm.deobfuscation import Decoder, fit_decoder, deobfuscate_text
from wardlens.llm.tasks import map_texts
from wardlens.operators.sieve import BloomFilter
from wardlens.sources.scratch import materialize, scratch_scope

_STEM_LENGTHS = range(3, 9)
# Early stopping keeps the weight spread across terms that tend to co-occur.
_EM_ITERATIONS = 15
# Pseudo-count of clean examples per term. Shrinks terms that only ever co-occur with a stronger predictor.
_PRIOR_EXAMPLES = 1.0
_MIN_TERM_PROBABILITY = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model with per-term probabilities and a base probability for documents that match no term.

    Every term has a leading space, and whole-word terms also have a trailing space.
    """

    decoder: Decoder
    chances: Mapping[str, float]
    base_chance: float

    def score(self, texts: list[bytes]) -> Iterator[tuple[float, list[str]]]:
        """Yield the toxicity probability and matched terms for each text."""
        automaton = ahocorasick.Automaton()
        for term in self.chances:
            automaton.add_word(term, term)
        automaton.make_automaton()
        for deobfuscated in self.decoder.restore(texts):
            terms = (
                sorted({term for _, term in automaton.iter(f" {deobfuscated} ")})
                if self.chances
                else []
            )
            clean_prob = 1 - self.base_chance
            for term in terms:
                clean_prob *= 1 - self.chances[term]
            yield 1 - clean_prob, sorted({term.strip() for term in terms})


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 30_000,
    min_evidence: float = 3.3,
) -> ToxicityModel:
    """Fit the character model on all texts, and the term probabilities on those with a ``toxic`` label of 1 or 0.

    The classifier is trained on at most ``max_examples`` labels, sampled by a hash of ``doc_id``. Candidate terms are
    those overrepresented in toxic examples with a log-likelihood ratio above ``min_evidence``; the default corresponds
    to a 1% significance level. Null labels and labels without a document are ignored. Duplicate texts count as one
    example, which is toxic if any duplicate is. With no examples, the model has no terms and every score is 0.
    """
    decoder = fit_decoder(docs)
    doc_id = col("doc_id").cast("long")
    valid_labels = labels.select(
        doc_id, (col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    with scratch_scope():
        sample = materialize(
            valid_labels.orderBy(xxhash64("doc_id"), "toxic").limit(max_examples)
        )
        labelled_df = (
            BloomFilter(sample.select("doc_id"))
            .suspects(docs.select(doc_id, "text"), doc_id)
            .join(sample, "doc_id")
        )
        deduplicated_df = labelled_df.groupBy("text").agg(F.max("toxic").alias("toxic"))
        examples = materialize(
            deduplicated_df.select(
                xxhash64("text").alias("example"),
                "toxic",
                deobfuscate_text(decoder).alias("restored"),
            )
        )
        occurrences = examples.select(
            "example", "toxic", explode(_extract_terms(col("restored"))).alias("term")
        )
        n_toxic, n_clean = examples.agg(
            count_if("toxic"), count_if(~col("toxic"))
        ).first()
        candidates = materialize(
            _select_candidate_terms(occurrences, n_toxic, n_clean).filter(
                col("evidence") > max(min_evidence, 0)
            )
        )

        toxic_occurrences = BloomFilter(candidates.select("term")).suspects(
            occurrences.filter("toxic"), col("term")
        )
        postings = toxic_occurrences.groupBy("term").agg(
            sort_array(collect_list("example")).alias("holders")
        )
        terms = (
            candidates.join(postings, "term")
            .select("term", "evidence", "examples", "holders")
            .collect()
        )
    return ToxicityModel(decoder, *_fit_probabilities(sorted(terms), n_toxic, n_clean))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Deobfuscate and score each full text without a shuffle. Returns one row per input row, regardless of ``doc_id``.

    ``score`` ranges from 0 to 1, ``predicted`` is 1 for scores of at least 0.5, and ``terms`` lists the matched terms.
    Null or empty texts get the model's base probability. Other columns are ignored, and empty input produces no rows.
    """
    scored = docs.select(
        "doc_id",
        map_texts(model.score, "score double, terms array<string>", "text").alias(
            "found"
        ),
    )
    predicted = (col("found.score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", "found.score", predicted.alias("predicted"), "found.terms"
    )


def _extract_terms(text: Column) -> Column:
    words = transform(
        array_distinct(split(text, " ")), lambda word: concat(lit(" "), word, lit(" "))
    )
    terms = transform(
        words,
        lambda word: array(
            word, *(substring(word, 1, 1 + size) for size in _STEM_LENGTHS)
        ),
    )
    return when(text != "", array_distinct(flatten(terms)))


def _select_candidate_terms(
    occurrences: DataFrame, n_toxic: int, n_clean: int
) -> DataFrame:
    """Return the terms overrepresented in toxic examples, with their log-likelihood ratio as ``evidence``."""
    counts = occurrences.groupBy("term").agg(
        count_if("toxic").alias("hits"), count("*").alias("examples")
    )
    toxic_hits = col("hits")
    n_examples = col("examples")

    def compute_class_llr(observed: Column, class_size: int) -> Column:
        return when(
            observed > 0,
            observed * log(observed * (n_toxic + n_clean) / (n_examples * class_size)),
        ).otherwise(0)

    candidates = counts.filter(toxic_hits * (n_toxic + n_clean) > n_examples * n_toxic)
    return candidates.withColumn(
        "evidence",
        compute_class_llr(toxic_hits, n_toxic)
        + compute_class_llr(n_examples - toxic_hits, n_clean),
    )


def _fit_probabilities(
    candidates: Sequence[tuple[str, float, int, list[int]]], n_toxic: int, n_clean: int
) -> tuple[dict[str, float], float]:
    """Estimate the term and base probabilities with expectation maximization.

    Each iteration attributes toxic examples to their terms by current probability, then updates the probabilities.
    A candidate is ``(term, evidence, number of examples containing it, IDs of the toxic examples containing it)``.
    """
    if not candidates:
        return {}, n_toxic / (n_toxic + n_clean + _PRIOR_EXAMPLES)
    terms, evidence, example_counts, postings = zip(*candidates)
    _, example_idx = np.unique(np.concatenate(postings), return_inverse=True)
    term_idx = np.repeat(
        np.arange(len(terms)), [len(example_ids) for example_ids in postings]
    )
    smoothed_counts = np.array(example_counts) + _PRIOR_EXAMPLES
    # Initialize each term by its evidence relative to the example's strongest term. Otherwise, rare words in a
    # heavily duplicated toxic text would start with the same probability as the actual insult.
    weights = np.sqrt(evidence)[term_idx]
    max_weights = np.zeros(n_toxic)
    np.maximum.at(max_weights, example_idx, weights)
    term_probs = (
        np.bincount(term_idx, weights / max_weights[example_idx]) / smoothed_counts
    )
    base_prob = n_toxic / (n_toxic + n_clean)
    for _ in range(_EM_ITERATIONS):
        clean_probs = (1 - base_prob) * np.exp(
            np.bincount(example_idx, np.log1p(-term_probs)[term_idx], minlength=n_toxic)
        )
        term_probs *= (
            np.bincount(term_idx, 1 / (1 - clean_probs[example_idx])) / smoothed_counts
        )
        base_prob = (np.sum(base_prob / (1 - clean_probs)) + _PRIOR_EXAMPLES) / (
            n_toxic + n_clean + 2 * _PRIOR_EXAMPLES
        )
    fitted = zip(terms, term_probs.tolist())
    return {
        term: prob for term, prob in fitted if prob >= _MIN_TERM_PROBABILITY
    }, float(base_prob)
