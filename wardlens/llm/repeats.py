"""Find and remove long repeated byte strings using a partitioned, enhanced suffix array.

Sorting every suffix would shuffle hundreds of times the corpus size, so the array is built only for candidate
regions:

1. Split texts into segments around content-defined anchors. All occurrences of a window share an anchor.
2. Drop anchors that occur once and deduplicate segments. So far, 64-bit hashes are shuffled instead of text.
3. Bucket the segments by anchor. A stack-based scan of each bucket's suffix array finds its maximal repeats.
4. Recursively split oversized buckets with longer anchors, stopping at the latest when the anchor is the whole window.

Texts are processed as UTF-8 bytes, null is treated as empty, and repeats never cross document boundaries. Every row
counts as a document, even with a null or duplicate ``doc_id``, so identical rows are repeats of each other. Repeated
word sequences are found with the same algorithm, after encoding each word as a fixed-width code.
"""

import functools
import hashlib
import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    conv,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    md5,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from wardlens.llm.documents import document_fingerprint
from wardlens.llm.suffix_array import (
    NO_BYTE,
    bucket_groups,
    common_prefix,
    split_into_segments,
    maximal_groups,
)
from wardlens.llm.tasks import map_groups, map_texts, utf8
from wardlens.llm.words import CODE_BYTES, word_bounds, word_codes
from wardlens.operators.frames import union_by_name
from wardlens.operators.joins import join_group_values
from wardlens.operators.ordered import OrderedGroups
from wardlens.operators.sieve import BloomFilter
from wardlens.sources.scratch import materialize, settled

MIN_BYTES = 400
MIN_WORDS = 50
BUCKET_SIZE = 10_000

_Encoding = Callable[[list[bytes]], list[bytes]]

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_SEGMENTS_SCHEMA = "array<struct<start: int, length: int, lead: int, anchor: bigint, content: bigint, times: int>>"


def cut_repeats(
    docs: DataFrame,
    *,
    min_bytes: int = MIN_BYTES,
    passage_words: int | None = None,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    Returns one row per input row (none for empty input) with ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed
    byte ranges, end-exclusive) and ``remainder`` (the remaining bytes). Nothing is removed from null, empty or short
    texts, long texts are searched in full, and other columns are ignored. ``bucket_size`` limits how many segments
    are scanned together and does not affect the result.

    A repeated passage can be missed if its words are short or its whitespace differs. Setting ``passage_words``
    appends a ``passages`` column with the spans of all repeated sequences of that many words, removed or not.
    """
    spans_df = _repeated_spans(docs, min_bytes, None, bucket_size)
    if passage_words is not None:
        passages = _merge_spans(
            _repeated_word_spans(_prepare_texts(docs), passage_words, bucket_size)
        )
        spans_df = materialize(
            spans_df.join(passages.withColumnRenamed("spans", "passages"), "id", "full")
        )
    candidate_df, unmatched_df = _with_spans(docs.select("doc_id", "text"), spans_df)
    data = utf8("row.text")
    n_bytes = F.length(data).cast("long").alias("n_bytes")
    remainder = map_texts(_remove_spans_as_bytes, "binary", data, col("spans"))
    return union_by_name(
        df.select(
            "row.doc_id",
            n_bytes,
            "spans",
            remainder_col.alias("remainder"),
            *spans_df.drop("id", "spans").columns,
        )
        for df, remainder_col in [(candidate_df, remainder), (unmatched_df, data)]
    )


def drop_repeated_passages(
    docs: DataFrame,
    *,
    min_bytes: int = MIN_BYTES,
    min_words: int | None = MIN_WORDS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Remove the spans found by :func:`cut_repeats` from ``text``, preserving all other columns.

    Fifty words of prose are only about 300 bytes, so repeated sequences of ``min_words`` words are also removed,
    regardless of whitespace. Pass ``None`` to skip that second search. Both searches run on the original input.

    Partially removed multi-byte characters are dropped, as are documents left blank by the removal. Documents without
    repeats pass through unchanged, including those with null or empty text.
    """
    candidate_df, unmatched_df = _with_spans(
        docs, _repeated_spans(docs, min_bytes, min_words, bucket_size)
    )
    has_repeats = size("spans") > 0
    text = when(has_repeats, col("left")).otherwise(col("row.text"))
    cleaned_df = (
        candidate_df.withColumn(
            "left", map_texts(_remove_spans_as_text, "string", "row.text", col("spans"))
        )
        .filter(~has_repeats | col("left").rlike(r"\S"))
        .withColumn("row", col("row").withField("text", text))
    )
    return unmatched_df.select("row.*").union(cleaned_df.select("row.*"))


@settled
def maximal_repeats(
    docs: DataFrame, *, min_bytes: int = MIN_BYTES, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return every occurrence of each maximal repeat of at least ``min_bytes`` bytes, at its full length.

    A repeat is maximal if it cannot be extended on either side without losing an occurrence. The columns are
    ``group_id`` (the SHA-256 of its bytes), ``length``, ``occurrences``, ``doc_id`` and ``start``. Texts without a
    repeat produce no rows.

    The bucket scan reports a long repeat as overlapping fragments, which is sufficient for removal. To recover full
    lengths, the suffix at each fragment start is extended to the end of its merged span and rescanned. The output is
    large for periodic text: a line repeated n times in a row produces about n * n / 2 occurrences.
    """
    texts = _prepare_texts(docs)
    fragments = materialize(
        _locate_repeats(
            texts,
            min_bytes,
            _anchor_lengths(min_bytes),
            bucket_size,
            lambda spans: spans,
        )
    )
    suffixes = _fetch_segment_data(
        texts, _left_diverse_starts(texts, fragments, min_bytes)
    )
    suffixes = materialize(suffixes.withColumn("variant", xxhash64("data", "before")))
    variants = materialize(
        suffixes.groupBy("head", "variant", "data", "before").count()
    )
    oversized_keys = materialize(
        variants.groupBy("head").count().filter(col("count") > bucket_size)
    )
    groups = map_groups(
        variants.join(oversized_keys, "head", "left_anti"),
        ["head"],
        functools.partial(_scan_suffixes, min_bytes=min_bytes),
        "head string, variant bigint, group_id string, length int, occurrences bigint",
    )
    if not oversized_keys.isEmpty():
        oversized_df = materialize(variants.join(oversized_keys, "head", "left_semi"))
        groups = groups.union(
            _distributed_lcp_intervals(oversized_df, min_bytes).select(*groups.columns)
        )
    occurrences = suffixes.select("head", "variant", "id.doc_id", "start").join(
        groups, ["head", "variant"]
    )
    return occurrences.select("group_id", "length", "occurrences", "doc_id", "start")


def _distributed_lcp_intervals(variants: DataFrame, min_bytes: int) -> DataFrame:
    """Compute LCP intervals for a suffix array too large for one task, taking their depths from adjacent suffixes."""
    adjacent_pairs = OrderedGroups(variants, "head", ["data", "before"]).with_previous(
        ["data"], "previous"
    )
    lcp = map_texts(
        functools.partial(map, common_prefix), "int", "data", utf8("previous.data")
    )
    depth = explode(array("shared", when(col("count") > 1, F.length("data")))).alias(
        "length"
    )
    length = col("length")
    depths = (
        adjacent_pairs.withColumn("shared", lcp)
        .select("head", depth)
        .filter(length >= min_bytes)
        .distinct()
    )
    prefixes = materialize(
        variants.join(materialize(depths), "head")
        .filter(length <= F.length("data"))
        .withColumns(
            {
                "group_id": sha2(_slice_bytes(lit(0), length), 256),
                "after": _byte_at(length),
            }
        )
        .drop("data")
    )
    is_maximal = _is_diverse("before") & _is_diverse("after") & (F.sum("count") > 1)
    groups = prefixes.groupBy("group_id").agg(
        F.sum("count").alias("occurrences"), is_maximal.alias("maximal")
    )
    return join_group_values(prefixes, groups.filter("maximal"), ["group_id"])


def _byte_at(position: Column) -> Column:
    in_bounds = position.between(0, F.length("data") - 1)
    return when(
        in_bounds, conv(F.hex(_slice_bytes(position, 1)), 16, 10).cast("int")
    ).otherwise(NO_BYTE)


def _is_diverse(byte_col: str) -> Column:
    return (F.min(byte_col) != F.max(byte_col)) | (F.min(byte_col) == NO_BYTE)


def _left_diverse_starts(
    texts: DataFrame, fragments: DataFrame, window: int
) -> DataFrame:
    """Return fragment starts whose first window (``head``) is left-diverse, with the length to their span's end."""
    start = col("start")
    length = F.filter("spans", lambda span: span["end"] > start)[0]["end"] - start
    starts_by_doc = (
        fragments.groupBy("id")
        .agg(collect_set("start").alias("starts"))
        .join(_merge_spans(fragments), "id")
    )
    positions = materialize(
        texts.join(starts_by_doc, "id")
        .withColumn("start", explode("starts"))
        .withColumns(
            {
                "length": length,
                "before": _byte_at(start - 1),
                "head": md5(_slice_bytes(start, window)),
            }
        )
        .select("id", "start", "length", "before", "head")
    )
    diverse_heads = (
        positions.groupBy("head")
        .agg(_is_diverse("before").alias("diverse"))
        .filter("diverse")
        .select("head")
    )
    return join_group_values(positions, diverse_heads, ["head"]).distinct()


def _prepare_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        document_fingerprint().alias("id"),
        utf8("text").alias("data"),
        lit(1).alias("copies"),
    )


def _anchor_lengths(window: int) -> list[int]:
    if window < 1:
        raise ValueError("A repeat must have a length of at least 1")
    return sorted(
        {max(1, window // 4), window - window // 8, window - window // 50, window}
    )


def _slice_bytes(start: Column, length: Column | int) -> Column:
    return substring("data", start + 1, length)


def _locate_repeats(
    texts: DataFrame,
    window: int,
    anchor_lengths: Sequence[int],
    bucket_size: int,
    reduce_spans: Callable[[Column], Column],
    encode: _Encoding | None = None,
) -> DataFrame:
    """Find repeats in ``texts`` (``id``, ``data``, ``copies``) by bucket, returning ``id``, ``start`` and ``end``.

    ``reduce_spans`` can combine a segment's spans before they are joined back to all of its occurrences. If ``encode``
    is given, the search runs on the encoded texts and the offsets refer to them.
    """

    def segment_batch(batch: list[bytes]) -> Iterator[list[tuple]]:
        return split_into_segments(
            encode(batch) if encode else batch, window, anchor_lengths[0]
        )

    segments = texts.select(
        "id", "copies", inline(map_texts(segment_batch, _SEGMENTS_SCHEMA, "data"))
    )
    candidates = _filter_repeated_anchors(
        segments.withColumn("copies", col("copies") * col("times"))
    )
    variants = candidates.groupBy("anchor", "content").agg(
        F.sum("copies").alias("copies"),
        F.min(struct("id", "start", "length", "lead")).alias("first"),
    )
    sizes = candidates.groupBy("anchor").agg(count_distinct("content").alias("size"))
    variants = materialize(
        join_group_values(variants, sizes, ["anchor"])
        .select("*", "first.*")
        .drop("first")
    )
    needs_split = (col("size") > bucket_size) & lit(len(anchor_lengths) > 1)

    buckets = _fetch_segment_data(texts, variants.filter(~needs_split), encode).select(
        "anchor", "content", "copies", "data", "lead"
    )
    scan = functools.partial(_scan_bucket, window=window)
    spans_df = map_groups(
        buckets,
        ["anchor"],
        scan,
        f"anchor bigint, content bigint, spans {_SPANS_SCHEMA}",
    )
    spans_df = spans_df.select("anchor", "content", inline(reduce_spans(col("spans"))))
    if not variants.filter(needs_split).isEmpty():
        oversized_df = _fetch_segment_data(texts, variants.filter(needs_split), encode)
        oversized_df = materialize(
            oversized_df.select(
                struct("anchor", "content").alias("id"), "data", "copies"
            )
        )
        sub_bucket_spans = _locate_repeats(
            oversized_df, window, anchor_lengths[1:], bucket_size, reduce_spans
        )
        spans_df = spans_df.union(sub_bucket_spans.select("id.*", "start", "end"))

    matched_df = candidates.withColumnRenamed("start", "origin").join(
        spans_df, ["anchor", "content"]
    )
    occurrences = matched_df.withColumn(
        "turn", explode(sequence(lit(0), col("times") - 1))
    )
    offset = col("origin") + col("turn") * (col("length") - window + 1)
    return occurrences.select(
        "id", *((offset + col(bound)).alias(bound) for bound in ("start", "end"))
    )


@settled
def _filter_repeated_anchors(stretches: DataFrame) -> DataFrame:
    """Keep only segments whose anchor occurs more than once."""
    stretches = materialize(stretches)
    anchors = (
        stretches.groupBy("anchor")
        .agg(F.sum("copies").alias("total"))
        .filter(col("total") > 1)
    )
    return join_group_values(stretches, anchors.select("anchor"), ["anchor"])


def _fetch_segment_data(
    texts: DataFrame, segments: DataFrame, encode: _Encoding | None = None
) -> DataFrame:
    """Add a ``data`` column to ``segments`` with the bytes referenced by ``id``, ``start`` and ``length``."""
    segments_by_doc = segments.groupBy("id").agg(
        collect_list(struct(*segments.drop("id").columns)).alias("wanted")
    )
    candidate_df = BloomFilter(segments.select("id").distinct()).suspects(
        texts.select("id", "data"), col("id")
    )
    if encode:
        candidate_df = candidate_df.withColumn(
            "data", map_texts(encode, "binary", "data")
        )
    matched_df = candidate_df.join(segments_by_doc.hint("rebalance"), "id").select(
        "id", "data", inline("wanted")
    )
    return matched_df.withColumn("data", _slice_bytes(col("start"), col("length")))


def _scan_bucket(rows: list[tuple], window: int) -> Iterator[tuple]:
    """Return the longest repeat at each start offset, for each segment in the bucket that contains a repeat."""
    # Add duplicated segments twice so the scan detects them like any other repeat.
    entries = [
        (content_hash, data, anchor_offset)
        for _, content_hash, copies, data, anchor_offset in set(rows)
        for _ in range(min(copies, 2))
    ]
    longest_spans: dict[int, dict[int, int]] = defaultdict(dict)
    for left_length, length, members in bucket_groups(
        [entry[1:] for entry in entries], window
    ):
        for content_hash, _, anchor_offset in map(entries.__getitem__, members):
            # Child intervals are emitted before their parents, so the first repeat at an offset is the longest.
            longest_spans[content_hash].setdefault(
                anchor_offset - left_length, anchor_offset - left_length + length
            )
    return (
        (rows[0][0], content_hash, list(spans.items()))
        for content_hash, spans in longest_spans.items()
    )


def _scan_suffixes(rows: list[tuple], min_bytes: int) -> Iterator[tuple]:
    heads, variants, data, preceding, copies = zip(*rows)
    suffixes = [
        (data[i], preceding[i], i)
        for i in range(len(rows))
        for _ in range(min(copies[i], 2))
    ]
    for length, members in maximal_groups(suffixes, min_bytes):
        group_id = hashlib.sha256(data[members[0]][:length]).hexdigest()
        occurrences = sum(copies[i] for i in set(members))
        yield from (
            (heads[i], variants[i], group_id, length, occurrences) for i in set(members)
        )


def _bounding_span(spans: Column) -> Column:
    """Merge a segment's repeats into one span. They all contain its anchor, so they always overlap."""
    return array(
        struct(
            array_min(spans["start"]).alias("start"),
            array_max(spans["end"]).alias("end"),
        )
    )


def _merge_spans(fragments: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges into a sorted ``spans`` array per ``id``."""
    window_spec = Window.partitionBy("id").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fragments.withColumn("after_gap", col("start") > previous_max_end)
        .withColumn("run", count_if("after_gap").over(window_spec))
        .groupBy("id", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("id")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


@settled
def _repeated_spans(
    docs: DataFrame, min_bytes: int, min_words: int | None, bucket_size: int
) -> DataFrame:
    texts = _prepare_texts(docs)
    word_span_dfs = (
        []
        if min_words is None
        else [_repeated_word_spans(texts, min_words, bucket_size)]
    )
    return _merge_spans(
        union_by_name(
            [
                *word_span_dfs,
                _locate_repeats(
                    texts,
                    min_bytes,
                    _anchor_lengths(min_bytes),
                    bucket_size,
                    _bounding_span,
                ),
            ]
        )
    )


@settled
def _repeated_word_spans(
    texts: DataFrame, min_words: int, bucket_size: int
) -> DataFrame:
    """Return the byte ranges of repeated word sequences as ``id``, ``start`` and ``end``."""
    window = min_words * CODE_BYTES
    code_spans = materialize(
        _merge_spans(
            _locate_repeats(
                texts,
                window,
                _anchor_lengths(window),
                bucket_size,
                _bounding_span,
                word_codes,
            )
        )
    )
    matched_df = (
        BloomFilter(code_spans.select("id"))
        .suspects(texts, col("id"))
        .join(code_spans, "id")
    )
    return matched_df.select(
        "id",
        inline(
            map_texts(_code_spans_to_text_spans, _SPANS_SCHEMA, "data", col("spans"))
        ),
    )


def _code_spans_to_text_spans(
    texts: list[bytes], spans: list[list[dict]]
) -> Iterator[list[tuple[int, int]]]:
    """Convert word-code spans to text byte spans, excluding words whose code is only partially covered."""
    for (starts, ends), code_spans in zip(map(word_bounds, texts), spans):
        word_ranges = (
            (math.ceil(span["start"] / CODE_BYTES), span["end"] // CODE_BYTES)
            for span in code_spans
        )
        yield [
            (int(starts[first]), int(ends[stop - 1]))
            for first, stop in word_ranges
            if first < stop
        ]


def _with_spans(docs: DataFrame, spans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Attach span arrays to each input ``row``, returning Bloom filter candidates and definite non-matches."""
    bloom_filter = BloomFilter(spans.select("id"))
    rows = docs.select(struct("*").alias("row"), document_fingerprint().alias("id"))
    empty_cols = dict.fromkeys(spans.drop("id").columns, array().cast(_SPANS_SCHEMA))
    coalesced_cols = {name: coalesce(name, empty) for name, empty in empty_cols.items()}
    candidate_df = (
        bloom_filter.suspects(rows, col("id"))
        .join(spans, "id", "left")
        .withColumns(coalesced_cols)
    )
    return candidate_df, bloom_filter.strangers(rows, col("id")).withColumns(empty_cols)


def _parts_outside_spans(text: bytes, spans: list[dict]) -> list[bytes]:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    return [text[start:end] for start, end in zip(starts, ends)]


def _remove_spans_as_bytes(texts: list[bytes], spans: list[list[dict]]) -> list[bytes]:
    return [b"".join(parts) for parts in map(_parts_outside_spans, texts, spans)]


def _remove_spans_as_text(texts: list[bytes], spans: list[list[dict]]) -> list[str]:
    return [
        "".join(part.decode(errors="ignore") for part in parts)
        for parts in map(_parts_outside_spans, texts, spans)
    ]
