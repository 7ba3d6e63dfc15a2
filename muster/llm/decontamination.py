"""Find benchmark items in documents, missing no passage that reaches the similarity threshold.

1. Items and documents are fingerprinted at every word, in windows of one shingle. Edits can spoil every
   longer window of a passage that is still similar enough, but they must leave some shingles as they are.
2. A passage reaches the threshold only if it has that share of the item's weight in shingles. Adding up the
   weights of equal fingerprints so rules out most documents, and then most places in the others.
3. The item is compared exactly with the words at each place that remains.

Only built-in expressions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from muster.llm.corpus import select_texts_with_id, text_or_empty
from muster.llm.expressions import evaluate_once, let, safe_sequence
from muster.llm.runtime import shuffle_hash_join, materialize

_MIN_ITEM_WORDS = 5
_FINGERPRINT_BITS, _MAX_BLOCKS = 60, 4
MAX_BROADCAST_KEYS = 1_000_000


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{IsAlnum}++"), 0)


def _fingerprint(words: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(words), 64 - _FINGERPRINT_BITS).alias(
        "fingerprint"
    )


def item_fingerprints(items: DataFrame, shingle_words: int) -> DataFrame:
    """Per ``item`` and distinct shingle: its ``fingerprint``, ``width``, ``weight`` and the ``shifts`` it lies at.

    Each row also has the item's ``size`` in words and the ``item_weight`` of all its shingles.
    """
    size, shift = F.size("words"), F.col("shift")
    return (
        items.withColumns({"size": size, "width": F.least(size, F.lit(shingle_words))})
        .filter(size >= _MIN_ITEM_WORDS)
        .withColumn("shift", F.explode(safe_sequence(0, size - F.col("width"))))
        .groupBy(
            "item",
            "size",
            "width",
            F.slice("words", shift + 1, F.col("width")).alias("shingle"),
        )
        .agg(F.collect_list(shift).alias("shifts"))
        .select(
            "*",
            _fingerprint(F.col("shingle")),
            F.length(F.array_join("shingle", " ")).alias("weight"),
        )
        .withColumn("item_weight", F.sum("weight").over(Window.partitionBy("item")))
        .drop("shingle")
    )


def window_fingerprints(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """``doc_id``, ``position`` in words and ``fingerprint`` of every window of the texts with one of the widths."""
    width = F.col("width")
    position = F.col("position")
    return (
        texts.select("doc_id", evaluate_once(words=_tokenize(F.col("text"))))
        .withColumn("width", F.explode(F.lit(list(widths))))
        .withColumn("position", F.explode(safe_sequence(0, F.size("words") - width)))
        .select("doc_id", position, _fingerprint(F.slice("words", position + 1, width)))
    )


def join_within_hamming_radius(
    windows: DataFrame, item_windows: DataFrame, radius: int, max_broadcast_keys: int
) -> DataFrame:
    """``doc_id``, ``position`` and the item window's columns wherever two differ by at most ``radius`` bits.

    Such fingerprints differ by at most ``radius // blocks`` in one of their blocks, so indexing the items
    under all those variants misses none.
    """
    blocks = min(radius + 1, _MAX_BLOCKS)
    fingerprint = F.col("fingerprint")
    block_bits = _FINGERPRINT_BITS // blocks
    flips = [
        sum(1 << bit for bit in bits)
        for count in range(radius // blocks + 1)
        for bits in combinations(range(block_bits), count)
    ]
    parts = [
        F.shiftrightunsigned(fingerprint, at * block_bits).bitwiseAND(2**block_bits - 1)
        for at in range(blocks)
    ]
    keys = [part + (block << block_bits) for block, part in enumerate(parts)]
    key = (F.explode(F.array(*keys)) if blocks > 1 else keys[0]).alias("key")
    index = (
        item_windows.select("*", key)
        .withColumnRenamed("fingerprint", "wanted")
        .withColumn("flip", F.explode(F.lit(flips)))
        .withColumn("key", F.col("key").bitwiseXOR(F.col("flip")))
    )
    fits = item_windows.count() * blocks * len(flips) <= max_broadcast_keys
    return (
        windows.select("doc_id", "position", "fingerprint", key)
        .join(F.broadcast(index) if fits else index.hint("merge"), "key")
        .filter(F.bit_count(fingerprint.bitwiseXOR(F.col("wanted"))) <= radius)
        .drop("key", "flip", "fingerprint", "wanted")
    )


def _find_candidate_starts(shared: DataFrame, threshold: float) -> DataFrame:
    """Each ``start`` of a passage with enough of the ``shared`` shingles, and whether one is ``aligned`` there."""
    position = F.col("position")
    start = F.col("start")
    # A shingle that is repeated counts each time, so these sums are never too small.
    enough = F.col("shared") / F.col("item_weight") >= threshold
    return (
        shared.withColumn(
            "shared", F.sum("weight").over(Window.partitionBy("doc_id", "item"))
        )
        .filter(enough)
        .withColumn(
            "start",
            F.explode(F.sequence(position - F.col("size") + F.col("width"), position)),
        )
        .filter(start >= 0)
        .groupBy("doc_id", "item", "size", "item_weight", "start")
        .agg(
            F.sum("weight").alias("shared"),
            F.bool_or(F.array_contains("shifts", position - start)).alias("aligned"),
        )
        .filter(enough)
    )


def _build_shingles(words: Column, width: int) -> Column:
    def of(some: Column) -> Column:
        firsts = safe_sequence(1, F.greatest(F.size(some) - width + 1, F.lit(1)))
        return F.array_distinct(
            F.transform(
                firsts, lambda first: F.array_join(F.slice(some, first, width), " ")
            )
        )

    return let(words, of)


def _total_shingle_weight(shingles: Column) -> Column:
    """Shingles weigh as much as they are long, so that runs of short, common words count for less."""
    return F.aggregate(
        shingles,
        F.lit(0).cast("long"),
        lambda weight, shingle: weight + F.length(shingle),
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 3,
    threshold: float = 0.5,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Per document and item found in it: ``doc_id``, ``item_id``, ``similarity``, ``start_word`` and ``end_word``.

    Words are lower-cased runs of letters and digits. ``similarity`` is the weighted Jaccard similarity
    between the shingles of the item and of as many words of the document; it must reach ``threshold``,
    which is above 0. Fewer words count where the document is shorter, or ends within a copy of the item.
    The best place is reported, and of tied places the first. The index of the items is broadcast if it has
    at most ``max_broadcast_keys`` keys, and joined by a shuffle otherwise, with the same result.

    Null and empty texts match nothing, nor do items of under five words, which prove no leak. Documents
    without a ``doc_id`` take no part, and rows that share one are reported together. Items may have null
    or repeated ids. Other columns are ignored, and no rows on either side give no rows.
    """
    texts = select_texts_with_id(documents)
    distinct_items = benchmark.select(
        "item_id", _tokenize(text_or_empty()).alias("words")
    ).distinct()
    items = materialize(
        distinct_items.withColumn("item", F.monotonically_increasing_id())
    )
    item_windows = materialize(item_fingerprints(items, shingle_words))
    widths = [
        row.width for row in item_windows.select("width").distinct().collect()
    ] or [shingle_words]
    shared = join_within_hamming_radius(
        window_fingerprints(texts, widths), item_windows, 0, max_broadcast_keys
    )
    hits = _find_candidate_starts(shared, threshold)
    return _select_best_matches(texts, hits, items, shingle_words).filter(
        F.col("similarity") >= threshold
    )


def _select_best_matches(
    texts: DataFrame, hits: DataFrame, items: DataFrame, width: int
) -> DataFrame:
    """Compare each hit's words with its item, and keep the best per document and ``item_id``."""
    places = F.collect_list(F.struct("item", "start", "size", "aligned"))
    suspects = materialize(hits.groupBy("doc_id").agg(places.alias("hits")))

    def cut_out(words: Column) -> Column:
        return F.transform(
            "hits",
            lambda hit: hit.withField(
                "passage", F.slice(words, hit.start + 1, hit.size)
            ),
        )

    passages = shuffle_hash_join(texts, suspects, "doc_id").select(
        "doc_id", F.inline(let(_tokenize(F.col("text")), cut_out))
    )
    passages = passages.filter(
        (F.size("passage") == F.col("size")) | (F.col("start") == 0) | F.col("aligned")
    )
    wanted = items.select(
        "item", "item_id", _build_shingles(F.col("words"), width).alias("wanted")
    )
    compared = passages.join(wanted, "item").select(
        "*", evaluate_once(found=_build_shingles(F.col("passage"), width))
    )
    similarity = _total_shingle_weight(
        F.array_intersect("found", "wanted")
    ) / _total_shingle_weight(F.array_union("found", "wanted"))
    place = F.struct(
        (-similarity).alias("distance"),
        F.col("start"),
        (F.col("start") + F.size("passage")).alias("end"),
    )
    best = materialize(
        compared.groupBy("doc_id", "item_id").agg(F.min(place).alias("best"))
    )
    return best.selectExpr(
        "doc_id",
        "item_id",
        "-best.distance AS similarity",
        "best.start AS start_word",
        "best.end AS end_word",
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Per row with a ``doc_id``: ``contaminated``, the ``n_items`` found and their best ``similarity``, else 0.

    The options and the odd cases are those of `find_contamination`.
    """
    found = (
        find_contamination(documents, benchmark, **options)
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_items"), F.max("similarity").alias("similarity"))
    )
    flagged = (
        select_texts_with_id(documents)
        .select("doc_id")
        .join(found, "doc_id", "left")
        .fillna(0)
    )
    return flagged.select(
        "doc_id", (F.col("n_items") > 0).alias("contaminated"), "n_items", "similarity"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """The rows with a ``doc_id``, with all their columns, in which `find_contamination` finds no item."""
    found = (
        find_contamination(documents, benchmark, **options).select("doc_id").distinct()
    )
    return shuffle_hash_join(
        documents.filter(F.col("doc_id").isNotNull()), found, "doc_id", "left_anti"
    ).select(documents["*"])
