"""Detect license notices with an exact set-similarity join between text blocks and templates.

A block matches a template if it contains enough of the template's distinct words, which tolerates rewrapping,
reordering and minor edits. Words are sorted by ascending corpus frequency. Candidate pairs must share a word in
their prefixes (prefix filter), have enough words in total (length filter) and have enough words remaining after
the shared one (positional filter); see Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008). The exact overlap is computed only for these candidates.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.llm.columns import ascii_lower, extract_matches, text_or_empty
from careledger.llm.license_templates import (
    LICENSE_NAMES,
    LICENSE_TEMPLATES,
    LicenseTemplate,
)
from careledger.operators.joins import lookup_join
from careledger.runtime.scratch import materialize

CONTAINMENT_PERCENT = 90

# Stride in words. Blocks are two strides long, so any notice up to one stride long fits entirely within a block.
BLOCK_STRIDE = 64

# A word is a sequence of digits, lowercase ASCII letters and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_NOTICES_TYPE = "array<struct<start: long, label: string, containment: double>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    names: Mapping[str, str] = LICENSE_NAMES,
    min_percent: int = CONTAINMENT_PERCENT,
    stride: int = BLOCK_STRIDE,
) -> DataFrame:
    """Scan each row for licenses and return only ``doc_id``, ``n_words``, ``mentions``, ``notices`` and ``labels``.

    A mention is an exact phrase match for one of ``names``. A notice is a block containing at least ``min_percent``
    of a template's words, and includes its ``containment`` score. Both have a ``label`` and are sorted by ``start``,
    a zero-based word offset. ``labels`` combines the labels of all mentions and of each block's best match per
    template family. Ties go to the longer template, then to the label that sorts last.

    The full text is scanned with A-Z lowercased. Null and empty texts yield zero words and empty arrays. Rows are
    scanned independently, even with duplicate or null ids. Other columns are ignored. Empty input gives empty output.
    """
    template_words = [_tokenize(template.text) for template in templates]
    if (
        not 0 < min_percent <= 100
        or not templates
        or not all(0 < len(words) <= stride for words in template_words)
    ):
        raise ValueError(
            f"A scan needs a share of 1 to 100 percent and templates of 1 to {stride} words"
        )
    vocabulary = sorted({word for words in template_words for word in words})
    blocks_df = materialize(
        _split_into_blocks(docs, vocabulary, names, stride), "blocks"
    )

    # The collected result is bounded by the template vocabulary, since no other word can contribute to an overlap.
    word_counts = dict(
        blocks_df.select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    word_order = sorted(vocabulary, key=lambda word: word_counts.get(word, 0))
    matches_df = _containment_join(blocks_df, templates, word_order, min_percent)

    notice = F.struct("start", "label", "containment")
    rank_key = F.struct("containment", F.size("template"), "label")
    per_family_df = matches_df.groupBy("row", "start", "family").agg(
        F.collect_set(notice).alias("notices"), F.max(rank_key).label.alias("label")
    )
    per_row_df = per_family_df.groupBy("row").agg(
        F.sort_array(F.flatten(F.collect_list("notices"))).alias("notices"),
        F.collect_set("label").alias("labels"),
    )
    joined_df = blocks_df.filter("start = 0").join(per_row_df, "row", "left")
    labels = F.sort_array(
        F.array_union(F.col("mentions").label, F.coalesce("labels", F.array()))
    )
    notices = F.coalesce("notices", F.array().cast(_NOTICES_TYPE))
    return joined_df.select(
        "doc_id",
        "n_words",
        "mentions",
        notices.alias("notices"),
        labels.alias("labels"),
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _word_array(words: Sequence[str]) -> Column:
    return F.split(F.lit(" ".join(words)), " ")


def _split_into_blocks(
    docs: DataFrame, vocabulary: Sequence[str], names: Mapping[str, str], stride: int
) -> DataFrame:
    """Return the in-vocabulary words of each block. Every row has a block at offset 0, which stores its mentions."""
    words = extract_matches(ascii_lower(text_or_empty()), _WORD_PATTERN)
    tokenized_df = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", words.alias("all_words")
    )
    tokenized_df = tokenized_df.withColumn(
        "mentions", _find_mentions(F.col("all_words"), names)
    )
    start = F.explode(
        F.sequence(
            F.lit(0),
            F.greatest(F.size("all_words") - stride - 1, F.lit(0)),
            F.lit(stride),
        )
    )
    block = F.slice("all_words", F.col("start") + 1, 2 * stride)
    return tokenized_df.withColumn("start", start).select(
        "row",
        "doc_id",
        F.size("all_words").cast("long").alias("n_words"),
        F.when(F.col("start") == 0, F.col("mentions")).alias("mentions"),
        F.col("start").cast("long"),
        F.array_intersect(block, _word_array(vocabulary)).alias("words"),
    )


def _find_mentions(words: Column, names: Mapping[str, str]) -> Column:
    def find_phrase(phrase: list[str], label: str) -> Column:
        def matches_at(start: Column) -> Column:
            return reduce(
                and_,
                [
                    F.get(words, start + offset) == word
                    for offset, word in enumerate(phrase)
                ],
            )

        starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1), matches_at).cast(
            "array<long>"
        )
        mentions = F.transform(
            starts,
            lambda start: F.struct(start.alias("start"), F.lit(label).alias("label")),
        )
        return F.when(F.array_contains(words, phrase[0]), mentions).otherwise(empty)

    empty = F.array().cast("array<struct<start: long, label: string>>")
    return F.sort_array(
        F.concat(
            empty,
            *[find_phrase(_tokenize(phrase), label) for phrase, label in names.items()],
        )
    )


def _containment_join(
    blocks_df: DataFrame,
    templates: Sequence[LicenseTemplate],
    word_order: Sequence[str],
    min_percent: int,
) -> DataFrame:
    """Return one row per block-template pair that meets the containment threshold."""
    prefixes = []
    for label, family, text in templates:
        words = sorted(set(_tokenize(text)), key=word_order.index)
        required_overlap = -(-min_percent * len(words) // 100)
        entry = {
            "label": label,
            "family": family,
            "template": words,
            "needed": required_overlap,
        }
        prefixes += [
            {"word": word, **entry}
            for word in words[: len(words) - required_overlap + 1]
        ]
    index_df = blocks_df.sparkSession.createDataFrame(pa.Table.from_pylist(prefixes))
    min_overlap = min(entry["needed"] for entry in prefixes)

    indexed_words = _word_array(sorted({entry["word"] for entry in prefixes}))
    candidates_df = blocks_df.filter(
        (F.size("words") >= min_overlap) & F.arrays_overlap("words", indexed_words)
    )
    ranked_df = candidates_df.select(
        "row",
        "start",
        F.array_intersect(_word_array(word_order), "words").alias("words"),
    )
    prefix = F.slice("words", 1, F.size("words") - min_overlap + 1)
    probes_df = ranked_df.select("*", F.posexplode(prefix).alias("position", "word"))
    pairs_df = lookup_join(probes_df, index_df, ["word"], "inner", spread_by=["row"])

    pruned_df = pairs_df.filter(F.size("words") - F.col("position") >= F.col("needed"))
    overlap_df = pruned_df.withColumn("shared", F.array_intersect("template", "words"))
    matches_df = overlap_df.filter(
        (F.get("shared", 0) == F.col("word")) & (F.size("shared") >= F.col("needed"))
    )
    return matches_df.withColumn("containment", F.size("shared") / F.size("template"))
