"""Tests for blocklist learning, using handcrafted cases and held-out labels. The abusive words here are made up."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from careledger.llm import quality
from careledger.llm.blocklist import learn_blocklist
from careledger.llm.tables import read_documents, read_labels
from tests.conftest import sample_dir
from tests.llm.corpus import (
    documents,
    make_df,
    make_text,
    is_jvm_only,
    with_conflicting_columns,
)

CLEAN = [make_text(seed, 500) + " the" for seed in range(10)]
TOXIC = [f"{make_text(-seed, 30)} the Grök, the wuxx!" for seed in range(1, 6)]


def make_labels(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def labelled(spark, clean, toxic):
    docs = documents(spark, enumerate([*clean, *toxic]))
    return docs, make_labels(spark, enumerate([0] * len(clean) + [1] * len(toxic)))


def test_learned_blocklist_rejects_unlabelled_documents(spark):
    docs, labels = labelled(spark, CLEAN, TOXIC)
    texts = [
        f"{make_text('new', 40)} {suffix}"
        for suffix in ("GRÖK wuxx", "grök, idiot", "grök", "the gröks wuxxed")
    ]
    result_df = quality.apply_cascade(
        documents(spark, enumerate(texts)), quality.build_quality_rules(docs, labels)
    )
    assert [row.rejected_by for row in result_df.collect()] == [
        "abusive",
        "abusive",
        None,
        None,
    ]


def test_respects_blocklist_and_sample_size_limits(spark):
    docs, labels = labelled(spark, CLEAN, TOXIC)
    assert learn_blocklist(docs, labels, max_words=1) == ["grök"]
    assert learn_blocklist(docs, labels, sample_labels=2) == []


def test_duplicate_toxic_texts_do_not_inflate_blocklist(spark):
    assert learn_blocklist(*labelled(spark, CLEAN, TOXIC + TOXIC[:1] * 50)) == [
        "grök",
        "wuxx",
    ]
    near_duplicates = [f"{TOXIC[0]} {i}" for i in range(50)]
    blocklist = learn_blocklist(*labelled(spark, CLEAN, TOXIC + near_duplicates))
    assert blocklist[:2] == ["grök", "wuxx"] and len(blocklist) <= 5


def test_large_near_duplicate_cluster_does_not_displace_other_insults(spark):
    words = f"{make_text('copied', 80)} zorg".split()
    near_duplicates = [
        [*words[: i % 80], make_text(f"edit {i}", 1), *words[i % 80 + 1 :]]
        for i in range(300)
    ]
    distinct_texts = [f"{make_text(seed, 30)} zorg" for seed in ("one", "two")]
    toxic = [*TOXIC, *distinct_texts, *map(" ".join, near_duplicates)]
    assert learn_blocklist(*labelled(spark, CLEAN, toxic)) == ["grök", "wuxx", "zorg"]


def test_learns_every_insult_in_large_vocabulary(spark):
    insults = sorted({f"x{word}" for word in make_text("insults", 1200).split()})
    toxic = [
        " ".join(random.Random(seed).sample(insults, len(insults))) for seed in range(5)
    ]
    assert (
        len(insults) > 1000
        and learn_blocklist(*labelled(spark, CLEAN, toxic)) == insults
    )


def test_excludes_rare_benign_words_when_most_labels_are_toxic(spark):
    toxic = [
        f"{make_text(-i, 200)} {make_text(f'shared {i // 3}', 5)} grök"
        for i in range(1, 61)
    ]
    assert learn_blocklist(*labelled(spark, CLEAN, toxic)) == ["grök"]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs, labels = labelled(
        spark, [*CLEAN, None, "", "la " * 100_000], [*TOXIC[:2], None]
    )
    docs = docs.union(
        documents(spark, [(None, "zorg"), (98, "zorg a"), (99, TOXIC[2])])
    )
    labels = labels.union(
        make_labels(spark, [(None, 1), (98, None), (99, 0), (99, 1), (1000, 1)])
    )
    conflicting_dfs = with_conflicting_columns(
        docs, "toxic", "word"
    ), with_conflicting_columns(labels, "text", "clean")
    assert learn_blocklist(*conflicting_dfs) == ["grök", "wuxx"]


def test_blocklist_is_empty_unless_both_classes_are_present(spark, tmp_path):
    for clean, toxic in ((CLEAN, []), ([], TOXIC), ([], [])):
        assert learn_blocklist(*labelled(spark, clean, toxic)) == []
    assert (
        quality.build_quality_rules(
            documents(spark, []), read_labels(spark, str(tmp_path))
        )
        == quality.DEFAULT_RULES
    )


def test_rejects_toxic_and_keeps_clean_held_out_documents(spark):
    docs = read_documents(spark, sample_dir("sf0.1"))
    labels = read_labels(spark, sample_dir("sf0.1"))
    is_held_out = F.col("doc_id") % 4 == 0
    rule = quality.abusive(learn_blocklist(docs, labels.filter(~is_held_out)))
    result_df = quality.apply_cascade(
        docs.join(labels.filter(is_held_out), "doc_id"), [rule]
    )
    keep_rates = dict(
        result_df.groupBy("toxic").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] <= 0.15 and keep_rates[0] >= 0.995 and is_jvm_only(result_df)
