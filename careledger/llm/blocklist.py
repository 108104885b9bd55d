"""Learn the blocklist for the toxicity quality rule from labelled documents in any language."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careledger.llm.columns import text_or_empty
from careledger.llm.signals import extract_alpha_tokens
from careledger.operators.components import connected_components
from careledger.operators.joins import lookup_join
from careledger.runtime.folders import TemporaryFolder
from careledger.runtime.scratch import materialize, create_scratch_folder

SAMPLE_LABELS = 20_000

# Texts are near-duplicates if at least this fraction of their MinHash values match. The threshold is looser than
# the one for near-dedup, because a false match here only lowers a word's count by one and never drops a document.
SHINGLE_WORDS = 3
BANDS, BAND_ROWS = 32, 2
MIN_SIGNATURE_SIMILARITY = 0.5

# Minimum toxic document frequency and minimum toxic-to-clean ratio for a word to be a candidate.
MIN_TOXIC_TEXTS = 3
MIN_ODDS = 4

# Maximum relative frequency of a blocklisted word among the words of clean texts.
CLEAN_SHARE = 0.001

# Approximate upper bound on the probability that a benign word is as skewed towards toxic texts as a blocklisted one.
MAX_P_VALUE = 0.01

# Sentinel word appended to every text, so its document frequency is the total number of texts per class.
_ANY_WORD = ""


def learn_blocklist(
    docs: DataFrame,
    labels: DataFrame,
    sample_labels: int = SAMPLE_LABELS,
    max_words: int | None = None,
) -> list[str]:
    """Return the words associated with documents marked toxic in ``labels`` (``doc_id``, ``toxic``).

    The list is fitted on the full text of at most ``sample_labels`` labelled ids, sampled by hash. Each cluster of
    exact and near-duplicates counts as one text per label, so duplication cannot make a benign word a candidate.
    Words are scored independently and sorted by descending odds, then by code point. Set ``max_words`` to return
    only the top results.

    Null ids and null labels are ignored, and an id with both labels is toxic. Null and empty texts have no words.
    Other columns are ignored. The list is empty unless both classes have examples.
    """
    sample_df = F.broadcast(_sample_labels(labels, sample_labels))
    texts_df = (
        docs.select("doc_id", "text")
        .join(sample_df, "doc_id")
        .select("text", "toxic")
        .distinct()
    )
    node_id = F.xxhash64("text", "toxic").alias("node")
    tokenized_df = texts_df.select(
        node_id, "toxic", extract_alpha_tokens(text_or_empty()).alias("words")
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    with create_scratch_folder(docs.sparkSession, "blocklist") as scratch:
        examples = materialize(tokenized_df, "examples", scratch)
        counts_df = materialize(
            _count_document_frequencies(
                examples, _cluster_near_duplicates(examples, scratch)
            ),
            "counts",
            scratch,
        )
        words_df = counts_df.filter(F.col("word") != _ANY_WORD)
        toxic_words, clean_words = words_df.agg(F.sum(toxic), F.sum(clean)).first()
        if not (toxic_words and clean_words):
            return []
        _, toxic_texts, clean_texts = counts_df.filter(
            F.col("word") == _ANY_WORD
        ).first()
        flagged = words_df.filter(
            _is_toxic_word(toxic_words, clean_words, toxic_texts, clean_texts)
        ).collect()
    return [
        row.word
        for row in sorted(
            flagged, key=lambda row: (-row.toxic / (row.clean + 1), row.word)
        )
    ][:max_words]


def _is_toxic_word(
    toxic_words: int, clean_words: int, toxic_texts: int, clean_texts: int
) -> Column:
    """Build the blocklist predicate on a word's ``toxic`` and ``clean`` counts, given the totals for each class."""
    toxic, clean = F.col("toxic"), F.col("clean")
    # Document frequency undercounts common words, so estimate term frequency with a Poisson model.
    toxic_tf = -toxic_texts * F.log1p(-toxic / (toxic_texts + 1))
    clean_tf = -clean_texts * F.log1p(-clean / (clean_texts + 1))

    def log_likelihood_term(observed: Column, total_words: int) -> Column:
        expected = (toxic_tf + clean_tf) * (total_words / (toxic_words + clean_words))
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)

    is_candidate = (
        (toxic >= MIN_TOXIC_TEXTS)
        & (toxic >= MIN_ODDS * clean)
        & (toxic / toxic_words > clean / clean_words)
    )
    # Use add-one smoothing, since a word absent from the sample may still occur in other clean texts.
    is_rare_in_clean = clean + 1 <= CLEAN_SHARE * clean_words
    # Chernoff bound. When many labels are toxic, a rare benign word can easily occur only in toxic texts by chance.
    p_value = F.exp(
        -log_likelihood_term(toxic_tf, toxic_words)
        - log_likelihood_term(clean_tf, clean_words)
    )
    return is_candidate & is_rare_in_clean & (p_value <= MAX_P_VALUE)


def _count_document_frequencies(examples: DataFrame, clusters: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` texts containing each ``word``, counting each cluster once per label."""
    df = examples.join(clusters, "node", "left")
    word = F.explode(F.array_append(F.array_distinct("words"), _ANY_WORD)).alias("word")
    unique_df = df.filter(F.isnull("component")).select("toxic", word)
    deduped_df = (
        df.filter(F.isnotnull("component"))
        .select("component", "toxic", word)
        .distinct()
        .drop("component")
    )
    toxic = F.col("toxic")
    return (
        unique_df.union(deduped_df)
        .groupBy("word")
        .agg(F.count_if(toxic).alias("toxic"), F.count_if(~toxic).alias("clean"))
    )


def _cluster_near_duplicates(
    examples: DataFrame, scratch: TemporaryFolder
) -> DataFrame:
    """Cluster near-duplicates with MinHash LSH and return the ``component`` of each matched ``node``.

    Each node is compared with the smallest node id in each of its buckets. Estimated similarity is sufficient for
    word counts, and unlike ``label_near_duplicates`` this needs no Python on the executors.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - SHINGLE_WORDS, F.lit(0)))
    shingles = F.transform(
        starts,
        lambda pos: F.xxhash64(
            *[F.get("words", pos + i) for i in range(SHINGLE_WORDS)]
        ),
    )
    minhashes = F.array(
        *[F.min(F.hash(F.lit(seed), "shingle")) for seed in range(BANDS * BAND_ROWS)]
    )
    minhash_df = (
        examples.select("node", F.explode(shingles).alias("shingle"))
        .groupBy("node")
        .agg(minhashes.alias("minima"))
    )
    signatures_df = materialize(minhash_df, "signatures", scratch)

    bands = F.sequence(F.lit(0), F.lit(BANDS - 1))
    buckets = F.transform(
        bands,
        lambda band: F.xxhash64(
            band, F.slice("minima", band * BAND_ROWS + 1, BAND_ROWS)
        ),
    )
    buckets_df = signatures_df.select("node", F.explode(buckets).alias("bucket"))
    candidates_df = buckets_df.select(
        "node", F.min("node").over(Window.partitionBy("bucket")).alias("head")
    )
    pairs_df = materialize(
        candidates_df.filter("node != head").distinct(), "pairs", scratch
    )
    joined_df = lookup_join(
        pairs_df, signatures_df.toDF("head", "head_minima"), ["head"], "inner", ["node"]
    )
    match_count = F.size(
        F.array_remove(
            F.zip_with("minima", "head_minima", lambda left, right: left == right),
            False,
        )
    )
    edges_df = joined_df.join(signatures_df, "node").filter(
        match_count >= MIN_SIGNATURE_SIMILARITY * BANDS * BAND_ROWS
    )
    return connected_components(edges_df.select("node", "head"))


def _sample_labels(labels: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` ids with one label each. Filtering at the scan shuffles only about that many."""
    valid_df = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(valid_df.count(), 1)))
    sample_df = (
        valid_df.filter(hash_bucket < sample_size)
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    return sample_df.orderBy(hash_bucket, "doc_id").limit(sample_size)
