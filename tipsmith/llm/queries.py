"""Queries that run each corpus operator on a full input table with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    replace,
    sha2,
    size,
    transform,
    when,
)

from tipsmith.llm import (
    decontamination,
    disclosure,
    identifiers,
    infilling,
    katz,
    license_scan,
    line_dedup,
    manifest,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    sanitizing,
    sharding,
    url_filter,
)
from tipsmith.llm.license_notices import NOTICES
from tipsmith.llm.tables import join_with_auto_broadcast, filter_by_doc_ids, store
from tipsmith.llm.text import text_or_empty
from tipsmith.sources.inputs import create_local_df, read_table

SHARD_TREE = sharding.ShardTree.even(regions=2, racks=4, shards=5)
RECORD_OVERHEAD_BYTES = 16
COMMITTED_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
# Hostname keywords that indicate unwanted sites, including their common variants.
SPAM_CATEGORIES = {
    "gambling": "bet bets betting bookie bookies casino casinos gamble gambling jackpot jackpots "
    "blackjack lotto poker roulette slots sportsbook sportsbooks",
    "adult": "adult camgirl camgirls erotic erotica escort escorts hentai nsfw nude nudes porn "
    "porno pornography sexcam sexcams xxx",
    "pills": "cialis levitra pill pills steroid steroids tramadol viagra xanax",
    "ads and trackers": "ads adserver adservers adservice adservices adtrack advert adverts "
    "adware clicktrack popunder popunders tracker trackers tracking",
    "spam": "linkfarm linkfarms malware phish phishing scam scams spam spammer spammers spamming",
    "piracy": "crackz keygen keygens warez",
}
SPAM_WORDS = tuple(word for words in SPAM_CATEGORIES.values() for word in words.split())


def filter_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents that are labeled high quality and not labeled toxic."""
    is_trusted = (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    return filter_by_doc_ids(docs, labels.filter(is_trusted))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    trusted_docs = filter_trusted_documents(docs, read_table(spark, data_dir, "labels"))
    model = quality_rules.fit_likelihood_ratio(trusted_docs, docs)
    return quality_rules.apply_quality_rules(docs, model).drop("text")


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 40 shards, and its shard after adding a 41st."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    resharded_df = sharding.assign_shards(docs, SHARD_TREE.grown()).withColumnRenamed(
        "shard", "grown_shard"
    )
    assigned_df = sharding.assign_slots(
        sharding.assign_shards(resharded_df, SHARD_TREE)
    )
    return assigned_df.select(
        *docs.columns, "shard", "slot", "grown_shard", "region", "rack"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component."""
    components_df = near_duplicates.find_near_duplicates(
        read_table(spark, data_dir, "documents")
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return components_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return line_dedup.dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words overlap the benchmark, and which items match."""
    index = decontamination.build_index(read_table(spark, data_dir, "documents"))
    matches = decontamination.find_matches(
        index, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.compute_contamination(index, matches).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def compute_piece_placements(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    tokenization = packing.Tokenization.from_file(TOKENIZER_FILE, word_by_word=True)
    return packing.pack_documents(docs, tokenization).placed(
        crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens."""
    return compute_piece_placements(read_table(spark, data_dir, "documents"))


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license notices detected in each document and their positions."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"), NOTICES)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality. A third are held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    features_df = quality_classifier.with_features(docs).drop("text")
    features_df = store(features_df.withColumn("held_out", _fold(3).eqNullSafe(1)))
    positive_labels = read_table(spark, data_dir, "labels").filter(col("quality") == 1)
    trusted_ids = store(
        positive_labels.select("doc_id", lit(True).alias("trusted")).distinct()
    )
    train_df = join_with_auto_broadcast(
        features_df.filter(~col("held_out")), trusted_ids, ["doc_id"], "left"
    )
    model = quality_classifier.fit_classifier(store(train_df.hint("rebalance")))
    return quality_classifier.classify(features_df, model)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to the spam keyword blocklist."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    rule_lists = [rules, url_filter.build_keyword_blocklist(pages, SPAM_WORDS)]
    verdicts_df = url_filter.filter_urls(
        pages, [url_filter.build_index(entries) for entries in rule_lists]
    )
    rule, blocked_host = (when(col("list") == i, col("rule")) for i in range(2))
    return verdicts_df.select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        "verdict",
        blocked_host.alias("blocked_host"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 90% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    model, scores = katz.fit_and_score(docs, ~_fold(10).eqNullSafe(0))
    return scores.select(
        "doc_id",
        (~col("trained")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.discounts.words.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind and its spans, including disclosing terms."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return concat_ws(",", entries)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return sanitizing.sanitize(docs, disclosure.learn_disclosures(docs)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in identifiers.IDENTIFIER_KINDS
        ),
        sha2(format_spans(filter_spans(*identifiers.IDENTIFIER_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split and digests of its output and restored text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    restored_text = infilling.restore_original_text(col("output"), col("form"))
    return infilling.fill_in_middle(infilling.index_boundaries(docs)).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(restored_text, 256).alias("restored_sha256"),
    )


def manifest_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's manifest entry and whether its inclusion proof verifies.

    To simulate tampering, half of the documents have their line breaks removed before verification.
    """
    *metadata_fields, text_field = COMMITTED_FIELDS
    text_to_verify = when(_fold(2) == 0, replace(text_field, lit("\n"))).otherwise(
        col(text_field)
    )
    leaves = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        manifest.leaf_digest(COMMITTED_FIELDS).alias("leaf"),
        manifest.leaf_digest([*metadata_fields, text_to_verify]).alias("presented"),
    )
    computed_root = manifest.compute_root_from_proof(
        col("presented"), col("proof")
    ).alias("folded_root")
    proof_digest = manifest.proof_digest(col("proof")).alias("proof_sha256")
    return (
        manifest.build_manifest(leaves)
        .rows.select("doc_id", "leaf", "subroot", "root", proof_digest, computed_root)
        .withColumn("verified", col("folded_root") == col("root"))
    )


def _fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
