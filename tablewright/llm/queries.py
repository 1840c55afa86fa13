"""Queries that run each operator on the full tables in a data directory and summarise the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    get,
    lit,
    octet_length,
    size,
    sort_array,
)

from tablewright.llm import recipe
from tablewright.llm.language_model import train_language_model
from tablewright.llm.licenses import scan_licenses
from tablewright.llm.near_duplicates import MinHashDedup
from tablewright.llm.pii import replace_personal_data
from tablewright.llm.projection_forest import ProjectionForest
from tablewright.llm.sharding import assign_shards
from tablewright.llm.tables import is_held_out, load_corpus_table


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with an n-gram model of the corpus and with its unigram base model."""
    docs = load_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(recipe.LANGUAGE_MODEL_FOLDS)
    model = train_language_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and the word that contributes most to it."""
    docs = load_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(recipe.TOXICITY_FOLDS).alias("held_out")
    scored = recipe.build_toxicity_model(docs, data_dir).score(docs)
    return scored.select("doc_id", held_out, "score", "predicted", "evidence")


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the canonical record."""
    return MinHashDedup().components(load_corpus_table(spark, data_dir, "documents"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's longest licence match (null if none) and all detected licences."""
    scanned = scan_licenses(load_corpus_table(spark, data_dir, "documents"))
    top_match = get("licenses", 0)
    return scanned.select(
        "doc_id",
        *(
            top_match[field].alias(field)
            for field in ("license", "dice", "first_sentence", "last_sentence")
        ),
        size("licenses").alias("n_findings"),
        array_join(sort_array(array_distinct("licenses.license")), " ").alias(
            "all_licenses"
        ),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training windows and its token id checksum."""
    pieces = recipe.pack_windows(load_corpus_table(spark, data_dir, "documents"))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with PII replaced by surrogates, plus the replacement count and PII kinds."""
    docs = load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, recipe.get_surrogate_key(spark)).select(
        "doc_id",
        "text",
        size("pii").alias("n_replaced"),
        array_join(sort_array(array_distinct("pii.kind")), " ").alias("kinds"),
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and positions in the mix, ordered by first use."""
    mix = recipe.plan_mix(load_corpus_table(spark, data_dir, "documents"))
    return mix.placements.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * size("positions")).alias("taken"),
        "source",
        get("positions", 0).alias("first_position"),
        array_max("positions").alias("last_position"),
    ).orderBy(asc_nulls_last("first_position"), "doc_id")


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with the size and checksum of its text.

    ``size`` is the text's byte length plus one for a separator. ``law`` records that shards are
    balanced by row count. ``grown_shard`` is null because adding a shard reassigns all rows.
    """
    sharded = assign_shards(
        load_corpus_table(spark, data_dir, "documents"), recipe.N_SHARDS
    )
    text = coalesce("text", lit(""))
    return sharded.select(
        "doc_id",
        (octet_length(text).cast("bigint") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its cluster and whether it is canonical."""
    return ProjectionForest().components(
        load_corpus_table(spark, data_dir, "embeddings")
    )
