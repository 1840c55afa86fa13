"""Five-stage pipeline that turns raw documents into packed training windows.

Each stage takes the Spark session, the previous stage's output and the data directory. Its output
is checkpointed to Parquet and read back, so a failure loses at most one stage of work.

Handling of null, empty and very long texts, null ids and sources, duplicate rows and empty tables
follows each stage's underlying operators. Columns outside the ``documents`` schema are dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    floor,
    input_file_block_start,
    input_file_name,
    length,
    monotonically_increasing_id,
    regexp_extract,
    size,
    struct,
    when,
    zeroifnull,
)

from tablewright.llm import recipe
from tablewright.llm.near_duplicates import MinHashDedup
from tablewright.llm.pii import replace_personal_data
from tablewright.llm.tables import load_corpus_table
from tablewright.plans.workspace import store

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Maximum number of phases used to track the curriculum's changing source mix during packing.
PACKING_PHASES = 16


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on ``labels``. Keep null and empty texts."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return recipe.build_toxicity_model(docs, sf_dir).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Null and blank texts are not deduplicated."""
    return MinHashDedup().drop_duplicates(docs.select(*DOCUMENT_COLUMNS))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars`` for changed texts. Keep all rows."""
    replaced = replace_personal_data(
        docs.select(*DOCUMENT_COLUMNS), recipe.get_surrogate_key(spark)
    )
    n_chars = when(size("pii") > 0, length("text")).otherwise(col("n_chars"))
    return replaced.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, one row per use. Texts with no words are excluded."""
    mix = recipe.plan_mix(docs.select(*DOCUMENT_COLUMNS))
    return mix.in_training_order().select(*DOCUMENT_COLUMNS)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into training-window segments with their token ids.

    Training order is the row order in the previous stage's numbered part files. That order is
    preserved within each source, and each phase (a range of files) is packed with its own source
    mix, so the windows follow the curriculum. Any other input is packed as a single phase.
    """
    file_number = regexp_extract(input_file_name(), r"/part-(\d+)[^/]*$", 1).try_cast(
        "int"
    )
    indexed_docs = docs.select(
        *DOCUMENT_COLUMNS,
        zeroifnull(file_number).alias("file"),
        input_file_block_start().alias("block"),
        monotonically_increasing_id().alias("row"),
    )
    n_files = (indexed_docs.agg(F.max("file")).first()[0] or 0) + 1
    phase = floor(col("file") * PACKING_PHASES / n_files)
    segments = recipe.pack_windows(indexed_docs, struct("file", "block", "row"), phase)
    return segments.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("pii", pseudonymise),
    ("mixing", mix_sources),
    ("packing", pack_windows),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
