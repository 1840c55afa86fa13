"""Production settings shared by the queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession

from tablewright.llm.curriculum import Curriculum, plan_curriculum, rotating_schedules
from tablewright.llm.packing import pack_documents
from tablewright.llm.tables import is_held_out, load_corpus_table
from tablewright.llm.tokenization import read_tokenizer
from tablewright.llm.toxicity import ToxicityModel, train_toxicity_model

# One in N documents is held out of each model's training set for evaluation.
LANGUAGE_MODEL_FOLDS = 10
TOXICITY_FOLDS = 5

N_SHARDS = 8

# Weights at the start, the middle and the end of training. Their means over time are 3, 1 and 2,
# and they always sum to 6.
SCHEDULES = ((4.5, 2.5, 2.5), (0.5, 0.5, 2.5), (1.0, 3.0, 1.0))
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

TOKENIZER = "byte_bpe_50k.json"
END_ID = 1
WINDOW = 2048

SURROGATE_KEY_SETTING = "spark.tablewright.surrogates.secret"
_DEMO_KEY = "demonstration key, known to everyone"


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret key for generating PII surrogates.

    Defaults to a public demo key, so set ``SURROGATE_KEY_SETTING`` for any real corpus.
    """
    return spark.conf.get(SURROGATE_KEY_SETTING, _DEMO_KEY)


def build_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train the classifier on ``docs`` with labels from ``data_dir``, excluding the held-out fold."""
    labels = load_corpus_table(docs.sparkSession, data_dir, "labels")
    return train_toxicity_model(docs, labels.filter(~is_held_out(TOXICITY_FOLDS)))


def plan_mix(docs: DataFrame) -> Curriculum:
    """Plan a curriculum, assigning sources decaying, late-peak and mid-peak schedules round-robin."""
    return plan_curriculum(
        docs, rotating_schedules(docs, SCHEDULES), MIX_BUDGET, MAX_EPOCHS
    )


def pack_windows(
    docs: DataFrame, order: Column | None = None, phase: Column | None = None
) -> DataFrame:
    """Pack ``docs`` into training windows that preserve source proportions, one row per piece."""
    return pack_documents(
        docs, read_tokenizer(TOKENIZER), END_ID, WINDOW, order=order, phase=phase
    )
