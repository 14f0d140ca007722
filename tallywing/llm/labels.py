"""Training data helpers for the classifiers: fold assignment, label cleaning and sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, pmod, xxhash64

_SAMPLE_KEY_RANGE = 1 << 62


def assign_fold(num_folds: int) -> Column:
    """Return a document's fold for held-out evaluation, reproducible across runs and tools."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one `label` (0 or 1) per `doc_id`. Nulls are dropped and conflicts resolve to 1."""
    label = (col(label_col).cast("int") != 0).cast("int")
    valid_labels = labels.select(
        col("doc_id").cast("long"), label.alias("label")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def draw_sample(df: DataFrame, row_count: int, sample_size: int) -> DataFrame:
    """Deterministically sample `sample_size` of the `row_count` rows, ordered by `doc_id` hash.

    Rows with high hashes are filtered out first, so only about twice `sample_size` are sorted.
    """
    sample_key = pmod(xxhash64("doc_id"), lit(_SAMPLE_KEY_RANGE))
    is_candidate = sample_key / _SAMPLE_KEY_RANGE * row_count <= 2 * sample_size + 100
    return df.filter(is_candidate).orderBy(sample_key, "doc_id").limit(sample_size)
