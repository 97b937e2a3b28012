"""Feature engineering helpers shared by the models."""

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_BUCKETS = 1 << 14


def prefix_tokens(prefix: str, values: Column) -> Column:
    """Convert an array of values to tokens namespaced by feature, such as `service=dialysis`."""
    return F.transform(values, lambda value: F.concat_ws("=", F.lit(prefix), value))


def with_features(df: DataFrame, numeric_columns: Sequence[str] = ()) -> DataFrame:
    """Add a `features` vector of hashed binary `tokens` indicators followed by `numeric_columns`.

    Feature hashing includes every token, however rare, without building a vocabulary.
    """
    hashing_tf = HashingTF(numFeatures=_HASH_BUCKETS, binary=True, inputCol="tokens")
    if not numeric_columns:
        return hashing_tf.setOutputCol("features").transform(df)
    assembler = VectorAssembler(
        inputCols=["indicators", *numeric_columns], outputCol="features"
    )
    assembled = assembler.transform(hashing_tf.setOutputCol("indicators").transform(df))
    # Clear the assembler's per-feature column metadata to avoid sending it to every task.
    return assembled.drop("indicators").withMetadata("features", {})
