"""Text embeddings by feature hashing (Weinberger et al., 2009).

The Unicode words of a lower-cased text are hashed into ``width`` buckets,
counted, and the counts scaled to length 1.  The vectors measure which words
texts share, not what they mean, and need no model files.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDTH = 384
WORD = r"(?U)\w+"


def embed(df: DataFrame, word_col: str = "word", width: int = WIDTH) -> DataFrame:
    """Add ``features``, an array of ``width`` floats; text without words, or null, gives zeros."""
    words = F.regexp_extract_all(F.lower(F.coalesce(word_col, F.lit(""))), F.lit(WORD), F.lit(0))
    counted = HashingTF(numFeatures=width, inputCol="_words", outputCol="_counts").transform(df.withColumn("_words", words))
    scaled = Normalizer(inputCol="_counts", outputCol="_scaled").transform(counted)
    return scaled.withColumn("features", vector_to_array("_scaled", "float32")).drop("_words", "_counts", "_scaled")
