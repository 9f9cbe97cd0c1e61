"""Custom ``pyspark.ml`` stages, persistable with ``PipelineModel.save``.

* ``PostTerms``: clean, tokenize, drop stop words and form n-grams with SQL
  expressions (JVM-side, no Python UDF).
* ``TopTermsVectorizer``: fits the vocabularies of several columns in one
  shuffle with a fixed tie-break and returns stock ``CountVectorizerModel``s.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.functions import text as T
from postsift.operators.vocabulary import collect_vocabularies, fit_vocabulary


class PostTerms(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Text (or an array of tags) to a term list, optionally as n-grams.

    ``cleaning`` is ``lower_first``, ``strip_first`` or ``none``. With ``none``
    the input is already an array and only NULL elements are dropped.
    """

    cleaning = Param(Params._dummy(), "cleaning", "lower_first, strip_first or none",
                     typeConverter=TypeConverters.toString)
    n = Param(Params._dummy(), "n", "n-gram order; 1 keeps single terms", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, cleaning="lower_first", n=1):
        super().__init__()
        self._setDefault(cleaning="lower_first", n=1)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        src = F.col(self.getInputCol())
        mode = self.getOrDefault(self.cleaning)
        arr = T.non_null_elements(src) if mode == "none" else T.terms(src, mode)
        if mode == "none":
            arr = F.coalesce(arr, F.array().cast("array<string>"))
        n = self.getOrDefault(self.n)
        return dataset.withColumn(self.getOutputCol(), T.ngrams(arr, n) if n > 1 else arr)


class TopTermsVectorizer(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Count vectors over the most frequent terms of each input column."""

    vocabSizes = Param(Params._dummy(), "vocabSizes", "vocabulary size per column",
                       typeConverter=TypeConverters.toListInt)
    minDF = Param(Params._dummy(), "minDF", "minimum number of rows holding a term",
                  typeConverter=TypeConverters.toInt)
    minTF = Param(Params._dummy(), "minTF", "minimum count of a term within a row",
                  typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, vocabSizes=None, minDF=2, minTF=1.0):
        super().__init__()
        self._setDefault(minDF=2, minTF=1.0)
        self._set(**self._input_kwargs)

    def vocabulary_table(self, dataset: DataFrame) -> DataFrame:
        cols = self.getInputCols()
        sizes = dict(zip(cols, self.getOrDefault(self.vocabSizes)))
        return fit_vocabulary(dataset, {c: c for c in cols}, sizes, self.getOrDefault(self.minDF))

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        cols = self.getInputCols()
        vocabularies = collect_vocabularies(self.vocabulary_table(dataset), cols)
        spark = dataset.sparkSession
        models = [vocabulary_model(spark, vocabularies[c], c, o, self.getOrDefault(self.minTF))
                  for c, o in zip(cols, self.getOutputCols())]
        return PipelineModel(models)


def vocabulary_model(spark: SparkSession, vocabulary: list[str], input_col: str, output_col: str,
                     min_tf: float = 1.0) -> CountVectorizerModel:
    """A stock count model over a fixed vocabulary; an empty one yields zero-width vectors."""
    if vocabulary:
        return CountVectorizerModel.from_vocabulary(vocabulary, inputCol=input_col, outputCol=output_col,
                                                    minTF=min_tf)
    # from_vocabulary rejects an empty list, but a stock fit on no terms gives a zero-width model.
    empty = spark.createDataFrame([([],)], f"{input_col} array<string>")
    return CountVectorizer(inputCol=input_col, outputCol=output_col, minTF=min_tf).fit(empty)
