"""Reading the corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.session import new_run_dir

FILTER_WORDS = 1 << 21


def limit_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of 4 MB. Those of up to 64 MB, the default, take several times as much in every task."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, so that later steps don't compute it again."""
    return Steps().put(df, name)


class Steps:
    """The tables of a loop on shared storage, where each new one replaces the last of its name."""

    def __init__(self):
        self._paths: dict[str, str] = {}

    def put(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and read it back. The table of the last step must not be needed any more."""
        spark = df.sparkSession
        path = new_run_dir(spark, name)
        df.write.parquet(path)
        if name in self._paths:
            old = spark._jvm.org.apache.hadoop.fs.Path(self._paths[name])
            old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)
        self._paths[name] = path
        return spark.read.schema(df.schema).parquet(path)


def split(rows: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose 64-bit ``key`` may be among ``keys``, and those whose key isn't, told apart without moving any row.

    The only column of ``keys`` becomes a Bloom filter with 16 bits a key. It has at most ``FILTER_WORDS`` words,
    which bounds what is broadcast; with more keys, more of the other rows come with the first ones.
    """
    words = max(1, min(FILTER_WORDS, keys.count() // 4))

    def spot(column: str) -> list:
        hashed = F.xxhash64(F.lit(16), column)
        return [F.pmod(hashed, F.lit(words)).alias("_word"), F.pmod(F.shiftright(hashed, 32), F.lit(64)).cast("int").alias("_bit")]

    bits = keys.select(*spot(keys.columns[0])).groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    marked = rows.select("*", *spot(key)).join(F.broadcast(bits), "_word", "left")
    among = F.coalesce(F.expr("shiftright(_bits, _bit) & 1 = 1"), F.lit(False))
    return marked.where(among).select(*rows.columns), marked.where(~among).select(*rows.columns)


def narrowed(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``key`` is among ``keys``, and a few others, found without moving any row."""
    return split(rows, key, keys)[0]


def without(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``key`` isn't among ``keys``; only those that may be among them are moved."""
    unsure, others = split(rows, key, keys)
    return others.union(unsure.join(keys.toDF("_gone"), F.col(key) == F.col("_gone"), "left_anti"))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, sample_size: int) -> DataFrame:
    """Documents with a 0 or 1 in the column ``label`` of ``labels``, about ``sample_size`` at most, chosen by hash.

    The ids of the sample are few by that bound, so they go to the documents and no text is moved.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col("doc_id").alias("_labelled_id"), F.col(label).cast("int").alias("label"))
    share = min(1.0, sample_size / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("_labelled_id"), F.lit(1_000_000)) < share * 1_000_000).dropDuplicates(["_labelled_id"])
    return documents.join(F.broadcast(chosen), F.col("doc_id") == F.col("_labelled_id")).drop("_labelled_id")
