"""From raw documents to token ids: quality, near duplicates, repeated text, benchmark leaks, encoding.

Each stage takes (spark, docs, tables_dir) and works on all that the one before it
kept.  All but the last return the columns of ``documents``, and only those that
``docs`` has; columns beside ``doc_id``, ``text`` and ``n_chars`` are carried along.
An empty table stays empty.  Rows without a ``doc_id``, or that share one, are
documents of their own: they come before all others, in stored order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm import byte_tokens, decontamination, quality, repeated_text, simhash
from tidecast.llm.queries import quality_model, vocabulary
from tidecast.session import fresh_dir, shared_dir


def _small_batches(spark: SparkSession) -> None:
    """Texts reach Python 2,000 at a time: a few MB, where Spark's usual 10,000 take over 100 MB with their copies."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    shared_dir(spark)
    _small_batches(spark)
    return quality.score(docs, quality_model(spark, tables_dir)).where(F.col("score") >= quality.ACCEPTED).drop("score")


def _by_own_id(docs: DataFrame) -> DataFrame:
    """``docs`` with an id of its own for each row as ``doc_id``, and the given one as ``_given_id``.

    Only rows whose id is null or repeated get a new one, below all others.
    """
    spark, path = docs.sparkSession, fresh_dir(docs.sparkSession, "repeated-ids")
    # Read back, the usual few ids have a known size, and Spark broadcasts them instead of shuffling the texts.
    docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").cast("long").alias("_repeated_id")).write.parquet(path)
    repeated = spark.read.schema("_repeated_id long").parquet(path)
    rows = docs.withColumn("_row_id", F.monotonically_increasing_id() - F.lit(2**63 - 1)).join(repeated, F.col("doc_id") == F.col("_repeated_id"), "left")
    own = F.when(F.col("_given_id").isNull() | F.col("_repeated_id").isNotNull(), F.col("_row_id")).otherwise(F.col("_given_id").cast("long"))
    return rows.withColumnRenamed("doc_id", "_given_id").withColumn("doc_id", own).drop("_row_id", "_repeated_id")


def _as_given(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from rows with ids of their own."""
    return rows.drop("doc_id").withColumnRenamed("_given_id", "doc_id").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates, by its id."""
    _small_batches(spark)
    rows = _by_own_id(docs)
    kept = simhash.near_duplicates(rows.select("doc_id", "text")).where("doc_id = component_id").select("doc_id")
    return _as_given(rows.join(kept, "doc_id", "left_semi"), docs)


def new_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the text that occurred before; one with nothing left goes.

    A character of which only some bytes repeat goes with them.
    """
    _small_batches(spark)
    left = repeated_text.without_repeats(_by_own_id(docs), whole_characters=True)
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept").cast("string"))
    left = left.where("n_removed < n_bytes or n_bytes = 0").withColumn("text", text)
    return _as_given(left.withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.length("text"))), docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    _small_batches(spark)
    rows = _by_own_id(docs)
    leaks = decontamination.contaminated(rows.select("doc_id", "text"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return _as_given(rows.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti"), docs)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``token_ids`` (little-endian unsigned 32-bit integers) of each document."""
    _small_batches(spark)
    return byte_tokens.encode(docs.select("doc_id", "text"), vocabulary("byte_bpe_50k.tiktoken")).select(
        "doc_id", F.expr("length(token_ids) div 4").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("quality classifier", good_quality),
    ("SimHash near-dedup", one_of_each_group),
    ("suffix-array dedup", new_text),
    ("benchmark decontamination", without_benchmark),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what a stage keeps is written to the shared folder and read by the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = fresh_dir(spark, f"stage-{number}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
