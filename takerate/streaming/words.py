"""Running word counts over a text stream."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from takerate.functions.money import zero_if_null
from takerate.functions.text import words
from takerate.queries import query
from takerate.scratch import new_folder
from takerate.sources.tables import read_table
from takerate.streaming.changelog import ChangeLog
from takerate.streaming.job import StreamJob, cut_in_order, replay

log = logging.getLogger(__name__)

BLOCK_LIST = ("a", "b", "c")


@dataclass(frozen=True)
class WordCount(StreamJob):
    """Counts words in the ``text`` column. Blocked words are counted too, so their total survives a restart."""

    block_list: Sequence[str] = BLOCK_LIST

    @property
    def _counts(self) -> ChangeLog:
        return ChangeLog(
            self.spark, f"{self.folder}/counts", ("word",), "word string, n bigint"
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        occurrences = stream.select(F.explode(words(F.col("text"))).alias("word"))
        counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
        return counts.writeStream.outputMode("update").foreachBatch(self._counts.upsert)

    def result(self) -> DataFrame:
        return self._counts.read().filter(~F.col("word").isin(list(self.block_list)))

    def n_blocked(self) -> int:
        """Return the number of blocked word occurrences excluded from the result."""
        blocked = self._counts.read().filter(F.col("word").isin(list(self.block_list)))
        return blocked.agg(zero_if_null(F.sum("n"))).first()[0]


@query
def stream_word_count(
    spark: SparkSession, data_dir: str, block_list: Sequence[str] = BLOCK_LIST
) -> DataFrame:
    """Replay the documents as a stream and return the final word counts, excluding blocked words."""
    job = WordCount(spark, new_folder(spark, "word-count"), block_list)
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counts = replay(job, cut_in_order(documents, F.col("doc_id")))
    log.info("%d words were blocked", job.n_blocked())
    return counts
