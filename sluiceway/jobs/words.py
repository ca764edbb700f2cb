"""Word count and tokenization jobs for free text. See ``functions.text.words_sql`` for the tokenization rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluiceway.functions.registry import register_word_splitter
from sluiceway.functions.text import explode_words
from sluiceway.jobs.common import SEQ_ORDER
from sluiceway.operators.running import running_count, with_stored_counts
from sluiceway.operators.sketches import frequent_items, build_frequency_sketches
from sluiceway.operators.sql import start_streaming_upsert
from sluiceway.plans.pieces import SeriesSpec
from sluiceway.sinks.files import write_lines
from sluiceway.sinks.tables import BatchTable, UpsertTable
from sluiceway.sources.files import read_lines
from sluiceway.sources.tables import read_table
from sluiceway.storage import PathLike, new_work_folder
from sluiceway.streaming.memory import Memory
from sluiceway.streaming.queries import start
from sluiceway.streaming.runs import ANY_ORDER, StreamRun

# Words with a frequency of at least 0.2% must be reported and those below 0.1% must not, so use the midpoint.
FREQUENT_WORD_MIN_SUPPORT = 0.0015
FREQUENT_WORD_MAX_ERROR = 0.0005

_WORDS = """(
    SELECT seq, (generate_subscripts(pieces, 1) - 1)::INTEGER AS pos, unnest(pieces) AS word
    FROM (SELECT seq, string_split(regexp_replace(line, ' +$', ''), ' ') AS pieces
          FROM text_lines WHERE NOT regexp_full_match(line, ' +'))
)"""
_UTF16_LENGTH = (
    r"length(regexp_replace(word, '[\x{10000}-\x{10FFFF}]', '..', 'g'))::INTEGER"
)

WORD_COUNT_SQL = f"SELECT word, count(*) AS n FROM {_WORDS} GROUP BY word"


def count_words(lines: DataFrame) -> DataFrame:
    """Return each ``word`` and its count ``n`` from a batch or streaming DataFrame of lines."""
    return explode_words(lines).groupBy("word").agg(F.count("*").alias("n"))


def count_words_in_files(
    spark: SparkSession, path: PathLike, *, streaming: bool = False
) -> DataFrame:
    """Count the words in a text file or directory. Batch and streaming modes return the same result."""
    counts = count_words(read_lines(spark, path, streaming=streaming))
    if not streaming:
        return counts
    work_dir = new_work_folder(spark)
    totals = _create_totals_table(spark, work_dir)
    start_streaming_upsert(
        spark, counts, totals, work_dir / "checkpoint"
    ).awaitTermination()
    return totals.read()


def word_count_files(
    spark: SparkSession, data_dir: str, *, streaming: bool = False
) -> DataFrame:
    """Export the ``text_lines`` table to text files and count the words in them."""
    work_dir = new_work_folder(spark)
    write_lines(read_table(spark, data_dir, "text_lines"), work_dir)
    return count_words_in_files(spark, work_dir, streaming=streaming)


def word_count_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words with a streaming query that is stopped partway and resumed from its checkpoint."""
    with StreamRun(
        spark, data_dir, "text_lines", order=ANY_ORDER, columns=["line"]
    ) as run:
        totals = _create_totals_table(spark, run.folder)

        def start_counting() -> StreamingQuery:
            return start_streaming_upsert(
                spark,
                count_words(run.stream("text_lines")),
                totals,
                run.checkpoint,
                run.every,
            )

        run.play(start_counting, restart=True)
        return totals.read()


RUNNING_WORD_COUNT_SQL = f"SELECT *, row_number() OVER (PARTITION BY word ORDER BY seq, pos) AS n FROM {_WORDS}"


def word_count_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a running count for each word occurrence as lines arrive in the landing directory."""

    def add_running_count(words: DataFrame, state: Memory) -> DataFrame:
        return running_count(
            words, SeriesSpec(["word"], ["seq", "pos"]), "n", state
        ).select("seq", "pos", "word", "n")

    with StreamRun(
        spark, data_dir, "text_lines", order=SEQ_ORDER, columns=["seq", "line"]
    ) as run:
        words = explode_words(run.stream("text_lines")).select("seq", "pos", "word")
        return run.output(with_stored_counts(words, ["word"]), add_running_count)


def frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent words in a stream using sketches, so state stays bounded regardless of vocabulary size."""
    with StreamRun(spark, data_dir, "text_lines") as run:
        sketches = build_frequency_sketches(
            explode_words(run.stream("text_lines")), "word", FREQUENT_WORD_MAX_ERROR
        )
        sketch_table = BatchTable(spark, run.folder / "summaries")
        writer = sketches.writeStream.outputMode("complete").foreachBatch(
            sketch_table.replace
        )
        run.play(lambda: start(writer, run.checkpoint, run.every))
        return frequent_items(
            sketch_table.read(), FREQUENT_WORD_MIN_SUPPORT
        ).withColumnRenamed("item", "word")


WORD_LENGTHS_SQL = f"SELECT *, {_UTF16_LENGTH} AS word_length FROM {_WORDS}"


def split_words_lateral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split lines into words and their lengths with a registered table function. Lines with no words are dropped."""
    register_word_splitter(spark)
    return spark.sql(
        "SELECT seq, pos, word, word_length FROM {lines}, LATERAL split_words(line)",
        lines=read_table(spark, data_dir, "text_lines"),
    )


WORD_LENGTHS_OF_ALL_LINES_SQL = f"""
    SELECT seq, pos, word AS new_word, {_UTF16_LENGTH} AS new_length FROM text_lines LEFT JOIN {_WORDS} USING (seq)
"""


def split_words_left_lateral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split lines with a registered table function. A line with no words yields one row with null word columns."""
    register_word_splitter(spark)
    return spark.sql(
        """
        SELECT seq, pos, new_word, new_length
        FROM {lines}, LATERAL split_words_outer(line) AS words(pos, new_word, new_length)
        """,
        lines=read_table(spark, data_dir, "text_lines"),
    )


def _create_totals_table(spark: SparkSession, work_dir: PathLike) -> UpsertTable:
    return UpsertTable(
        spark, f"{work_dir}/totals", "word string, n bigint", keys=["word"]
    )
