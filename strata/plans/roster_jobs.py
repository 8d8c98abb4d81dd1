"""Squad roster jobs over stored API answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.joins import match_null_safe
from strata.operators.ranking import with_neighbour
from strata.session import new_run_dir
from strata.sources import files as FS
from strata.sources import roster as RO
from strata.sources.feeds import read_table

PLAYER_COLUMNS = ["player_id", "name", "age", "number", "position", "photo"]
# Listed values of the position split, including one the squads never use.
SPLIT_VALUES = RO.POSITIONS + ["Coach"]


def _answers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "roster_responses")


def flatten_roster(spark: SparkSession, root: str) -> DataFrame:
    """Every usable squad answer as one row per listed player."""
    return RO.flatten_roster(_answers(spark, root))


def roster_load(spark: SparkSession, root: str) -> DataFrame:
    """Load each team's latest squad into a players table and four position tables.

    Unparseable answers are quarantined; the players table holds every
    player of the latest squads; the position tables are replaced in one
    pass. Returns the players that landed in a position table.
    """
    answers = _answers(spark, root)
    run = new_run_dir(spark, "roster_load")
    RO.unparseable_answers(answers).write.mode("overwrite").parquet(f"{run}/ods/quarantine")
    squads = RO.latest_squads(answers).select("team_id", *PLAYER_COLUMNS)
    squads.write.mode("overwrite").parquet(f"{run}/ods/team_players")
    players = spark.read.parquet(f"{run}/ods/team_players")
    FS.split_by_value(players, "position", RO.POSITIONS, f"{run}/ods/players_by_position")
    split = spark.read.schema(players.schema).parquet(f"{run}/ods/players_by_position")
    return split.where(F.col("position").isin(RO.POSITIONS)).select("team_id", *PLAYER_COLUMNS)


def roster_tsv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Export the latest squads as headerless TSV, then reload them into a fixed table.

    The table's ids are 32-bit integers. A player whose id is larger is kept, with NULL for the id.
    """
    run = new_run_dir(spark, "roster_tsv")
    squads = RO.latest_squads(_answers(spark, root)).select(
        F.col("player_id").try_cast("int").alias("player_id"), *PLAYER_COLUMNS[1:])
    FS.export_tsv(squads, f"{run}/export/team_players.tsv")
    return FS.reload_tsv(spark, f"{run}/export/team_players.tsv", RO.PLAYERS_TABLE_SCHEMA,
                         f"{run}/ods/team_players")


def split_roster_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Split all flattened players by listed position; count each table (0 if empty)."""
    run = new_run_dir(spark, "roster_split")
    players = RO.flatten_roster(_answers(spark, root))
    FS.split_by_value(players, "position", SPLIT_VALUES, f"{run}/positions")
    written = spark.read.schema(players.schema).parquet(f"{run}/positions")
    counts = written.groupBy("position").agg(F.count(F.lit(1)).alias("players"))
    listed = spark.createDataFrame([(v,) for v in SPLIT_VALUES],
                                   T.StructType([T.StructField("position", T.StringType())]))
    return (listed.join(counts, "position", "left")
            .select("position", F.coalesce("players", F.lit(0)).cast("bigint").alias("players")))


def roster_changes(spark: SparkSession, root: str) -> DataFrame:
    """Players who joined or left each team between consecutive usable answers.

    Answers of a team are ordered by request time (ties: response id); each
    answer is compared with the one before it. A retried call that repeats a
    body shows no change. The previous answer comes from a skew-safe rank, and
    the comparisons are anti-joins on (answer, player).
    """
    answers = RO.usable_answers(_answers(spark, root)).select("team_id", "response_id", "requested_at")
    pairs = with_neighbour(answers, ["team_id"], ["requested_at", "response_id"], ["response_id"]).where(
        F.col("prev_response_id").isNotNull()).select("team_id", "response_id", "requested_at",
                                                      "prev_response_id")
    players = RO.flatten_roster(_answers(spark, root)).select("response_id", "player_id").distinct()
    now = pairs.join(players, "response_id")
    before = pairs.join(players.withColumnRenamed("response_id", "prev_response_id"), "prev_response_id")
    key_now = players.select(F.col("response_id").alias("prev_response_id"), "player_id")
    joined = match_null_safe(now, key_now, ["prev_response_id", "player_id"], "left_anti").withColumn(
        "change", F.lit("joined"))
    left = match_null_safe(before, players, ["response_id", "player_id"], "left_anti").withColumn(
        "change", F.lit("left"))
    cols = ["team_id", "response_id", "requested_at", "player_id", "change"]
    return joined.select(*cols).unionByName(left.select(*cols))
