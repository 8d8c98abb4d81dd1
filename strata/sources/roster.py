"""Stored squad API answers: parse, flatten, pick each team's latest squad.

Each stored answer is one HTTP call; its JSON body holds the squad as
``response[0].players``. Bodies are parsed with a declared schema by
``from_json`` (no inference pass), so unparseable or truncated bodies become
NULL instead of failing the job; they can be quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PLAYER_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("number", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("photo", T.StringType()),
])

BODY_SCHEMA = T.StructType([
    T.StructField("get", T.StringType()),
    T.StructField("results", T.LongType()),
    T.StructField("response", T.ArrayType(T.StructType([
        T.StructField("team", T.StructType([
            T.StructField("id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("logo", T.StringType()),
        ])),
        T.StructField("players", T.ArrayType(PLAYER_SCHEMA)),
    ]))),
])

# Playing positions that get a table of their own.
POSITIONS = ["Goalkeeper", "Defender", "Midfielder", "Attacker"]

# Columns of the fixed players table the bulk load fills by position.
PLAYERS_TABLE_SCHEMA = T.StructType([
    T.StructField("player_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("number", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("photo", T.StringType()),
])


def _enclosed(body: Column) -> Column:
    """The body inside a larger JSON object.

    Parsers stop at the end of the first value. Enclosed, text after a body
    makes the whole object invalid instead of being passed over.
    """
    return F.concat(F.lit('{"bodies": ['), body, F.lit('], "complete": true}'))


def parse_answers(responses: DataFrame) -> DataFrame:
    """Add ``_players``: the players list at response[0], NULL when unusable.

    An answer is usable when its status is 200 and its body parses with a
    list at ``response[0].players``.
    """
    enclosed = T.StructType([T.StructField("bodies", T.ArrayType(BODY_SCHEMA)), T.StructField("complete", T.BooleanType())])
    parsed = F.from_json(_enclosed(F.col("body")), enclosed, {"mode": "PERMISSIVE"})
    players = F.get(F.get(parsed["bodies"], 0)["response"], 0)["players"]
    whole = parsed["complete"] & (F.size(parsed["bodies"]) == 1)
    return responses.withColumn("_players", F.when((F.col("http_status") == 200) & whole, players))


def usable_answers(responses: DataFrame) -> DataFrame:
    return parse_answers(responses).where(F.col("_players").isNotNull())


def unparseable_answers(responses: DataFrame) -> DataFrame:
    """Answers whose body is not one valid JSON value (kept aside for inspection)."""
    parsed = F.try_parse_json(_enclosed(F.col("body")))
    one = (F.variant_get(parsed, "$.bodies[0]", "variant").isNotNull()
           & F.variant_get(parsed, "$.bodies[1]", "variant").isNull()
           & F.variant_get(parsed, "$.complete", "boolean").isNotNull())
    return responses.where(~one)


def _listed_players(answers: DataFrame) -> DataFrame:
    players = answers.select("response_id", "team_id", F.explode("_players").alias("p"))
    return players.select(
        "response_id", "team_id",
        F.col("p.id").alias("player_id"), F.col("p.name").alias("name"),
        F.col("p.age").alias("age"), F.col("p.number").alias("number"),
        F.col("p.position").alias("position"), F.col("p.photo").alias("photo"))


def flatten_roster(responses: DataFrame) -> DataFrame:
    """One row per listed player of every usable answer.

    Columns: response_id, team_id, player_id, name, age, number (text),
    position, photo. Missing fields give NULL.
    """
    return _listed_players(usable_answers(responses))


def latest_answers(responses: DataFrame) -> DataFrame:
    """Each team's usable answer with the latest request time (ties: larger id).

    The choice is a partial aggregate per team (``max_by``), joined back on
    the winning response id.
    """
    usable = usable_answers(responses)
    winners = usable.groupBy("team_id").agg(
        F.max_by("response_id", F.struct("requested_at", "response_id")).alias("response_id"))
    return usable.join(winners, ["team_id", "response_id"], "left_semi")


def latest_squads(responses: DataFrame) -> DataFrame:
    """Players of each team's latest usable answer."""
    return _listed_players(latest_answers(responses))
