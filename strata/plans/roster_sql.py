"""Reference SQL (DuckDB dialect) for the roster jobs."""

# Players of every usable answer: status 200, valid JSON, a list at response[0].players.
_PLAYERS = """
WITH ok AS (
  SELECT response_id, team_id, requested_at, body FROM roster_responses
  WHERE http_status = 200 AND json_valid(body)
    AND json_type(json_extract(body, '$.response[0].players')) = 'ARRAY'),
p AS (
  SELECT response_id, team_id, requested_at,
         unnest(from_json(json_extract(body, '$.response[0].players'),
                '[{"id": "BIGINT", "name": "VARCHAR", "age": "INTEGER", "number": "VARCHAR",
                   "position": "VARCHAR", "photo": "VARCHAR"}]')) AS pl
  FROM ok)
"""

FLATTEN_ROSTER_SQL = _PLAYERS + """
SELECT response_id, team_id, pl.id AS player_id, pl.name AS name, pl.age AS age, pl.number AS number,
       pl.position AS position, pl.photo AS photo FROM p
"""

_LATEST = _PLAYERS + """,
latest AS (SELECT team_id, arg_max(response_id, (requested_at, response_id)) AS response_id FROM ok GROUP BY 1)
"""

ROSTER_LOAD_SQL = _LATEST + """
SELECT p.team_id, pl.id AS player_id, pl.name AS name, pl.age AS age, pl.number AS number,
       pl.position AS position, pl.photo AS photo
FROM p JOIN latest USING (team_id, response_id)
WHERE pl.position IN ('Goalkeeper', 'Defender', 'Midfielder', 'Attacker')
"""

ROSTER_TSV_ROUNDTRIP_SQL = _LATEST + """
SELECT TRY_CAST(pl.id AS INTEGER) AS player_id, pl.name AS name, pl.age AS age, pl.number AS number,
       pl.position AS position, pl.photo AS photo
FROM p JOIN latest USING (team_id, response_id)
"""

SPLIT_ROSTER_BY_POSITION_SQL = _PLAYERS + """,
v(position) AS (VALUES ('Goalkeeper'), ('Defender'), ('Midfielder'), ('Attacker'), ('Coach'))
SELECT v.position, count(p.pl) AS players FROM v LEFT JOIN p ON p.pl.position = v.position GROUP BY 1
"""

ADD_URL_PARTS_SQL = _PLAYERS + """,
u AS (SELECT DISTINCT pl.photo AS photo FROM p WHERE pl.photo IS NOT NULL),
s AS (SELECT photo, regexp_replace(photo, '^(http://|https://|android-app://)', '') AS s FROM u)
SELECT photo,
       split_part(split_part(s, '/', 1), '?', 1) AS url_host,
       split_part(right(s, length(s) - coalesce(nullif(strpos(s, '/'), 0), strpos(s, '?') - 1)), '?', 1) AS url_path,
       nullif(split_part(split_part(photo, 'v=', 2), '&', 1), '') AS param_v,
       nullif(split_part(split_part(photo, 'size=', 2), '&', 1), '') AS param_size
FROM s
"""

ROSTER_CHANGES_SQL = _PLAYERS + """,
a AS (SELECT team_id, response_id, requested_at,
             lag(response_id) OVER (PARTITION BY team_id ORDER BY requested_at, response_id) AS prev_id FROM ok),
pp AS (SELECT DISTINCT response_id, pl.id AS player_id FROM p)
SELECT a.team_id, a.response_id, a.requested_at, x.player_id, 'joined' AS change
FROM a JOIN pp x ON x.response_id = a.response_id
WHERE a.prev_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM pp y WHERE y.response_id = a.prev_id AND y.player_id IS NOT DISTINCT FROM x.player_id)
UNION ALL
SELECT a.team_id, a.response_id, a.requested_at, y.player_id, 'left'
FROM a JOIN pp y ON y.response_id = a.prev_id
WHERE NOT EXISTS (SELECT 1 FROM pp x WHERE x.response_id = a.response_id AND x.player_id IS NOT DISTINCT FROM y.player_id)
"""
