"""The slug and stable-key recipes written as plain SQL text (DuckDB dialect).

The query modules state, next to each DataFrame job, a SQL statement of what
that job returns; tests run those statements in DuckDB over the same source
files and compare. These helpers spell the two recipes independently of the
Spark expressions: accents are removed with ``strip_accents`` and the key is
assembled from ``md5`` with string functions.
"""

from __future__ import annotations

# ASCII whitespace for the SQL regular expressions: space, tab, LF, VT, FF, CR.
_WS = r"[ \t\n\x0B\f\r]"


def slug_sql(expr: str) -> str:
    """SQL for slug(expr); NULL stays NULL."""
    kept = f"regexp_replace(strip_accents({expr}), '[^A-Za-z0-9 \\t\\n\\x0B\\f\\r]', '', 'g')"
    stripped = f"regexp_replace({kept}, '^{_WS}+|{_WS}+$', '', 'g')"
    return f"lower(regexp_replace({stripped}, '{_WS}+', '_', 'g'))"


def key_sql(expr: str) -> str:
    """SQL for the version-3, no-namespace UUID of expr; NULL stays NULL."""
    h = f"md5({expr})"
    return (
        f"(substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-3' || substr({h}, 14, 3) || '-' || "
        f"translate(substr({h}, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab') || "
        f"substr({h}, 18, 3) || '-' || substr({h}, 21, 12))"
    )


def composite_key_sql(*parts: str) -> str:
    """SQL for the key of non-null parts joined by '_'."""
    return key_sql("concat_ws('_', " + ", ".join(f"CAST({p} AS VARCHAR)" for p in parts) + ")")


# Common table expressions shared by the statements of several jobs.
KEYED_TITLES_CTE = f"""keyed_titles AS (
    SELECT id AS title_id, name AS title_name, image_url,
           {key_sql(slug_sql('name'))} AS game_uuid
    FROM raw_title
)"""

GAME_CROSSWALK_CTE = f"""{KEYED_TITLES_CTE},
game_xw AS (
    SELECT t.game_uuid, l.title_id, l.trophy_set_id, t.title_name, s.platform, t.image_url
    FROM raw_title_trophy_set l
    JOIN keyed_titles t ON t.title_id = l.title_id
    JOIN raw_trophy_set s ON s.id = l.trophy_set_id
)"""

COLLECTION_CROSSWALK_CTE = f"""{GAME_CROSSWALK_CTE},
coll_pairs AS (
    SELECT game_uuid, trophy_set_id, min(title_id) AS title_id
    FROM game_xw GROUP BY game_uuid, trophy_set_id
),
coll_xw AS (
    SELECT {composite_key_sql('p.trophy_set_id', 'p.game_uuid')} AS trophy_collection_uuid,
           p.trophy_set_id, s.name AS trophy_set_name, p.title_id, p.game_uuid,
           s.platform, s.icon_url
    FROM coll_pairs p JOIN raw_trophy_set s ON s.id = p.trophy_set_id
)"""

TROPHY_CROSSWALK_CTE = f"""{COLLECTION_CROSSWALK_CTE},
trophy_xw AS (
    SELECT r.id AS trophy_id,
           {composite_key_sql('c.trophy_collection_uuid', 'r.rank')} AS trophy_uuid,
           c.trophy_collection_uuid, r.game_group_id, r.rank, r.title, r.detail,
           r.trophy_type, r.is_hidden, r.icon_url
    FROM raw_trophy r JOIN coll_xw c ON c.trophy_set_id = r.trophy_set_id
)"""

USER_TROPHY_CTE = f"""{TROPHY_CROSSWALK_CTE},
user_trophy AS (
    SELECT DISTINCT {key_sql('e.user_id')} AS user_id, x.trophy_uuid AS trophy_id, e.earned_at
    FROM raw_user_earned_trophy e
    JOIN trophy_xw x ON x.trophy_id = e.trophy_id
    WHERE e.user_id IN (SELECT id FROM raw_user_profile)
)"""

USER_GAME_CTE = f"""{GAME_CROSSWALK_CTE},
user_game AS (
    SELECT {key_sql('p.user_id')} AS user_id, g.game_uuid AS game_id,
           max(p.last_played_at) AS last_played_at
    FROM raw_user_played_title p
    JOIN (SELECT DISTINCT title_id, game_uuid FROM game_xw) g ON g.title_id = p.title_id
    WHERE p.user_id IN (SELECT id FROM raw_user_profile)
    GROUP BY 1, 2
)"""
