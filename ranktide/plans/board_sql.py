"""DuckDB SQL for the queries on currently trending videos."""

from ranktide.plans.inputs_sql import lens_sql, utc_date_sql
from ranktide.plans.momentum_sql import LATEST_VIDEO_STATE, RISING_VIDEOS_ORDER

CURRENT_BOARD = f"""
WITH states AS (SELECT *, {utc_date_sql("fetch_timestamp")} AS board_date FROM ({LATEST_VIDEO_STATE})),
complete AS (
    SELECT board_date FROM states GROUP BY ALL HAVING list_has_all(list(region_code), ['CA', 'GB', 'IN', 'US'])
)
SELECT id, region_code, board_date, fetch_timestamp, video_title, channel_name, category_name,
       previous_rank, trending_rank, rank_movement, view_velocity, trending_observations
FROM states
WHERE board_date = coalesce((SELECT max(board_date) FROM complete), (SELECT max(board_date) FROM states))
"""

_BOARD_CTES = f"board AS ({CURRENT_BOARD}), selected AS {lens_sql('board', 'category_lens', 'category_name', 'All')}"

PULSE_KPIS = f"""
WITH {_BOARD_CTES}, figures AS (
    SELECT category_lens, count(*) AS states, count(DISTINCT region_code) AS regions,
           count(*) FILTER (rank_movement > 0) AS rising, 100 * rising / states AS rising_pct,
           count(*) FILTER (trending_observations = 1) AS new_states,
           count(*) FILTER (trending_observations > 1) AS returning_states
    FROM selected GROUP BY category_lens
), tally AS (
    SELECT category_lens, coalesce(category_name, 'Unknown') AS category, count(*) AS n
    FROM selected GROUP BY ALL
), mix AS (
    SELECT category_lens, list(category ORDER BY n DESC, category)[1:8] AS top_categories,
           list(n ORDER BY n DESC)[1:8] AS top_category_states
    FROM tally GROUP BY category_lens
)
SELECT * FROM figures JOIN mix USING (category_lens)
"""


def _board_list_sql(list_name: str, condition: str, order_by: str, limit: int) -> str:
    return f"""
        SELECT category_lens, '{list_name}' AS list_name,
               row_number() OVER (PARTITION BY category_lens ORDER BY {order_by}, region_code, id) AS position,
               id, region_code, video_title, previous_rank, trending_rank, rank_movement, view_velocity
        FROM selected WHERE {condition} QUALIFY position <= {limit}"""


BOARD_LEADERS = f"""
WITH {_BOARD_CTES},
up AS ({_board_list_sql("movers_up", "rank_movement <> 0", "rank_movement DESC", 3)}),
down AS ({_board_list_sql("movers_down", "rank_movement <> 0", "rank_movement", 2)}),
lists AS (
    ({_board_list_sql("leaderboard", "true", "trending_rank NULLS LAST, view_velocity DESC NULLS LAST", 10)})
    UNION ALL ({_board_list_sql("climbers", "rank_movement IS NOT NULL", RISING_VIDEOS_ORDER, 6)})
    UNION ALL SELECT * FROM up
    UNION ALL SELECT * FROM down ANTI JOIN up USING (category_lens, id, region_code)
)
SELECT * REPLACE (CAST(row_number() OVER listed AS INT) AS position)
FROM lists WINDOW listed AS (PARTITION BY category_lens, list_name ORDER BY position)
"""

MOMENTUM_PAIRS = f"""
SELECT id, region_code, video_title, category_name, trending_rank, view_velocity, rank_movement
FROM ({CURRENT_BOARD}) WHERE view_velocity IS NOT NULL AND rank_movement IS NOT NULL
"""

MOMENTUM_KPIS = f"""
WITH {_BOARD_CTES}, figures AS (
    SELECT category_lens, coalesce(max(rank_movement) FILTER (rank_movement > 0), 0) AS fastest_climb,
           median(rank_movement) AS median_move, max(view_velocity) AS top_velocity,
           first([id, video_title] ORDER BY {RISING_VIDEOS_ORDER}) FILTER (rank_movement > 0) AS climber,
           first([id, video_title] ORDER BY view_velocity DESC, region_code, id)
               FILTER (view_velocity IS NOT NULL) AS fastest,
           count(view_velocity + rank_movement) AS pairs,
           if(pairs >= 3, nullif(corr(view_velocity, rank_movement), 'NaN'), NULL) AS correlation
    FROM selected GROUP BY category_lens
)
SELECT category_lens, fastest_climb, median_move, top_velocity, climber[1] AS climber_id,
       fastest[1] AS velocity_leader_id, coalesce(climber[2] = fastest[2], false) AS same_leader,
       pairs, correlation,
       CASE WHEN correlation >= 0.2 THEN 'together' WHEN correlation <= -0.2 THEN 'opposite'
            WHEN correlation IS NULL THEN 'insufficient' ELSE 'little' END AS relation
FROM figures
"""
