WITH closes AS (
    SELECT oru, mru, team, object_key, kpi_key, currency, comparison, prompt_date,
           min(score) AS worst
    FROM ${scored_places} WHERE score IS NOT NULL GROUP BY ALL
), lines AS (
    SELECT * EXCLUDE (prompt_date, worst), max(prompt_date) AS last_date,
           list(worst ORDER BY prompt_date DESC) AS scores
    FROM closes GROUP BY ALL
)
SELECT * EXCLUDE (last_date, scores), len(scores)::INTEGER AS closes,
       len([s FOR s IN scores IF s = -1])::INTEGER AS red_closes, last_date,
       scores[1] AS last_score,
       (list_position([s <> -1 FOR s IN scores] || [true], true) - 1)::INTEGER AS red_streak
FROM lines
