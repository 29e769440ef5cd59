WITH marked AS (
    SELECT *,
           loaded_at < '2023-09-14'
           AND rank() OVER (PARTITION BY id ORDER BY updateddate DESC NULLS LAST, update_id DESC) > 1 AS moves
    FROM workitem_updates
)
SELECT * EXCLUDE moves, 'log' AS stored_in FROM marked WHERE NOT moves
UNION ALL
SELECT *, 'archive' FROM (FROM workitem_archive UNION SELECT * EXCLUDE moves FROM marked WHERE moves)
