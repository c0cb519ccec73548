-- uses: stg_results
WITH pairs AS (
    SELECT DISTINCT year, team_id, team_name FROM stg_results
    WHERE team_id IS NOT NULL AND team_name IS NOT NULL
)
SELECT year, 'id_with_many_names' AS kind, team_id AS value, count(*) AS variant_count,
    list_sort(list(team_name)) AS variants
FROM pairs GROUP BY year, team_id HAVING count(*) > 1
UNION ALL
SELECT year, 'name_with_many_ids', team_name, count(*), list_sort(list(team_id))
FROM pairs GROUP BY year, team_name HAVING count(*) > 1
