-- uses: stg_results
SELECT year, driver_id, count(*) AS team_count, list_sort(list(team_id)) AS team_ids
FROM (SELECT DISTINCT year, driver_id, team_id FROM stg_results
      WHERE driver_id IS NOT NULL AND team_id IS NOT NULL)
GROUP BY year, driver_id
HAVING count(*) > 1
