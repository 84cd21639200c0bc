-- with: counted
WITH absences AS (
    SELECT t::DATE - visit_day AS observed,
        lead(visit_day) OVER (PARTITION BY member_id ORDER BY visit_day) - visit_day AS gap
    FROM (SELECT DISTINCT member_id, t, class_ts::DATE AS visit_day FROM counted)
)
SELECT weeks_away, count(*) AS absences, count(*) FILTER (gap <= 7 * weeks_away + 30) AS returned,
    returned / count(*) AS return_rate
FROM (SELECT *, unnest(range(1, coalesce(gap, observed) // 7 + 1)) AS weeks_away FROM absences)
WHERE (gap IS NULL OR gap > 7 * weeks_away) AND observed > 7 * weeks_away + 30 GROUP BY weeks_away
