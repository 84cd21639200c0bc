-- with: counted
SELECT member_id, count(*) AS visit_days, avg(gap) AS mean_gap_days, median(gap)::DOUBLE AS median_gap_days,
    max(gap) AS max_gap_days, count(*) FILTER (gap >= 14) AS long_gaps, t::DATE - max(visit_day) AS open_gap_days,
    coalesce(open_gap_days > max_gap_days, false) AS unusual_absence
FROM (
    SELECT *, visit_day - lag(visit_day) OVER (PARTITION BY member_id ORDER BY visit_day) AS gap
    FROM (SELECT DISTINCT member_id, t, class_ts::DATE AS visit_day FROM counted)
) GROUP BY member_id, t
