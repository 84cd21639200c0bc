-- with: attendance_window_features
SELECT member_id,
    (attend_recent_28 / 4) / nullif(attend_prior_29_84 / 8, 0) AS attendance_ratio_recent_prior,
    attend_recent_28 / 4 - attend_prior_29_84 / 8 AS attendance_delta_recent_prior,
    attend_recent_28 / lifetime_attend AS attendance_recent_share,
    attendance_last_14d / lifetime_attend AS attendance_last_14d_ratio,
    attendance_last_60d / lifetime_attend AS attendance_last_60d_ratio,
    (attendance_last_14d / 14) / nullif(attendance_last_45d / 45, 0) AS attendance_trend_14_vs_45,
    if(abs(attend_recent_28 / 4 - avg_weekly_attendance_lifetime) <= 1e-9, 0,
        attend_recent_28 / 4 - avg_weekly_attendance_lifetime) AS recent_vs_lifetime_weekly_delta
FROM activity JOIN attendance_window_features USING (member_id)
