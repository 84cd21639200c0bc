-- with: counted
WITH titles AS (
    SELECT class_type, array_to_string(list_transform(
            range(1, length(class_type) + 1),
            lambda i: if(
                i > 1 AND regexp_matches(class_type[i - 1], '[\p{Lu}\p{Ll}\p{Lt}]'),
                lower(class_type[i]),
                upper(class_type[i])
            )
        ), '') AS class_name
    FROM (SELECT DISTINCT class_type FROM counted)
)
SELECT member_id, class_name, count(*) AS checkins, count(*) / sum(count(*)) OVER (PARTITION BY member_id) AS share
FROM counted JOIN titles USING (class_type) GROUP BY member_id, class_name
