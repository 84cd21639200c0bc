-- with: time_texts
SELECT text, try_strptime(
        trim(text, ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d', '%m/%d/%Y %H:%M', '%m/%d/%Y']
    ) AS moment
FROM time_texts
WHERE regexp_full_match(trim(text, ' '), '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?|\d\d?/\d\d?/\d{4}( \d\d?:\d\d)?')
    AND year(moment) BETWEEN 1678 AND 2261
