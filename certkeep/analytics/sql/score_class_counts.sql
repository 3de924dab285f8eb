SELECT course_code, score_class, count(*) AS request_count, min(score) AS lowest_score,
    max(score) AS highest_score, count(*) / sum(count(*)) OVER (PARTITION BY course_code) AS share
FROM (${labelled_requests})
GROUP BY course_code, score_class
