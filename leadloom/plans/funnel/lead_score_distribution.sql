-- Score statistics per class.
SELECT class AS lead_classification, count(*) AS leads, min(score) AS min_score,
       max(score) AS max_score, avg(score) AS mean_score, median(score::DOUBLE) AS median_score,
       count(*) FILTER (score NOT BETWEEN 0 AND 100) AS out_of_range
FROM leads
GROUP BY class
