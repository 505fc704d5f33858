-- uses: features, live, history_values, live_values
WITH earlier AS (
    SELECT merchant_id, feature_name, count(*) AS n_reference, avg(value) AS mean, stddev_samp(value) AS std
    FROM history_values
    GROUP BY ALL
),
later AS (
    SELECT merchant_id, feature_name, count(*) AS n_current, avg(value) AS mean, stddev_samp(value) AS std
    FROM live_values
    GROUP BY ALL
),
compared AS (
    SELECT merchant_id, n_reference, n_current, feature_name, position,
           if(later.std + earlier.std IS NULL, NULL,
              greatest(abs(later.mean - earlier.mean), abs(later.std - earlier.std))
                  / (earlier.std + 1e-6)) AS score
    FROM earlier JOIN later USING (merchant_id, feature_name) JOIN features USING (feature_name)
)
SELECT merchant_id, n_reference, n_current, count(score)::int AS compared_features,
       (count(*) FILTER (score > 0.1))::int AS drifted_features, max(score) AS max_score,
       first(feature_name ORDER BY score DESC, position) FILTER (score IS NOT NULL) AS worst_feature,
       CASE WHEN drifted_features > 3 THEN 'high' WHEN drifted_features > 0 THEN 'medium' ELSE 'low' END
           AS alert_level
FROM compared
GROUP BY merchant_id, n_reference, n_current
