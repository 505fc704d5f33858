-- uses: features, history_values, label_correlations
SELECT list_name, (row_number() OVER (PARTITION BY list_name ORDER BY sort_key, position))::int AS rank_no,
       feature_name, correlation
FROM (
    SELECT *, unnest(['highest', 'lowest', 'strongest']) AS list_name,
           unnest([-correlation, correlation, -abs(correlation)]) AS sort_key
    FROM label_correlations
)
QUALIFY rank_no <= 10
