WITH rules AS (
    SELECT unnest(range(1, 9))::INTEGER AS rule_no,
           unnest(['Rainy', 'Rainy', 'Windy', 'Windy', 'Humid', 'Cloudy', 'Partial Cloudy', 'Sunny']) AS conditions
), verdicts AS (
    SELECT record_id, c.rule_no AS decider, unnest(range(1, 9)) AS tested,
           unnest([rule_1, rule_2, rule_3, rule_4, rule_5, rule_6, rule_7, rule_8]) AS verdict
    FROM $threshold_predicates JOIN $classify_condition c USING (record_id)
)
SELECT rule_no, conditions, count(*) FILTER (verdict) AS holds, count(*) FILTER (decider = rule_no) AS decides,
       count(record_id) FILTER (verdict IS NULL) AS untestable
FROM rules LEFT JOIN verdicts ON tested = rule_no
GROUP BY ALL
